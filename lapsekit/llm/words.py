"""Words as every text operator here counts them: runs of bytes other than ASCII white space."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 8 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def lower_words(text: str | None) -> list[bytes]:
    """The words of a text with A-Z lower-cased; a null text has none.

    ``bytes.split`` and ``bytes.lower`` treat exactly the ASCII characters that way.
    """
    return text.encode("utf-8", "replace").lower().split() if text else []


def word_count(text: Column) -> Column:
    """How many words a text has; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """A batch cut into runs of rows of about ``most`` bytes of text, so that batches of
    very long texts need no more memory than others."""
    start, held = 0, 0
    for i, size in enumerate(pc.binary_length(batch[column]).to_pylist()):
        held += size or 0
        if held >= most:
            yield batch.slice(start, i + 1 - start)
            start, held = i + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)
