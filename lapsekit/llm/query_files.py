"""Query vectors as files of the shared folder that tasks map into memory.

A search goes through its index once. Each task reads the queries it compares its rows with from these files, block by
block, so that neither the driver nor a task holds all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lapsekit.llm.storage import mapped_arrays, write_arrays
from lapsekit.session import new_table_path


@dataclass(frozen=True)
class QueryFiles:
    """``files`` has the name of each block of queries and the length of its vectors."""

    folder: str
    files: tuple[tuple[str, int], ...]

    def blocks(self, length: int) -> Iterator[tuple[str, dict[str, np.ndarray]]]:
        """Name and arrays of each block whose vectors have this length: ``ids``, ``vectors`` and, flattened, what else was written."""
        for name, components in self.files:
            if components == length:
                arrays = mapped_arrays(self.folder, name)
                yield name, arrays | {"vectors": arrays["vectors"].reshape(-1, length)}


def by_length(batch: pa.RecordBatch, column: str = "vector") -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """The rows of a batch by the length of their vectors: length, rows and their vectors, a row each."""
    lengths = batch[column].value_lengths().to_numpy()
    for length in np.unique(lengths):
        some = batch if len(batch) and (lengths == length).all() else batch.filter(pa.array(lengths == length))
        yield int(length), some, some[column].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)


def write_queries(queries: DataFrame, columns: Sequence[str] = (),
                  describe: Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]] = lambda ids, vectors: {}) -> QueryFiles:
    """Write ``vec_id`` and ``vector`` as blocks of at most one Arrow batch.

    ``columns`` names numeric columns to go with them (null becomes NaN); ``describe`` adds arrays with a row for each query.
    """
    folder = new_table_path(queries.sparkSession, "vector-queries")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            written = []
            for length, some, vectors in by_length(batch):
                name = f"{TaskContext.get().partitionId()}-{number}-{length}"
                ids = some["vec_id"].to_numpy()
                more = {c: some[c].cast("float64").to_numpy(zero_copy_only=False) for c in columns}
                write_arrays(folder, name, {"ids": ids, "vectors": vectors, **more, **describe(ids, vectors)})
                written.append({"name": name, "length": length})
            if written:
                yield pa.RecordBatch.from_pylist(written)

    rows = queries.select("vec_id", "vector", *columns).mapInArrow(write, "name string, length long").collect()
    return QueryFiles(folder, tuple(sorted(map(tuple, rows))))
