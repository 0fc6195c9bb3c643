"""Ledger sources: Parquet tables, null-token cleaning, typing and raw export lines.

A ledger has one record per customer and activity day with the customer's
attributes repeated on every record. Dates and codes arrive as text; the
*typed* ledger replaces null tokens and NaN by nulls and parses the two dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsekit.config import (
    DATE_COLUMNS, DOUBLE_COLUMNS, EXPORT_FIELDS, NULL_TOKENS, TEXT_COLUMNS, TYPED_LEDGER_COLUMNS,
)
from lapsekit.functions.columns import (
    nan_to_null, null_tokens_to_null, parse_short_date, try_decimal, try_integer,
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


SCAN_TASKS = "spark.lapsekit.ledger.scanTasks"


def read_ledger_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A ledger table, one task per split of its files.

    A file written as a single row group is one split however large it is. For such
    files the session setting ``spark.lapsekit.ledger.scanTasks`` deals the records
    over that many tasks, at the price of one shuffle of the raw records.
    """
    table = read_table(spark, folder, name)
    tasks = spark.conf.get(SCAN_TASKS, None)
    return table.repartition(int(tasks)) if tasks else table


def normalize_nulls(df: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Null tokens in text columns and NaN in double columns become true nulls."""
    text = [c for c in (*DATE_COLUMNS, *TEXT_COLUMNS) if c in df.columns]
    doubles = [c for c in DOUBLE_COLUMNS if c in df.columns]
    return df.withColumns({
        **{c: null_tokens_to_null(c, tokens) for c in text},
        **{c: nan_to_null(c) for c in doubles},
    })


def parse_dates(df: DataFrame, strict: bool = True) -> DataFrame:
    """Parse ``registration_date`` and ``transaction_date`` (``d/m/yy``) into dates."""
    return df.withColumns({c: parse_short_date(c, strict) for c in DATE_COLUMNS if c in df.columns})


def typed_ledger(df: DataFrame) -> DataFrame:
    """Null tokens removed, NaN removed and dates parsed, in the typed-ledger column order."""
    return parse_dates(normalize_nulls(df)).select(*TYPED_LEDGER_COLUMNS)


def keyed(df: DataFrame, key: str = "customer_key") -> DataFrame:
    """Records that name a customer; the others take part in no per-customer statistic."""
    return df.filter(F.col(key).isNotNull())


def load_typed_ledger(spark: SparkSession, folder: str, name: str = "bet_ledger") -> DataFrame:
    return typed_ledger(read_ledger_table(spark, folder, name))


# --- raw export lines -----------------------------------------------------------------------

def export_lines_from_files(spark: SparkSession, path: str, skip_header: bool = True) -> DataFrame:
    """The lines of the export files under ``path`` with their positions: ``line_no``, ``line``.

    ``line_no`` numbers the record lines 1, 2, ... through the files in path
    order, so it orders records the way the files list them. With
    ``skip_header`` the first line of every file is dropped, whatever it holds.

    Positions are exact without sorting lines: each line keeps its split (file
    and start offset) and an id that runs without gaps inside the split; a
    table with one row per split gives each split's offset (a running sum over
    the splits only), and it is joined back to the lines.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__start"),
        F.monotonically_increasing_id().alias("__id"),
        F.col("value").alias("line"))
    splits = lines.groupBy("__file", "__start").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__id").alias("__first"))
    in_file = Window.partitionBy("__file").orderBy("__start").rowsBetween(Window.unboundedPreceding, -1)
    header = F.lit(1 if skip_header else 0)
    splits = splits.select(
        "__file", "__start", "__first", "__n",
        F.coalesce(F.sum("__n").over(in_file), F.lit(0)).alias("__file_offset"))
    # Lines before each split over all files; the window runs over the split table only.
    overall = Window.orderBy("__file", "__start").rowsBetween(Window.unboundedPreceding, -1)
    headers_before = Window.orderBy("__file", "__start").rowsBetween(Window.unboundedPreceding, 0)
    splits = splits.select(
        "__file", "__start", "__first", "__file_offset",
        (F.coalesce(F.sum("__n").over(overall), F.lit(0))
         - F.sum(F.when(F.col("__file_offset") == 0, header).otherwise(0)).over(headers_before))
        .alias("__offset"))
    located = lines.join(splits, ["__file", "__start"], "inner")
    rank = F.col("__id") - F.col("__first")
    in_file_no = F.col("__file_offset") + rank + 1
    kept = located.filter(in_file_no > 1) if skip_header else located
    return kept.select((F.col("__offset") + rank + 1).cast("long").alias("line_no"), "line")


def read_export_files(spark: SparkSession, path: str,
                      skip_header: bool = True) -> tuple[DataFrame, DataFrame]:
    """Typed records and rejected lines of the ``;``-separated export files under ``path``."""
    return parse_export_lines(export_lines_from_files(spark, path, skip_header))


HEADER = ";".join(EXPORT_FIELDS)
_NUMBER_FIELDS = ("bet_nb", "bet_amount", "deposit_nb", "deposit_amount")


def _field(parts: Column, i: int) -> Column:
    # Fields past the end of a short line are missing.
    return null_tokens_to_null(F.when(F.size(parts) > i, F.get(parts, i)))


RECORD_FIELDS = EXPORT_FIELDS[:-1]


def parse_export_lines(lines: DataFrame, line_col: str = "line",
                       line_no_col: str = "line_no") -> tuple[DataFrame, DataFrame]:
    """Parse semicolon-separated export lines into typed records and rejected lines.

    Header and blank lines are skipped. Fields map by position; short lines get
    nulls for missing trailing fields. A line with more than twelve fields, or a
    non-null key, date or number that does not parse, is rejected whole and
    returned in the second table with its ``line_no``, text and reason. The
    segment field is not kept.
    """
    staged = stage_export_lines(lines, line_col, line_no_col)
    records = staged.filter(F.col("reason").isNull()).select("line_no", *RECORD_FIELDS)
    rejected = staged.filter(F.col("reason").isNotNull()).select("line_no", "line", "reason")
    return records, rejected


def stage_export_lines(lines: DataFrame, line_col: str = "line",
                       line_no_col: str = "line_no") -> DataFrame:
    """Every record line with its parsed fields and, for a rejected line, the reason.

    The line is split once, each field is cut out once and each parse runs once:
    every step is its own projection, so no expression is evaluated again for
    each place that uses its result.
    """
    line = F.col(line_col)
    body = lines.filter((line != F.lit(HEADER)) & (F.trim(line) != F.lit("")))
    split = body.select(F.col(line_no_col).alias("line_no"), line.alias("line"),
                        F.split(line, ";", -1).alias("__parts"))
    parts = F.col("__parts")
    fields = split.select("line_no", "line", F.size(parts).alias("__n"),
                          *[_field(parts, i).alias(f"__raw_{n}") for i, n in enumerate(RECORD_FIELDS)])
    raw = {n: F.col(f"__raw_{n}") for n in RECORD_FIELDS}
    parsers = {
        "customer_key": lambda c: try_integer(c),
        **{d: (lambda c: parse_short_date(c, strict=False)) for d in DATE_COLUMNS},
        **{n: (lambda c: try_decimal(c)) for n in _NUMBER_FIELDS},
    }
    parsed = fields.select(
        "line_no", "line", "__n",
        *[raw[n].alias(f"__raw_{n}") for n in parsers],
        *[(parsers[n](raw[n]) if n in parsers else raw[n]).alias(n) for n in RECORD_FIELDS])
    reason = F.when(F.col("__n") > len(EXPORT_FIELDS), F.lit("more than 12 fields"))
    for name in parsers:
        reason = reason.when(F.col(f"__raw_{name}").isNotNull() & F.col(name).isNull(),
                             F.lit(f"unreadable {name}"))
    return parsed.select("line_no", "line", reason.alias("reason"), *RECORD_FIELDS)
