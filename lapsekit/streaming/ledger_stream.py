"""Per-customer state kept current while ledger records arrive as a stream.

The stream reads ledger files as they land in a folder, types the records
exactly as the batch jobs do and maintains per-customer aggregates in Spark's
state store (Structured Streaming aggregation, ``update`` output mode). Each
micro-batch writes the customers whose aggregates changed to
``<output>/changes/batch_id=<n>``, overwriting that folder, so a micro-batch
that is replayed after a failure rewrites the same rows: together with the
query's checkpoint this gives exactly-once results across stops and restarts.

The current table is the latest row of each customer. So that reading it does
not grow with the stream's history, ``compact`` writes it as a snapshot
``<output>/snapshots/upto=<n>``; a read takes the newest complete snapshot and
only the change folders after it.

Late records need no watermark: the aggregates (counts, sums, maximum date)
are order-insensitive, so a record with an old date that arrives late never
raises the latest date and is counted exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsekit.config import KEY, ORDER
from lapsekit.sources.ledger import keyed, typed_ledger

BATCH = "batch_id"
CHANGES = "changes"
SNAPSHOTS = "snapshots"
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Counting the rows would look up each one again as it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def ledger_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                  max_files_per_trigger: int | None = None, with_unkeyed: bool = False,
                  max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Typed ledger records read as a stream from the Parquet files in ``folder``.

    Records that name no customer are left out unless ``with_unkeyed`` asks for them.

    Files whose names match ``file_glob``, and the files in folders that do, are picked up
    as they appear, at most ``max_files_per_trigger`` per micro-batch when given, or about ``max_bytes_per_trigger``.
    """
    path = f"{folder.rstrip('/')}/{file_glob}"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    records = typed_ledger(reader.parquet(path))
    return records if with_unkeyed else keyed(records)


def activity_aggregates() -> list[Column]:
    """Running per-customer totals; sums of nothing known stay null until read."""
    return [
        F.count(F.lit(1)).alias("records"),
        F.sum("bet_nb").alias("bets"),
        F.sum("bet_amount").alias("stakes"),
        F.sum("deposit_nb").alias("deposits"),
        F.sum("deposit_amount").alias("deposited"),
        F.max("transaction_date").alias("last_transaction_date"),
    ]


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on the executors' disks, with bounded memory: for state that grows with the records."""
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    for name, value in STATE_ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def start_customer_stream(records: DataFrame, aggregates: list[Column], output: str, checkpoint: str,
                          available_now: bool = True, processing_time: str | None = None,
                          result: Callable[[DataFrame], DataFrame] = lambda changed: changed,
                          keys: Sequence[str] = (KEY,)) -> StreamingQuery:
    """Start the per-customer aggregation; changed customers are written per micro-batch.

    ``keys`` names other columns to group by. ``result`` turns the aggregates of the changed customers into the rows to write, say scores.
    """

    def write_changes(changed: DataFrame, batch_id: int) -> None:
        result(changed).write.mode("overwrite").parquet(f"{output}/{CHANGES}/{BATCH}={batch_id}")

    writer = (records.groupBy(*keys).agg(*aggregates).writeStream
              .outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write_changes))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _numbered_dirs(spark: SparkSession, path: str, prefix: str, complete_only: bool = False) -> list[int]:
    """The numbers ``n`` of the sub-folders ``<prefix>=<n>`` of ``path`` (none if it is missing)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    numbers = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{prefix}="):
            if complete_only and not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                continue
            numbers.append(int(name.split("=", 1)[1]))
    return sorted(numbers)


def current_state(spark: SparkSession, output: str, columns: list[str]) -> DataFrame:
    """The latest row of every customer: the newest snapshot plus the changes written after it."""
    snapshots = _numbered_dirs(spark, f"{output}/{SNAPSHOTS}", "upto", complete_only=True)
    upto = snapshots[-1] if snapshots else None
    later = [b for b in _numbered_dirs(spark, f"{output}/{CHANGES}", BATCH) if upto is None or b > upto]
    parts = []
    if upto is not None:
        snapshot = spark.read.parquet(f"{output}/{SNAPSHOTS}/upto={upto}")
        parts.append(snapshot.select(KEY, *columns, F.lit(upto).cast("long").alias(BATCH)))
    if later:
        changes = spark.read.parquet(f"{output}/{CHANGES}").filter(F.col(BATCH) > F.lit(-1 if upto is None else upto))
        parts.append(changes.select(KEY, *columns, F.col(BATCH).cast("long")))
    if not parts:
        raise FileNotFoundError(f"no state has been written under {output}")
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    latest = rows.groupBy(KEY).agg(
        F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(BATCH)).alias("row"))
    return latest.select(KEY, *[F.col(f"row.{c}").alias(c) for c in columns])


def compact(spark: SparkSession, output: str, columns: list[str]) -> None:
    """Write the current state as a snapshot covering every change folder written so far.

    A snapshot that was cut short has no ``_SUCCESS`` marker, is never read, and
    is overwritten by the next compaction.
    """
    batches = _numbered_dirs(spark, f"{output}/{CHANGES}", BATCH)
    snapshots = _numbered_dirs(spark, f"{output}/{SNAPSHOTS}", "upto", complete_only=True)
    if not batches or (snapshots and snapshots[-1] >= batches[-1]):
        return
    current_state(spark, output, columns).write.mode("overwrite") \
        .parquet(f"{output}/{SNAPSHOTS}/upto={batches[-1]}")


ACTIVITY_COLUMNS = ["records", "bets", "stakes", "deposits", "deposited", "last_transaction_date"]


def activity_totals_table(spark: SparkSession, output: str) -> DataFrame:
    state = current_state(spark, output, ACTIVITY_COLUMNS)
    return state.select(
        KEY, "records",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("bets", "stakes", "deposits", "deposited")],
        "last_transaction_date")


def activity_breaks(days: Column, horizon_days: int) -> Column:
    """The breaks of more than ``horizon_days`` between a customer's active ``days``, and the open one after the last.

    Each has ``last_activity``, ``alert_date``, the first day on which the break is too long, and ``returned_on``. An alert is written as
    soon as its break begins and holds once its date has come, so no timer has to fire; a record that arrives before or after
    that date rewrites the customer's breaks.
    """
    days = F.array_sort(days)
    breaks = F.transform(days, lambda day, i: F.struct(
        day.alias("last_activity"), F.date_add(day, horizon_days + 1).alias("alert_date"), F.get(days, i + 1).alias("returned_on")))
    return F.filter(breaks, lambda b: b.returned_on.isNull() | (b.returned_on >= b.alert_date))


def distinct_records(written: DataFrame) -> DataFrame:
    """Of records that agree in all but ``line_no``, the one with the smallest; null equals null.

    Few records repeat, so they are dealt out before they are grouped; no task groups all that it reads.
    """
    same = [c for c in written.columns if c != ORDER]
    return written.repartition(*same).groupBy(*same).agg(F.min(ORDER).alias(ORDER)).select(*written.columns)
