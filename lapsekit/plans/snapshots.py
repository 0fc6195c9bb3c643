"""The customer feature table as it was known on each of many days, from one pass over the ledger.

A record counts for the label from the first day on or after its date, and for the features from the first day whose
cutoff it has reached. Records are therefore summed up by customer and by these two days; a customer's sums up to a day are
its features on that day. Fill values and band codes are learned in the same way, from counts of values by day. However many
days are asked for, the ledger is read twice and a customer holds no more rows than there are days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.config import DEFAULT_CONFIG, FEATURES, KEY, LABEL, ORDER, ChurnConfig
from lapsekit.functions.columns import bin_values, cast_strict_int, date_lit, flag_in, packed_ledger_order
from lapsekit.session import new_table_path, write_table

SNAPSHOT = "snapshot_date"
NUMBERS = ("bet_nb", "bet_amount", "deposit_nb")
TEXTS = ("registration_date", "year_of_birth", "acquisition_channel_id")


def first_day_from(date: Column, days: Sequence[dt.date]) -> Column:
    """The index of the first of the ascending ``days`` on or after ``date``; their number if there is none."""
    return sum(((date > date_lit(d)).cast("int") for d in days), F.lit(0))


def snapshot_birth_band(year: Column, day: Column, cfg: ChurnConfig) -> Column:
    """The age band of a birth year by the edges that hold in the year of ``day``."""
    return bin_values(year, [F.lit(cfg.oldest_birth_year), *[F.year(day) - age for age in cfg.age_edges]])


def snapshot_tenure_band(registration: Column, day: Column, cfg: ChurnConfig) -> Column:
    return bin_values(F.datediff(F.date_sub(day, cfg.horizon_days), registration), cfg.tenure_edges)


def learned_by_day(records: DataFrame, days: Sequence[dt.date], cfg: ChurnConfig) -> DataFrame:
    """One row for each day with records: fill values, and the bands that occur, from the records dated on or before it.

    ``records`` has ``known_from``, the index of the first day that knows a record.
    """
    entries = F.array(*[F.struct(
        F.lit(c).alias("name"), F.col(c).cast("string").alias("value"),
        *[(F.col(n) if c == TEXTS[0] else F.lit(None)).cast("double").alias(n) for n in NUMBERS]) for c in TEXTS])
    counts = records.select("known_from", F.explode(entries).alias("e")).select("known_from", "e.*").groupBy(
        "name", "value", "known_from").agg(
        F.count("*").alias("rows"), *[F.sum(n).alias(f"{n}_sum") for n in NUMBERS], *[F.count(n).alias(f"{n}_count") for n in NUMBERS])
    summed = ["rows", *[f"{n}_{what}" for n in NUMBERS for what in ("sum", "count")]]
    days_of = Window.partitionBy("name", "value").orderBy("known_from")
    so_far = days_of.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.lead("known_from").over(days_of), F.lit(len(days)))
    held = counts.select("name", "value", F.sequence("known_from", until - 1).alias("days"),
                         *[F.sum(c).over(so_far).alias(c) for c in summed]).withColumn("day", F.explode("days"))
    on = F.element_at(F.array(*[date_lit(d) for d in days]), F.col("day") + 1)
    value, rows = F.col("value"), F.col("rows")
    band = F.when(F.col("name") == "year_of_birth", snapshot_birth_band(cast_strict_int(value), on, cfg)).when(
        F.col("name") == "registration_date", snapshot_tenure_band(value.cast("date"), on, cfg))
    by_name = held.withColumns({"band": band}).groupBy("day", "name").agg(
        F.min_by(value, F.when(value.isNotNull(), F.struct((-rows).alias("n"), value.alias("v")))).alias("fill"),
        F.coalesce(F.max(F.when(value.isNull(), rows)), F.lit(0)).alias("missing"), F.collect_set("band").alias("bands"),
        *[(F.sum(f"{n}_sum") / F.nullif(F.sum(f"{n}_count"), F.lit(0))).alias(n) for n in NUMBERS])
    of = lambda name, c: F.first(F.when(F.col("name") == name, F.col(c)), ignorenulls=True)
    learned = by_name.groupBy("day").agg(
        of("registration_date", "fill").cast("date").alias("registration_fill"),
        cast_strict_int(of("year_of_birth", "fill")).alias("birth_fill"),
        flag_in(of("acquisition_channel_id", "fill"), cfg.frequent_channels).alias("channel_fill"),
        of("year_of_birth", "bands").alias("birth_bands"), of("registration_date", "bands").alias("tenure_bands"),
        of("year_of_birth", "missing").alias("birth_missing"), of("registration_date", "missing").alias("tenure_missing"),
        *[of(TEXTS[0], n).alias(f"{n}_fill") for n in NUMBERS]).withColumn(SNAPSHOT, on)

    def occurring(bands: str, missing: str, fill: Column) -> Column:
        # A band also occurs if missing values are filled with a value in it.
        filled = F.when((F.col(missing) > 0) & fill.isNotNull(), F.array(fill)).otherwise(F.array().cast("array<int>"))
        return F.array_sort(F.array_union(bands, filled))

    return learned.withColumns({
        "birth_bands": occurring("birth_bands", "birth_missing", snapshot_birth_band(F.col("birth_fill"), F.col(SNAPSHOT), cfg)),
        "tenure_bands": occurring("tenure_bands", "tenure_missing",
                                  snapshot_tenure_band(F.col("registration_fill"), F.col(SNAPSHOT), cfg))})


def summed_records(records: DataFrame, cfg: ChurnConfig) -> DataFrame:
    """What the features need of the records of each customer and pair of days, before anything is filled."""
    order = packed_ledger_order("transaction_date", ORDER)
    bet, amount = F.col("bet_nb"), F.col("bet_amount")
    channel = F.when(F.col("acquisition_channel_id").isNotNull(), flag_in("acquisition_channel_id", cfg.frequent_channels))
    stakes = {"bet": F.when(bet != 0, True), "unknown": F.when(bet.isNull(), True)}
    return records.groupBy(KEY, "known_from", "observed_from").agg(
        F.max("transaction_date").alias("last_date"), F.min("transaction_date").alias("first_date"),
        F.count("*").alias("records"), F.min(order).alias("order"), F.min_by(channel, order).alias("channel"),
        F.min_by(cast_strict_int("year_of_birth"), order).alias("birth"), F.min_by("registration_date", order).alias("registration"),
        *[a for c in ("bet_nb", "deposit_nb") for a in (F.sum(c).alias(c), F.count_if(F.col(c).isNull()).alias(f"{c}_missing"))],
        *[a for name, rows in stakes.items() for a in (
            F.coalesce(F.sum(F.when(rows, amount)), F.lit(0.0)).alias(f"{name}_stakes"), F.count(F.when(rows, amount)).alias(f"{name}_staked"),
            F.count_if(rows & amount.isNull()).alias(f"{name}_stake_missing"))])


def feature_snapshots(ledger: DataFrame, days: Sequence[dt.date], cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """``snapshot_date`` and the feature table of each day, from the records with a known date on or before it.

    ``ledger`` holds typed records that name a customer. A day's cutoff lies one horizon before it and its age bands follow its year; fill values
    and band codes are learned from its own records. Days without observed customers have no rows. No day's rows
    depend on later records or on the other days.
    """
    spark, days = ledger.sparkSession, sorted(set(days))
    date = F.col("transaction_date")
    records = ledger.filter(date <= date_lit(days[-1])).withColumns({
        "known_from": first_day_from(date, days), "observed_from": first_day_from(F.date_add(date, cfg.horizon_days), days)})
    learned = write_table(learned_by_day(records, days, cfg), new_table_path(spark, "snapshot_values"))
    sums = write_table(summed_records(records, cfg), new_table_path(spark, "snapshot_sums"))

    seen = sums.select(KEY, F.col("known_from").alias("day"), F.col("last_date").alias("last_known_date"))
    observed = sums.filter(F.col("observed_from") < len(days)).withColumnRenamed("observed_from", "day").drop("known_from")
    days_of = Window.partitionBy(KEY).orderBy("day")
    so_far = days_of.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    added = [c for c in observed.columns if c.startswith(("records", "bet", "deposit", "unknown"))]
    running = seen.unionByName(observed, allowMissingColumns=True).select(
        KEY, "day", F.coalesce(F.lead("day").over(days_of), F.lit(len(days))).alias("until"),
        *[F.max(c).over(so_far).alias(c) for c in ("last_known_date", "last_date")], F.min("first_date").over(so_far).alias("first_date"),
        *[F.min_by(c, "order").over(so_far).alias(c) for c in ("channel", "birth", "registration")],
        *[F.sum(c).over(so_far).alias(c) for c in added])
    # The last row of a day has all of its changes; they hold until the next change.
    daily = running.filter((F.col("day") < F.col("until")) & (F.col("records") > 0)).withColumn(
        "day", F.explode(F.sequence("day", F.col("until") - 1)))
    return daily.join(F.broadcast(learned), "day").select(SNAPSHOT, KEY, *filled_features(cfg))


def filled_features(cfg: ChurnConfig) -> list[Column]:
    """The features in model order and the label, from running sums and a day's learned values."""
    day, col = F.col(SNAPSHOT), F.col
    cutoff = F.date_sub(day, cfg.horizon_days)
    recency = F.datediff(cutoff, "last_date")
    code = lambda bands, band: F.nullif(F.array_position(bands, band), F.lit(0)) - 1
    total = lambda c: F.when(col(f"{c}_missing") > 0, F.coalesce(col(c), F.lit(0.0)) + col(f"{c}_missing") * col(f"{c}_fill")).otherwise(col(c))
    # Records with an unknown number of bets count as betting records if the filled number isn't zero.
    also = F.when(col("bet_nb_fill") != 0, 1).otherwise(0)
    stake = lambda c: col(f"bet_{c}") + also * col(f"unknown_{c}")
    filled = F.when(col("bet_amount_fill").isNotNull(), stake("stake_missing")).otherwise(0)
    stakes = stake("stakes") + filled * F.coalesce("bet_amount_fill", F.lit(0.0))
    values = [
        F.coalesce("channel", "channel_fill"),
        code("birth_bands", snapshot_birth_band(F.coalesce("birth", "birth_fill"), day, cfg)),
        code("tenure_bands", snapshot_tenure_band(F.coalesce("registration", "registration_fill"), day, cfg)),
        recency,
        F.when(col("records") > 1, F.datediff("last_date", "first_date") / (col("records") - 1)).otherwise(recency),
        total("bet_nb"), total("deposit_nb"),
        F.coalesce(F.try_divide(stakes, stake("staked") + filled), F.lit(0.0)),
    ]
    kinds = ["int"] * 4 + ["double"] * 4
    return [*[v.cast(kind).alias(name) for name, v, kind in zip(FEATURES, values, kinds)],
            F.when(F.datediff(day, "last_known_date") > cfg.horizon_days, 1).otherwise(0).alias(LABEL)]


def write_snapshots(snapshots: DataFrame, path: str) -> DataFrame:
    """Write one folder for each day, so that a day is read alone, and return the table read back."""
    snapshots.hint("rebalance", SNAPSHOT).write.partitionBy(SNAPSHOT).parquet(path)
    return snapshots.sparkSession.read.schema(snapshots.schema).parquet(path).select(*snapshots.columns)
