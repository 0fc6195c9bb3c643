"""What was known about customers in the past, how long they stay, and how new ones differ from those before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsekit.config import DEFAULT_CONFIG, FEATURES, KEY
from lapsekit.functions.columns import packed_ledger_order
from lapsekit.operators.intervals import daily_values, value_intervals, values_on_record
from lapsekit.operators.ranking import with_running_sums
from lapsekit.plans.features import customer_table, inactive_flag
from lapsekit.plans.snapshots import feature_snapshots, write_snapshots
from lapsekit.queries import common
from lapsekit.queries.modelling import training_statistics
from lapsekit.queries.sql_fragments import features_ctes, typed_cte
from lapsekit.session import new_table_path

CFG = DEFAULT_CONFIG
ATTRIBUTES = ("year_of_birth", "gender", "acquisition_channel_id")


def month_ends(first: dt.date, months: int) -> list[dt.date]:
    """The last days of ``months`` months from that of ``first``."""
    starts = [first.year * 12 + first.month + i for i in range(months)]
    return [dt.date(m // 12, m % 12 + 1, 1) - dt.timedelta(days=1) for m in starts]


MONTH_ENDS = tuple(month_ends(dt.date(2016, 7, 31), 36))


def monthly_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's features and inactivity label as known at 36 month ends.

    They serve to train on several periods and to follow customers over time. Each month end is a folder of the written table.
    """
    snapshots = feature_snapshots(common.keyed_typed(spark, folder), MONTH_ENDS)
    return write_snapshots(snapshots, new_table_path(spark, "monthly_features"))


def survival_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """For each acquisition channel, the share of customers still active a number of days after their first record.

    Customers who are still active leave the count when last seen, without counting as lost (the Kaplan-Meier
    estimate). One row per channel and day on which it lost customers, and one for day 0.
    """
    channel, date = F.col("acquisition_channel_id"), F.col("transaction_date")
    order = packed_ledger_order(date, F.col("line_no"))
    customers = common.keyed_typed(spark, folder).groupBy(KEY).agg(
        F.min_by(channel, F.when(channel.isNotNull(), order)).alias("channel"),
        F.datediff(F.max(date), F.min(date)).alias("day"), inactive_flag(F.max(date), CFG).alias("lost")).filter("day is not null")
    counts = customers.groupBy("channel", "day").agg(F.count("*").alias("customers"), F.sum("lost").alias("lost"))
    starts = F.explode(F.array(F.struct("day", "customers", "lost"), F.struct(
        F.lit(0).alias("day"), F.lit(0).cast("long").alias("customers"), F.lit(0).cast("long").alias("lost"))))
    counts = counts.select("channel", starts.alias("c")).groupBy("channel", "c.day").agg(
        F.sum("c.customers").alias("customers"), F.sum("c.lost").alias("lost"))
    days = Window.partitionBy("channel").orderBy("day")
    at_risk = F.sum("customers").over(days.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    table = counts.withColumn("at_risk", at_risk).filter("lost > 0 or day = 0")
    kept = F.product(1 - F.col("lost") / F.col("at_risk")).over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return table.select("channel", "day", "at_risk", "lost", kept.alias("survival"))


SURVIVAL_BY_CHANNEL_SQL = f"""WITH {typed_cte()},
customers AS (SELECT customer_key,
    arg_min(acquisition_channel_id, (transaction_date IS NULL, transaction_date, line_no))
      FILTER (acquisition_channel_id IS NOT NULL) AS channel,
    date_diff('day', min(transaction_date), max(transaction_date)) AS lifetime,
    CASE WHEN date_diff('day', max(transaction_date), DATE '2019-07-23') > 90 THEN 1 ELSE 0 END AS lost
  FROM typed WHERE customer_key IS NOT NULL GROUP BY 1 HAVING count(transaction_date) > 0),
days AS (SELECT DISTINCT channel, lifetime AS day FROM customers WHERE lost = 1
  UNION SELECT DISTINCT channel, 0 FROM customers),
risks AS (SELECT d.channel, d.day, count(*) AS at_risk, count(*) FILTER (lost = 1 AND lifetime = day) AS lost
  FROM days d JOIN customers c ON d.channel IS NOT DISTINCT FROM c.channel AND c.lifetime >= d.day GROUP BY 1, 2)
SELECT channel, CAST(day AS INTEGER) AS day, at_risk, lost,
  product(1 - lost / at_risk) OVER (PARTITION BY channel ORDER BY day) AS survival FROM risks"""


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """For each feature, the greatest distance between its distributions in the training and the scoring batch.

    Both batches use the fill values and band codes of training. Shares of customers are compared at every value that occurs.
    """
    prep = training_statistics(spark, folder)
    sides = {"training": common.TRAINING_LEDGER, "scoring": common.SCORING_LEDGER}
    cells = None
    for side, name in sides.items():
        table = customer_table(common.keyed_typed(spark, folder, name), prep, with_label=False)
        # No value is still a feature of the report.
        values = F.posexplode(F.array(*[F.round(F.col(c).cast("double"), 6) for c in FEATURES])).alias("position", "value")
        some = table.select(values).groupBy("position", "value").agg(F.count("value").alias(side))
        cells = some if cells is None else cells.unionByName(some, allowMissingColumns=True)
    cells = cells.groupBy("position", "value").agg(*[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in sides])
    summed = with_running_sums(cells, ["value"], list(sides), "position")
    totals = {s: F.sum(s).alias(f"{s}_customers") for s in sides}
    sizes = common.written(summed, "feature_distributions")
    per_feature = sizes.groupBy("position").agg(*totals.values())
    share = lambda s: F.try_divide(f"{s}_so_far", F.col(f"{s}_customers"))
    distances = sizes.join(F.broadcast(per_feature), "position").groupBy("position").agg(
        F.max("training_customers").alias("training_customers"), F.max("scoring_customers").alias("scoring_customers"),
        F.max(F.abs(share("training") - share("scoring"))).alias("distance"))
    features = spark.createDataFrame(list(zip(FEATURES, range(len(FEATURES)))), "feature string, position int")
    return features.join(distances, "position", "left").fillna(0, ["training_customers", "scoring_customers"]).select(
        "feature", "position", "training_customers", "scoring_customers", "distance")


_CELLS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, {i} AS position, round(CAST({f} AS DOUBLE), 6) AS value, side FROM customers" for i, f in enumerate(FEATURES))
FEATURE_DRIFT_SQL = f"""WITH training AS (WITH {features_ctes()} SELECT * FROM features),
scoring AS (WITH {features_ctes('scoring_ledger', fit_table='bet_ledger')} SELECT * FROM features),
customers AS (SELECT *, 1 AS side FROM training UNION ALL SELECT *, 2 AS side FROM scoring),
cells AS ({_CELLS_SQL}),
sizes AS (SELECT feature, position, count(value) FILTER (side = 1) AS a, count(value) FILTER (side = 2) AS b FROM cells GROUP BY 1, 2),
steps AS (SELECT feature, value, sum(count(*) FILTER (side = 1)) OVER w AS a, sum(count(*) FILTER (side = 2)) OVER w AS b
  FROM cells WHERE value IS NOT NULL GROUP BY 1, 2 WINDOW w AS (PARTITION BY feature ORDER BY value)),
gaps AS (SELECT feature, max(CASE WHEN sizes.a > 0 AND sizes.b > 0 THEN abs(steps.a / sizes.a - steps.b / sizes.b) END) AS distance
  FROM steps JOIN sizes USING (feature) GROUP BY 1)
SELECT feature, CAST(position AS INTEGER) AS position, a AS training_customers, b AS scoring_customers, distance
FROM sizes LEFT JOIN gaps USING (feature)"""


def attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Since when, and until when, each birth year, gender and channel of a customer was on record.

    Of several values on one day the last in the ledger counts. Records without a date say nothing about when, and are left out.
    """
    days = daily_values(common.typed(spark, folder), KEY, "transaction_date", "line_no", ATTRIBUTES)
    return value_intervals(days, KEY, "transaction_date", ATTRIBUTES)


_STATED_SQL = " UNION ALL ".join(
    f"SELECT customer_key, transaction_date AS day, line_no, '{a}' AS attribute, {a} AS value FROM typed" for a in ATTRIBUTES)
ATTRIBUTE_HISTORY_SQL = f"""WITH {typed_cte()},
stated AS ({_STATED_SQL}),
days AS (SELECT customer_key, attribute, day, arg_max(value, line_no) AS value FROM stated
  WHERE customer_key IS NOT NULL AND day IS NOT NULL AND value IS NOT NULL GROUP BY ALL),
changes AS (SELECT *, value IS DISTINCT FROM lag(value) OVER (PARTITION BY customer_key, attribute ORDER BY day) AS changed FROM days),
runs AS (SELECT *, count(*) FILTER (changed) OVER (PARTITION BY customer_key, attribute ORDER BY day) AS run FROM changes),
spans AS (SELECT customer_key, attribute, run, value, min(day) AS valid_from, max(day) AS last_seen FROM runs GROUP BY ALL)
SELECT customer_key, attribute, value, valid_from,
  lead(valid_from) OVER (PARTITION BY customer_key, attribute ORDER BY run) - 1 AS valid_to, last_seen FROM spans"""


def monthly_activity_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Active customers, stakes and deposits of each month, credited to the channel that a customer was on record with that day.

    Later corrections of a channel don't change past months. Days before a customer's first known channel have none.
    """
    amounts = [F.sum(c).alias(c) for c in ("bet_amount", "deposit_amount")]
    channel = ["acquisition_channel_id"]
    days = daily_values(common.typed(spark, folder), KEY, "transaction_date", "line_no", channel, amounts)
    held = values_on_record(days, KEY, "transaction_date", channel)
    # Once per customer first, so that counting them needs no set of customers.
    month = F.trunc("transaction_date", "month").alias("month")
    customers = held.groupBy(KEY, month, F.col(*channel).alias("channel")).agg(*[F.sum(a).alias(a) for a in ("bet_amount", "deposit_amount")])
    return customers.groupBy("month", "channel").agg(
        F.count("*").alias("customers"), *[F.coalesce(F.sum(a), F.lit(0.0)).alias(a) for a in ("bet_amount", "deposit_amount")])


MONTHLY_ACTIVITY_BY_CHANNEL_SQL = f"""WITH {typed_cte()},
dated AS (SELECT * FROM typed WHERE customer_key IS NOT NULL AND transaction_date IS NOT NULL),
credited AS (SELECT *, last_value(acquisition_channel_id IGNORE NULLS) OVER (PARTITION BY customer_key
    ORDER BY transaction_date, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS latest FROM dated),
days AS (SELECT customer_key, transaction_date, arg_max(latest, line_no) AS channel FROM credited GROUP BY ALL)
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, channel, count(DISTINCT customer_key) AS customers,
  coalesce(sum(bet_amount), 0) AS bet_amount, coalesce(sum(deposit_amount), 0) AS deposit_amount
FROM dated JOIN days USING (customer_key, transaction_date) GROUP BY ALL"""
