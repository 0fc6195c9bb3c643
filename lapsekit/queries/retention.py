"""How long customers stay and how often they come back, from the days on which they were active."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.config import DEFAULT_CONFIG, KEY
from lapsekit.functions.columns import date_lit
from lapsekit.queries import common
from lapsekit.queries.sql_fragments import typed_cte

CFG = DEFAULT_CONFIG
LIMITS = range(30, 361, 30)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by the month of their first activity, and how many are active in each later month.

    A customer's active months are gathered as a set, which the calendar bounds.
    """
    month = lambda date: F.year(date) * 12 + F.month(date) - 1
    date = F.col("transaction_date")
    months = (common.keyed_typed(spark, folder).filter(date <= date_lit(CFG.as_of)).groupBy(KEY)
              .agg(F.collect_set(month(date)).alias("months"))
              .select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
              .groupBy("first", "month").agg(F.count("*").alias("active")))
    months = common.written(months, "cohort_months")
    customers = months.filter("month = first").select("first", F.col("active").alias("customers"))
    last = month(date_lit(CFG.as_of))
    every = customers.select("first", "customers", F.explode(F.sequence("first", last)).alias("month"))
    return every.join(months, ["first", "month"], "left").fillna(0, ["active"]).select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort"),
        (F.col("month") - F.col("first")).cast("int").alias("month_no"), "customers", "active",
        (F.col("active") / F.col("customers")).alias("retention"))


COHORT_RETENTION_SQL = f"""WITH {typed_cte()},
months AS (SELECT DISTINCT customer_key, date_trunc('month', transaction_date) AS month FROM typed
  WHERE customer_key IS NOT NULL AND transaction_date <= DATE '2019-07-23'),
firsts AS (SELECT customer_key, min(month) AS cohort FROM months GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS customers FROM firsts GROUP BY 1),
steps AS (SELECT cohort, customers,
  unnest(range(0, date_diff('month', cohort, DATE '2019-07-01') + 1)) AS month_no FROM sizes),
seen AS (SELECT cohort, date_diff('month', cohort, month) AS month_no, count(*) AS active
  FROM months JOIN firsts USING (customer_key) GROUP BY 1, 2)
SELECT CAST(cohort AS DATE) AS cohort, CAST(month_no AS INTEGER) AS month_no, customers,
  coalesce(active, 0) AS active, coalesce(active, 0) / customers AS retention
FROM steps LEFT JOIN seen USING (cohort, month_no)"""


def return_rate_by_inactivity(spark: SparkSession, folder: str) -> DataFrame:
    """For breaks longer than 30, 60, ... 360 days: how many there were and how many ended in a return.

    The break since a customer's latest activity counts too; it has not ended. A customer's active days are
    gathered as a set, which the calendar bounds.
    """
    days = (common.keyed_typed(spark, folder).filter(F.col("transaction_date").isNotNull()).groupBy(KEY)
            .agg(F.sort_array(F.collect_set("transaction_date")).alias("days")))
    n = F.size("days")
    between = F.zip_with(F.slice("days", F.lit(2), n - 1), F.slice("days", F.lit(1), n - 1),
                         lambda later, earlier: F.struct(F.datediff(later, earlier).alias("days"), F.lit(1).alias("returned")))
    open_break = F.array(F.struct(F.datediff(date_lit(CFG.as_of), F.array_max("days")).alias("days"),
                                  F.lit(0).alias("returned")))
    breaks = days.select(F.explode(F.concat(between, open_break)).alias("b")).select("b.days", "b.returned")
    by_length = breaks.filter(F.col("days") > min(LIMITS)).groupBy("days").agg(
        F.count("*").alias("breaks"), F.sum("returned").alias("returned"))
    limits = spark.createDataFrame([(limit,) for limit in LIMITS], "inactive_days int")
    reached = by_length.select("breaks", "returned", F.explode(F.filter(
        F.array(*[F.lit(limit) for limit in LIMITS]), lambda limit: limit < F.col("days"))).alias("inactive_days"))
    totals = reached.groupBy("inactive_days").agg(F.sum("breaks").alias("breaks"), F.sum("returned").alias("returned"))
    return limits.join(totals, "inactive_days", "left").fillna(0, ["breaks", "returned"]).withColumn(
        "return_rate", F.when(F.col("breaks") > 0, F.col("returned") / F.col("breaks")))


RETURN_RATE_BY_INACTIVITY_SQL = f"""WITH {typed_cte()},
days AS (SELECT DISTINCT customer_key, transaction_date AS day FROM typed
  WHERE customer_key IS NOT NULL AND transaction_date IS NOT NULL),
nexts AS (SELECT day, lead(day) OVER (PARTITION BY customer_key ORDER BY day) AS next FROM days),
breaks AS (SELECT date_diff('day', day, coalesce(next, DATE '2019-07-23')) AS days, next IS NOT NULL AS returned FROM nexts),
limits AS (SELECT CAST(unnest(range(30, 361, 30)) AS INTEGER) AS inactive_days)
SELECT inactive_days, count(days) AS breaks, count(*) FILTER (returned) AS returned,
  CASE WHEN count(days) > 0 THEN count(*) FILTER (returned) / count(days) END AS return_rate
FROM limits LEFT JOIN breaks ON days > inactive_days GROUP BY 1"""
