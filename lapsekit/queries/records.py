"""Per-record and per-customer ledger jobs: statistics, ordering, gaps, flags, joins and labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.config import DEFAULT_CONFIG, FREQUENT_CHANNELS, KEY
from lapsekit.functions import columns as C
from lapsekit.operators import aggregates as A
from lapsekit.operators import windows as W
from lapsekit.operators.joins import attach, with_group_stat as repeat_group_stat
from lapsekit.plans.features import fit_preprocessing, inactivity_label as label_of
from lapsekit.queries import common
from lapsekit.queries.sql_fragments import (
    FREQUENT_CHANNELS_SQL, LEDGER_ORDER_SQL, fills_cte, imputed_cte, typed_cte,
)
from lapsekit.sources.ledger import read_table

CFG = DEFAULT_CONFIG
_TYPED = typed_cte()
_KEYED = f"WITH {_TYPED}, keyed AS (SELECT * FROM typed WHERE customer_key IS NOT NULL)"
_IMPUTED = f"WITH {_TYPED},\n{fills_cte()},\n{imputed_cte()}"
_ORDER = "transaction_date IS NULL, transaction_date, line_no"


def _order() -> F.Column:
    # Parsed two-digit-year dates always fit the packed order, which keeps
    # first/last aggregations hash-based with fixed-width buffers.
    return C.packed_ledger_order("transaction_date", "line_no")


# --- per-customer statistics ------------------------------------------------------------------

def agg_min(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest known stake amount per customer."""
    return A.agg_stat(common.typed(spark, folder), KEY, "bet_amount", "min", "min_bet_amount")


AGG_MIN_SQL = f"{_KEYED} SELECT customer_key, min(bet_amount) AS min_bet_amount FROM keyed GROUP BY 1"


def agg_max(spark: SparkSession, folder: str) -> DataFrame:
    """Largest known stake amount per customer."""
    return A.agg_stat(common.typed(spark, folder), KEY, "bet_amount", "max", "max_bet_amount")


AGG_MAX_SQL = f"{_KEYED} SELECT customer_key, max(bet_amount) AS max_bet_amount FROM keyed GROUP BY 1"


def agg_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean known stake amount per customer."""
    return A.agg_stat(common.typed(spark, folder), KEY, "bet_amount", "mean", "mean_bet_amount")


AGG_MEAN_SQL = f"{_KEYED} SELECT customer_key, avg(bet_amount) AS mean_bet_amount FROM keyed GROUP BY 1"


def agg_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Total deposited amount per customer, 0 when nothing is known."""
    return A.agg_stat(common.typed(spark, folder), KEY, "deposit_amount", "sum", "sum_deposit_amount")


AGG_SUM_SQL = (f"{_KEYED} SELECT customer_key, CAST(coalesce(sum(deposit_amount), 0) AS DOUBLE) "
               "AS sum_deposit_amount FROM keyed GROUP BY 1")


def agg_first(spark: SparkSession, folder: str) -> DataFrame:
    """First known stake amount of each customer in ledger order."""
    return A.agg_stat(common.typed(spark, folder), KEY, "bet_amount", "first", "first_bet_amount",
                      order=_order())


AGG_FIRST_SQL = f"""{_KEYED}
SELECT customer_key, first(bet_amount ORDER BY {_ORDER}) FILTER (WHERE bet_amount IS NOT NULL)
  AS first_bet_amount FROM keyed GROUP BY 1"""


def agg_last(spark: SparkSession, folder: str) -> DataFrame:
    """Last known stake amount of each customer in ledger order."""
    return A.agg_stat(common.typed(spark, folder), KEY, "bet_amount", "last", "last_bet_amount",
                      order=_order())


AGG_LAST_SQL = f"""{_KEYED}
SELECT customer_key, last(bet_amount ORDER BY {_ORDER}) FILTER (WHERE bet_amount IS NOT NULL)
  AS last_bet_amount FROM keyed GROUP BY 1"""


def agg_where(spark: SparkSession, folder: str) -> DataFrame:
    """Mean stake per betting record (bet count not 0; unknown counts as not 0), else 0."""
    pred = ~F.col("bet_nb").eqNullSafe(F.lit(0.0))
    return A.agg_where(common.typed(spark, folder), KEY, "bet_amount", pred, 0.0, "mean_stake")


AGG_WHERE_SQL = f"""{_KEYED}
SELECT customer_key, coalesce(avg(bet_amount) FILTER (WHERE bet_nb IS DISTINCT FROM 0), 0.0)
  AS mean_stake FROM keyed GROUP BY 1"""


def first_row_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The whole first record of each customer in ledger order, missing values included."""
    cols = ["line_no", "registration_date", "year_of_birth", "gender", "acquisition_channel_id",
            "transaction_date", "bet_nb", "bet_amount", "profit_loss", "deposit_nb", "deposit_amount"]
    return A.first_row_per_key(common.typed(spark, folder), KEY, _order(), cols)


FIRST_ROW_PER_KEY_SQL = f"""{_KEYED}
SELECT customer_key, line_no, registration_date, year_of_birth, gender, acquisition_channel_id,
  transaction_date, bet_nb, bet_amount, profit_loss, deposit_nb, deposit_amount
FROM (SELECT *, row_number() OVER (PARTITION BY customer_key ORDER BY {_ORDER}) AS pos FROM keyed)
WHERE pos = 1"""


def with_group_stat(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's total bet count repeated on every one of the customer's records."""
    out = repeat_group_stat(common.typed(spark, folder), KEY, "bet_nb", "sum", "customer_bet_nb")
    return out.select("line_no", KEY, F.col("customer_bet_nb").cast("double"))


WITH_GROUP_STAT_SQL = f"""{_KEYED}
SELECT line_no, customer_key,
  CAST(coalesce(sum(bet_nb) OVER (PARTITION BY customer_key), 0) AS DOUBLE) AS customer_bet_nb FROM keyed"""


# --- record filters, flags and day counts -----------------------------------------------------

def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger records whose transaction date is known."""
    return common.typed(spark, folder).dropna(subset=["transaction_date"]).select(
        "line_no", KEY, "transaction_date")


DROP_MISSING_SQL = (f"WITH {_TYPED} SELECT line_no, customer_key, transaction_date FROM typed "
                    "WHERE transaction_date IS NOT NULL")


def observation_window(spark: SparkSession, folder: str) -> DataFrame:
    """Imputed records dated on or before the cutoff."""
    df, _ = common.imputed(spark, folder, columns=("transaction_date",))
    return df.filter(F.col("transaction_date") <= C.date_lit(CFG.cutoff)).select(
        "line_no", KEY, "transaction_date")


OBSERVATION_WINDOW_SQL = f"""{_IMPUTED}
SELECT line_no, customer_key, transaction_date FROM imputed WHERE transaction_date <= DATE '2019-04-24'"""


def flag_above(spark: SparkSession, folder: str) -> DataFrame:
    """1 for records whose stake amount is strictly above 100."""
    return common.raw_ledger(spark, folder).select(
        "line_no", C.flag_above("bet_amount", 100).alias("big_stake"))


FLAG_ABOVE_SQL = ("SELECT line_no, CAST(CASE WHEN bet_amount > 100 AND NOT isnan(bet_amount) THEN 1 ELSE 0 END "
                  "AS INTEGER) AS big_stake FROM bet_ledger")


def flag_in(spark: SparkSession, folder: str) -> DataFrame:
    """1 for records whose raw channel code is one of the frequent channels."""
    return common.typed(spark, folder).select(
        "line_no", C.flag_in("acquisition_channel_id", FREQUENT_CHANNELS).alias("frequent_channel"))


FLAG_IN_SQL = f"""WITH {_TYPED}
SELECT line_no, CAST(CASE WHEN acquisition_channel_id IN {FREQUENT_CHANNELS_SQL} THEN 1 ELSE 0 END AS INTEGER)
  AS frequent_channel FROM typed"""


def days_between(spark: SparkSession, folder: str) -> DataFrame:
    """Signed whole days from registration to each transaction."""
    return common.typed(spark, folder).select(
        "line_no", C.days_between("transaction_date", "registration_date").alias("days_since_registration"))


DAYS_BETWEEN_SQL = f"""WITH {_TYPED}
SELECT line_no, CAST(date_diff('day', registration_date, transaction_date) AS INTEGER)
  AS days_since_registration FROM typed"""

EVENTS_END = dt.datetime(2024, 2, 1)


def days_between_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Whole days elapsed from each event time to 2024-02-01 00:00, floored."""
    events = read_table(spark, folder, "events")
    end = F.lit(EVENTS_END.isoformat(sep=" ")).cast("timestamp_ntz")
    return events.select("event_id", "ts", C.elapsed_days(end, F.col("ts")).alias("days_to_end"))


DAYS_BETWEEN_TIMESTAMPS_SQL = """SELECT event_id, ts,
  CAST(floor(date_diff('microsecond', ts, TIMESTAMP '2024-02-01 00:00:00') / 86400000000.0) AS INTEGER)
  AS days_to_end FROM events"""


# --- ordered per-customer operations ----------------------------------------------------------

def event_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days since the same customer's previous record in (date, line) order."""
    return W.event_gaps(common.typed(spark, folder), KEY, "transaction_date", "line_no").select(
        "line_no", KEY, "gap")


EVENT_GAPS_SQL = f"""WITH {_TYPED}
SELECT line_no, customer_key, CAST(date_diff('day', lag(transaction_date) OVER
  (PARTITION BY customer_key ORDER BY transaction_date, line_no), transaction_date) AS INTEGER) AS gap
FROM typed WHERE customer_key IS NOT NULL AND transaction_date IS NOT NULL"""


def order_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's records numbered 1, 2, ... in ledger order."""
    return W.order_events(common.typed(spark, folder), KEY, "transaction_date", "line_no").select(
        "line_no", KEY, "position")


ORDER_EVENTS_SQL = f"""{_KEYED}
SELECT line_no, customer_key, CAST(row_number() OVER (PARTITION BY customer_key ORDER BY {_ORDER}) AS INTEGER)
  AS position FROM keyed"""


# --- labels and joins -------------------------------------------------------------------------

def inactivity_label(spark: SparkSession, folder: str) -> DataFrame:
    """1 for customers whose last known transaction is more than 90 days before 2019-07-23."""
    return label_of(common.typed(spark, folder), KEY, "transaction_date", CFG)


INACTIVITY_LABEL_SQL = f"""{_KEYED}
SELECT customer_key, CAST(CASE WHEN date_diff('day', max(transaction_date), DATE '2019-07-23') > 90
  THEN 1 ELSE 0 END AS INTEGER) AS target FROM keyed GROUP BY 1"""

ORDERS_AS_OF = dt.date(2001, 8, 1)


def inactivity_label_orders(spark: SparkSession, folder: str) -> DataFrame:
    """1 for customers who placed no order in the last 90 days before 2001-08-01."""
    orders = read_table(spark, folder, "orders").select(
        "o_custkey", F.to_date("o_orderdate").alias("o_orderdate")).dropna()
    cfg = DEFAULT_CONFIG.shifted((ORDERS_AS_OF - DEFAULT_CONFIG.as_of).days)
    return label_of(orders, "o_custkey", "o_orderdate", cfg)


INACTIVITY_LABEL_ORDERS_SQL = """SELECT o_custkey, CAST(CASE WHEN date_diff('day', max(CAST(o_orderdate AS DATE)),
  DATE '2001-08-01') > 90 THEN 1 ELSE 0 END AS INTEGER) AS target
FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL GROUP BY 1"""


def attach_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's inactivity label attached to every one of the customer's records."""
    records = common.typed(spark, folder).select("line_no", KEY)
    labels = label_of(common.typed(spark, folder), KEY, "transaction_date", CFG)
    return attach(records, labels, KEY, "inner").select("line_no", KEY, "target")


ATTACH_INNER_SQL = f"""{_KEYED},
labels AS (SELECT customer_key, CAST(CASE WHEN date_diff('day', max(transaction_date), DATE '2019-07-23') > 90
  THEN 1 ELSE 0 END AS INTEGER) AS target FROM keyed GROUP BY 1)
SELECT line_no, customer_key, target FROM keyed JOIN labels USING (customer_key)"""


def attach_left(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's mean gap between observed records attached to each observed record."""
    ledger = common.keyed_typed(spark, folder)
    prep = fit_preprocessing(ledger, CFG, columns=["transaction_date"], bands=())
    # Keep the raw date for the order: a record whose date was filled sorts last.
    imputed = prep.impute(ledger.withColumn("raw_date", F.col("transaction_date")))
    observed = imputed.filter(F.col("transaction_date") <= C.date_lit(CFG.cutoff))
    order = C.packed_ledger_order("raw_date", "line_no")
    gaps = observed.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("transaction_date", order).alias("first"),
        F.max_by("transaction_date", order).alias("last"),
    ).select(KEY, F.when(F.col("n") > 1, F.datediff("last", "first") / (F.col("n") - 1))
             .cast("double").alias("mean_gap"))
    return attach(observed.select("line_no", KEY), gaps, KEY, "left").select("line_no", KEY, "mean_gap")


ATTACH_LEFT_SQL = f"""{_IMPUTED},
observed AS (SELECT * FROM imputed WHERE transaction_date <= DATE '2019-04-24'),
gaps AS (SELECT customer_key, avg(gap) AS mean_gap FROM (
  SELECT customer_key, date_diff('day', lag(transaction_date) OVER
    (PARTITION BY customer_key ORDER BY {LEDGER_ORDER_SQL}), transaction_date) AS gap FROM observed)
  GROUP BY 1)
SELECT line_no, customer_key, CAST(mean_gap AS DOUBLE) AS mean_gap FROM observed LEFT JOIN gaps USING (customer_key)"""
