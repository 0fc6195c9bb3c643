"""The customer feature table: one row per customer with eight features and an inactivity label.

Plan, for a ledger of any size:

1. **Fit** (``fit_preprocessing``): one pass, a keyed count of (column, value)
   pairs with sums beside them, learns the most frequent values, the means and
   which age and tenure bands occur. Only these few values reach the driver.
2. **Project and aggregate once** (``customer_table``): impute, band and flag each
   record, then a single ``groupBy(customer)`` computes the label and all
   features with conditional aggregates. First and last records in ledger
   order come from ``min_by`` / ``max_by`` over one packed ``long`` order key, so
   every aggregation buffer is fixed-width and the aggregation is hash-based
   and partially combined map-side: a customer with a large share of the
   records is pre-aggregated in every input task instead of landing whole in
   one.

This replaces a global sort, a lag window, three joins and a de-duplication
with one keyed shuffle. The stages keep the recipe's meaning:

* the label uses raw dates of all records, before imputation and before the
  cutoff filter;
* records are observed when their *imputed* date is on or before the cutoff;
  a record whose date was missing sorts last in the customer's order, so its
  filled date sets the recency (and can make the mean gap negative);
* attributes (channel, birth band, tenure band) come from the customer's first
  observed record;
* customers without an observed record are not in the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.config import DEFAULT_CONFIG, FEATURES, KEY, LABEL, ORDER, ChurnConfig
from lapsekit.functions.columns import (
    bin_values, cast_strict_int, date_lit, flag_in, lookup, packed_ledger_order,
)
from lapsekit.operators.encoding import OrdinalLevels
from lapsekit.operators.imputation import FillValues, profile_columns

# Fill values the feature recipe needs, and the rest of the imputed ledger.
FEATURE_MODE_COLUMNS = ("registration_date", "year_of_birth", "acquisition_channel_id",
                        "transaction_date")
FEATURE_MEAN_COLUMNS = ("bet_nb", "bet_amount", "deposit_nb")
OTHER_MODE_COLUMNS = ("gender", "profit_loss", "segment")
OTHER_MEAN_COLUMNS = ("deposit_amount",)
IMPUTED_COLUMNS = ("registration_date", "year_of_birth", "gender", "acquisition_channel_id",
                   "transaction_date", "profit_loss", "segment", "bet_nb", "bet_amount",
                   "deposit_nb", "deposit_amount")


def birth_band(year_text: Column, cfg: ChurnConfig) -> Column:
    """Age band of a birth-year text: 0 oldest .. 2 youngest, null outside the edges."""
    return bin_values(cast_strict_int(year_text), cfg.birth_edges)


def tenure_band(registration: Column, cfg: ChurnConfig) -> Column:
    """Tenure band of the days from registration to the cutoff, null outside the edges."""
    return bin_values(F.datediff(date_lit(cfg.cutoff), registration), cfg.tenure_edges)


# Columns that become band codes.
BAND_COLUMNS = ("year_of_birth", "customer_fidelity")


@dataclass(frozen=True)
class Preprocessing:
    """Everything learned from a ledger before features are built: fill values and band codes."""

    fills: FillValues
    levels: OrdinalLevels
    config: ChurnConfig = field(default=DEFAULT_CONFIG)

    def impute(self, df: DataFrame) -> DataFrame:
        return self.fills.apply(df)


def fit_preprocessing(ledger: DataFrame, cfg: ChurnConfig = DEFAULT_CONFIG,
                      all_columns: bool = False, columns: Sequence[str] | None = None,
                      bands: Sequence[str] = BAND_COLUMNS) -> Preprocessing:
    """Learn fill values and observed bands from a typed ledger of keyed records.

    One pass over the ledger (``profile_columns``) learns the most frequent
    values, the means, the bands that known values fall in and how many values
    are missing. A band occurs on the imputed records if a known value falls in
    it or if a missing value is filled with a value in it. ``all_columns`` also
    learns the fill values of columns the features do not use (gender, profit
    and loss, segment, deposit amount). A job that needs less names the fill
    values in ``columns`` and the banded columns in ``bands``; it then reads, and
    can fail on, nothing else. A band column's own fill value is always learned.
    """
    modes = FEATURE_MODE_COLUMNS + (OTHER_MODE_COLUMNS if all_columns else ())
    means = FEATURE_MEAN_COLUMNS + (OTHER_MEAN_COLUMNS if all_columns else ())
    sources = {"year_of_birth": "year_of_birth", "customer_fidelity": "registration_date"}
    if columns is not None:
        wanted = {*columns, *(sources[b] for b in bands)}
        modes = tuple(c for c in FEATURE_MODE_COLUMNS + OTHER_MODE_COLUMNS if c in wanted)
        means = tuple(c for c in FEATURE_MEAN_COLUMNS + OTHER_MEAN_COLUMNS if c in wanted)
    band_of = {"year_of_birth": lambda c: birth_band(c.cast("string"), cfg),
               "customer_fidelity": lambda c: tenure_band(c.cast("date"), cfg)}
    profile = profile_columns(ledger, modes, means, domains={
        f"{b}_band": (sources[b], band_of[b]) for b in bands})
    values = {c: profile[c].mode for c in modes}
    values.update({c: profile[c].mean for c in means})
    fills = FillValues({c: values[c] for c in IMPUTED_COLUMNS if c in values})

    # Bands of the fill values, evaluated with the same expressions as the records.
    filled = ledger.sparkSession.range(1).select(
        F.lit(0), *[band_of[b](F.lit(values[sources[b]])).alias(b) for b in bands]).first()

    def occurring(band: str) -> list[int]:
        seen = set(profile[f"{band}_band"].values)
        if profile[sources[band]].missing > 0 and filled[band] is not None:
            seen.add(filled[band])
        return sorted(seen)

    levels = OrdinalLevels({b: occurring(b) for b in bands})
    return Preprocessing(fills, levels, cfg)


def banded_ledger(ledger: DataFrame, prep: Preprocessing) -> DataFrame:
    """The imputed ledger with ``year_of_birth`` and ``customer_fidelity`` as band codes."""
    cfg = prep.config
    imputed = prep.impute(ledger)
    codes = {
        "year_of_birth": lookup(birth_band(F.col("year_of_birth"), cfg),
                                prep.levels.codes("year_of_birth")).cast("int"),
        "customer_fidelity": lookup(tenure_band(F.col("registration_date"), cfg),
                                    prep.levels.codes("customer_fidelity")).cast("int"),
    }
    return imputed.withColumns(codes)


def customer_aggregates(prep: Preprocessing) -> list[Column]:
    """A customer's label inputs and feature aggregates; the order in which records arrive is irrelevant."""
    cfg, fills = prep.config, prep.fills
    raw_date = F.col("transaction_date")
    date = fills.column("transaction_date")
    observed = date <= date_lit(cfg.cutoff)
    order = F.when(observed, packed_ledger_order(raw_date, F.col(ORDER)))
    bet_nb = fills.column("bet_nb")
    bet_amount = fills.column("bet_amount")
    deposit_nb = fills.column("deposit_nb")
    channel = flag_in(fills.column("acquisition_channel_id"), cfg.frequent_channels)
    birth = birth_band(fills.column("year_of_birth"), cfg)
    tenure = tenure_band(fills.column("registration_date"), cfg)
    return [
        F.max(raw_date).alias("last_known_date"),
        F.count(order).alias("observed_records"),
        F.min_by(date, order).alias("first_date"),
        F.max_by(date, order).alias("last_date"),
        F.min_by(channel, order).alias("channel_flag"),
        F.min_by(birth, order).alias("birth_band"),
        F.min_by(tenure, order).alias("tenure_band"),
        F.sum(F.when(observed, bet_nb)).alias("total_bet_nb"),
        F.sum(F.when(observed, deposit_nb)).alias("total_deposit_nb"),
        F.avg(F.when(observed & (bet_nb != 0), bet_amount)).alias("mean_stake"),
    ]


def customer_table(ledger: DataFrame, prep: Preprocessing, with_label: bool = True) -> DataFrame:
    """The feature table of a typed ledger of keyed records (columns in model order)."""
    return features_of(ledger.groupBy(KEY).agg(*customer_aggregates(prep)), prep, with_label)


def features_of(aggregates: DataFrame, prep: Preprocessing, with_label: bool = True) -> DataFrame:
    """The feature rows of customers whose ``customer_aggregates`` are known; no observed record, no row."""
    cfg = prep.config
    agg = aggregates.filter(F.col("observed_records") > 0)
    recency = F.datediff(date_lit(cfg.cutoff), F.col("last_date"))
    n = F.col("observed_records")
    mean_gap = F.when(n > 1, F.datediff(F.col("last_date"), F.col("first_date")) / (n - 1)) \
        .otherwise(recency)
    cols = [
        F.col(KEY),
        F.col("channel_flag").cast("int").alias("acquisition_channel_id"),
        lookup(F.col("birth_band"), prep.levels.codes("year_of_birth")).cast("int").alias("year_of_birth"),
        lookup(F.col("tenure_band"), prep.levels.codes("customer_fidelity")).cast("int")
        .alias("customer_fidelity"),
        recency.cast("int").alias("ndays_last_transaction"),
        mean_gap.cast("double").alias("frequency_transactions"),
        F.col("total_bet_nb").cast("double"),
        F.col("total_deposit_nb").cast("double"),
        F.coalesce(F.col("mean_stake"), F.lit(0.0)).alias("mean_bet_amount"),
    ]
    if with_label:
        cols.append(inactive_flag(F.col("last_known_date"), cfg).alias(LABEL))
    return agg.select(*cols)


def inactive_flag(last_date: Column, cfg: ChurnConfig) -> Column:
    """1 if the last known date is more than the horizon before ``as_of``; 0 otherwise or if unknown."""
    return F.when(F.datediff(date_lit(cfg.as_of), last_date) > cfg.horizon_days, 1).otherwise(0)


def inactivity_label(df: DataFrame, key: str, date: str, cfg: ChurnConfig = DEFAULT_CONFIG,
                     out: str = LABEL) -> DataFrame:
    """One row per non-null key: 1 if its latest known ``date`` is more than the horizon old."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(
        inactive_flag(F.max(date), cfg).alias(out))


def feature_columns() -> list[str]:
    return [KEY, *FEATURES, LABEL]


def churn_rates(features: DataFrame, by: str) -> DataFrame:
    """Customers, churners and churn rate per value of one feature (null is its own group)."""
    return features.groupBy(by).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.col(LABEL)).cast("long").alias("churners"),
    ).withColumn("churn_rate", F.col("churners") / F.col("customers"))


def build_customer_features(spark: SparkSession, ledger: DataFrame,
                            cfg: ChurnConfig = DEFAULT_CONFIG) -> tuple[DataFrame, Preprocessing]:
    """Fit on ``ledger`` and build its feature table (lazy; the fit runs now)."""
    prep = fit_preprocessing(ledger, cfg)
    return customer_table(ledger, prep), prep
