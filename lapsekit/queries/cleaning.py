"""Ledger cleaning jobs: null tokens, dates, casts, fills, repairs, bands and encodings.

Each job takes a Spark session and the folder holding the ledger tables and
returns the cleaned records keyed by ``line_no``. Jobs that learn something
from the ledger (fill values, band codes) learn it in one aggregation pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsekit.config import DEFAULT_CONFIG, FREQUENT_CHANNELS
from lapsekit.functions import columns as C
from lapsekit.operators.encoding import encode_one_hot as one_hot_columns
from lapsekit.operators.encoding import encode_ranks, one_hot_numbers
from lapsekit.operators.imputation import fit_fill_values
from lapsekit.plans.features import banded_ledger, fit_preprocessing
from lapsekit.plans.store import save_model
from lapsekit.queries import common
from lapsekit.queries.sql_fragments import (
    FREQUENT_CHANNELS_SQL, TOKENS_SQL, birth_band_sql, fills_cte, imputed_cte, levels_cte,
    tenure_band_sql, typed_cte,
)
from lapsekit.session import new_table_path
from lapsekit.sources import ledger as src

CFG = DEFAULT_CONFIG
_TYPED = typed_cte()
_IMPUTED = f"WITH {_TYPED},\n{fills_cte()},\n{imputed_cte()}"


def normalize_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Every null token and NaN of the training ledger as a true null; other values unchanged."""
    df = src.normalize_nulls(common.raw_ledger(spark, folder))
    return df.select("line_no", "customer_key", "registration_date", "year_of_birth", "gender",
                     "acquisition_channel_id", "transaction_date", "profit_loss", "segment",
                     "bet_nb", "bet_amount", "deposit_nb", "deposit_amount")


NORMALIZE_NULLS_SQL = f"""SELECT line_no, customer_key,
  CASE WHEN registration_date IN {TOKENS_SQL} THEN NULL ELSE registration_date END AS registration_date,
  CASE WHEN year_of_birth IN {TOKENS_SQL} THEN NULL ELSE year_of_birth END AS year_of_birth,
  CASE WHEN gender IN {TOKENS_SQL} THEN NULL ELSE gender END AS gender,
  CASE WHEN acquisition_channel_id IN {TOKENS_SQL} THEN NULL ELSE acquisition_channel_id END
    AS acquisition_channel_id,
  CASE WHEN transaction_date IN {TOKENS_SQL} THEN NULL ELSE transaction_date END AS transaction_date,
  CASE WHEN profit_loss IN {TOKENS_SQL} THEN NULL ELSE profit_loss END AS profit_loss,
  CASE WHEN segment IN {TOKENS_SQL} THEN NULL ELSE segment END AS segment,
  CASE WHEN isnan(bet_nb) THEN NULL ELSE bet_nb END AS bet_nb,
  CASE WHEN isnan(bet_amount) THEN NULL ELSE bet_amount END AS bet_amount,
  CASE WHEN isnan(deposit_nb) THEN NULL ELSE deposit_nb END AS deposit_nb,
  CASE WHEN isnan(deposit_amount) THEN NULL ELSE deposit_amount END AS deposit_amount
FROM bet_ledger"""


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The two day/month/two-digit-year dates of the ledger as calendar dates."""
    return common.typed(spark, folder).select("line_no", "registration_date", "transaction_date")


PARSE_DATES_SQL = f"WITH {_TYPED} SELECT line_no, registration_date, transaction_date FROM typed"


def cast_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Birth-year text as an integer; text that is not an integer fails the job."""
    return common.typed(spark, folder).select(
        "line_no", C.cast_strict_int("year_of_birth").alias("year_of_birth"))


CAST_STRICT_SQL = f"WITH {_TYPED} SELECT line_no, CAST(year_of_birth AS INTEGER) AS year_of_birth FROM typed"


def impute_table(spark: SparkSession, folder: str) -> DataFrame:
    """The imputed ledger: text and dates filled with their mode, numbers with their mean."""
    df, _ = common.imputed(spark, folder)
    return df


IMPUTE_TABLE_SQL = f"""{_IMPUTED}
SELECT line_no, customer_key, registration_date, year_of_birth, gender, acquisition_channel_id,
  transaction_date, profit_loss, segment, bet_nb, bet_amount, deposit_nb, deposit_amount
FROM imputed"""


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Missing gender filled with the most frequent gender of the keyed ledger."""
    ledger = common.keyed_typed(spark, folder)
    fills = fit_fill_values(ledger, mode_columns=["gender"])
    return fills.apply(ledger).select("line_no", "gender")


IMPUTE_MODE_SQL = f"{_IMPUTED} SELECT line_no, gender FROM imputed"


def impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Missing stake amounts filled with the mean stake of the keyed ledger."""
    ledger = common.keyed_typed(spark, folder)
    fills = fit_fill_values(ledger, mean_columns=["bet_amount"])
    return fills.apply(ledger).select("line_no", "bet_amount")


IMPUTE_MEAN_SQL = f"{_IMPUTED} SELECT line_no, bet_amount FROM imputed"


def impute_from(spark: SparkSession, folder: str) -> DataFrame:
    """Missing registration date taken from the same record's transaction date."""
    return common.typed(spark, folder).select(
        "line_no", C.impute_from("registration_date", "transaction_date").alias("registration_date"))


IMPUTE_FROM_SQL = (f"WITH {_TYPED} SELECT line_no, coalesce(registration_date, transaction_date) "
                   "AS registration_date FROM typed")


def channel_flag(spark: SparkSession, folder: str) -> DataFrame:
    """1 for records whose imputed acquisition channel is one of the frequent channels."""
    df, _ = common.imputed(spark, folder, columns=("acquisition_channel_id",))
    return df.select("line_no", C.flag_in("acquisition_channel_id", FREQUENT_CHANNELS)
                     .alias("acquisition_channel_id"))


CHANNEL_FLAG_SQL = f"""{_IMPUTED}
SELECT line_no, CAST(CASE WHEN acquisition_channel_id IN {FREQUENT_CHANNELS_SQL} THEN 1 ELSE 0 END
  AS INTEGER) AS acquisition_channel_id FROM imputed"""


def age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Imputed birth year banded into three age bands, coded by rank among occurring bands."""
    ledger = common.keyed_typed(spark, folder)
    prep = fit_preprocessing(ledger, CFG, columns=(), bands=["year_of_birth"])
    return banded_ledger(ledger, prep).select("line_no", "year_of_birth")


_BANDED = f"{_IMPUTED},\n{levels_cte()}"

AGE_BAND_SQL = f"""{_BANDED}
SELECT line_no, bl.code AS year_of_birth FROM imputed
LEFT JOIN birth_levels bl ON bl.band = {birth_band_sql('year_of_birth')}"""


def tenure_band(spark: SparkSession, folder: str) -> DataFrame:
    """Days from registration to the cutoff banded into three tenure bands, coded by rank."""
    ledger = common.keyed_typed(spark, folder)
    prep = fit_preprocessing(ledger, CFG, columns=(), bands=["customer_fidelity"])
    return banded_ledger(ledger, prep).select("line_no", "customer_fidelity")


TENURE_BAND_SQL = f"""{_BANDED}
SELECT line_no, tl.code AS customer_fidelity FROM imputed
LEFT JOIN tenure_levels tl ON tl.band = {tenure_band_sql('registration_date')}"""


def replace_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Gender values that are exactly 'f' replaced by 'F'."""
    return common.typed(spark, folder).select(
        "line_no", C.replace_literal("gender", "f", "F").alias("gender"))


REPLACE_LITERAL_SQL = (f"WITH {_TYPED} SELECT line_no, CASE WHEN gender = 'f' THEN 'F' ELSE gender END "
                       "AS gender FROM typed")


def replace_regex(spark: SparkSession, folder: str) -> DataFrame:
    """Every white-space character removed from gender values."""
    return common.typed(spark, folder).select(
        "line_no", C.replace_regex("gender", r"[ \t\n\r\f\x0B]", "").alias("gender"))


REPLACE_REGEX_SQL = (f"WITH {_TYPED} SELECT line_no, regexp_replace(gender, '[ \\t\\n\\r\\f\\v]', '', 'g') "
                     "AS gender FROM typed")


def repair_category(spark: SparkSession, folder: str) -> DataFrame:
    """Imputed gender values containing neither 'M' nor 'F' replaced by the most frequent gender."""
    df, prep = common.imputed(spark, folder, columns=("gender",))
    mode = prep.fills.values["gender"]
    return df.select("line_no", C.repair_category("gender", "[MF]", mode).alias("gender"))


REPAIR_CATEGORY_SQL = f"""{_IMPUTED}
SELECT line_no, CASE WHEN regexp_matches(gender, '[MF]') THEN gender ELSE (SELECT gender FROM fills) END
  AS gender FROM imputed"""


def gender_flag(spark: SparkSession, folder: str) -> DataFrame:
    """1 for records whose repaired gender is exactly 'F'."""
    df, prep = common.imputed(spark, folder, columns=("gender",))
    mode = prep.fills.values["gender"]
    repaired = C.repair_category("gender", "[MF]", mode)
    return df.select("line_no", C.flag_equals(repaired, "F").alias("gender"))


GENDER_FLAG_SQL = f"""{_IMPUTED}
SELECT line_no, CAST(CASE WHEN (CASE WHEN regexp_matches(gender, '[MF]') THEN gender
  ELSE (SELECT gender FROM fills) END) = 'F' THEN 1 ELSE 0 END AS INTEGER) AS gender FROM imputed"""


def repair_numeric_text(spark: SparkSession, folder: str) -> DataFrame:
    """Profit and loss text read as numbers, comma-exponent tails mapped to zero."""
    return common.typed(spark, folder).select(
        "line_no", C.repair_numeric_text("profit_loss").alias("profit_loss"))


REPAIR_NUMERIC_TEXT_SQL = f"""WITH {_TYPED}
SELECT line_no, coalesce(TRY_CAST(regexp_replace(profit_loss, '[0-9,]+E-[0-9]+$', '0.0') AS DOUBLE),
  CAST(profit_loss AS DOUBLE)) AS profit_loss FROM typed"""


def bin_values(spark: SparkSession, folder: str) -> DataFrame:
    """Birth years in right-closed bins (1900, 1959], (1959, 1984], (1984, 2001]."""
    return common.typed(spark, folder).select(
        "line_no", C.bin_values(C.cast_strict_int("year_of_birth"), CFG.birth_edges).alias("birth_bin"))


BIN_VALUES_SQL = (f"WITH {_TYPED} SELECT line_no, {birth_band_sql('year_of_birth')} AS birth_bin "
                  "FROM typed")


def encode_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct observed birth years coded 0..k-1 in ascending numeric order."""
    years = common.keyed_typed(spark, folder).select(
        "line_no", C.cast_strict_int("year_of_birth").alias("year_code"))
    return encode_ranks(years, "year_code")


ENCODE_ORDINAL_SQL = f"""WITH {_TYPED},
years AS (SELECT line_no, CAST(year_of_birth AS INTEGER) AS y FROM typed WHERE customer_key IS NOT NULL),
codes AS (SELECT y, CAST(row_number() OVER (ORDER BY y) - 1 AS INTEGER) AS code
          FROM (SELECT DISTINCT y FROM years WHERE y IS NOT NULL))
SELECT line_no, code AS year_code FROM years LEFT JOIN codes USING (y)"""


def encode_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """The birth bin one-hot encoded with declared levels 0, 1, 2, dropping the first level."""
    bins = common.typed(spark, folder).select(
        "line_no", C.bin_values(C.cast_strict_int("year_of_birth"), CFG.birth_edges).alias("year_of_birth"))
    return one_hot_columns(bins, "year_of_birth", [0, 1, 2])


ENCODE_ONE_HOT_SQL = f"""WITH {_TYPED}, b AS (SELECT line_no, {birth_band_sql('year_of_birth')} AS b FROM typed)
SELECT line_no, CAST(CASE WHEN b = 1 THEN 1 ELSE 0 END AS INTEGER) AS year_of_birth_1,
  CAST(CASE WHEN b = 2 THEN 1 ELSE 0 END AS INTEGER) AS year_of_birth_2 FROM b"""


def encode_table(spark: SparkSession, folder: str) -> DataFrame:
    """The imputed ledger with both banded columns coded ordinally, placed after the others."""
    ledger = common.keyed_typed(spark, folder)
    prep = fit_preprocessing(ledger, CFG)
    return banded_ledger(ledger, prep).select(
        "line_no", "customer_key", "acquisition_channel_id", "transaction_date", "bet_nb",
        "bet_amount", "deposit_nb", "year_of_birth", "customer_fidelity")


ENCODE_TABLE_SQL = f"""{_BANDED}
SELECT line_no, customer_key, acquisition_channel_id, transaction_date, bet_nb, bet_amount, deposit_nb,
  bl.code AS year_of_birth, tl.code AS customer_fidelity FROM imputed
LEFT JOIN birth_levels bl ON bl.band = {birth_band_sql('year_of_birth')}
LEFT JOIN tenure_levels tl ON tl.band = {tenure_band_sql('registration_date')}"""


CATEGORICAL_COLUMNS = ("year_of_birth", "gender", "acquisition_channel_id", "segment")


def encode_one_hot_table(spark: SparkSession, folder: str) -> DataFrame:
    """All categorical columns of the imputed ledger one-hot encoded with learned levels.

    Each row lists the numbers of its indicators that are 1. The levels, with the indicator number,
    column and value of each, are written beside it to ``one_hot_levels`` in the shared folder.
    """
    ledger, _ = common.imputed(spark, folder, columns=CATEGORICAL_COLUMNS)
    return common.written(one_hot_numbers(ledger.select("line_no", *CATEGORICAL_COLUMNS), CATEGORICAL_COLUMNS)
                          .drop(*CATEGORICAL_COLUMNS), "one_hot")


ENCODE_ONE_HOT_TABLE_SQL = f"""{_IMPUTED},
cells AS (SELECT line_no, unnest([1, 2, 3, 4]) AS place,
  unnest([year_of_birth, gender, acquisition_channel_id, segment]) AS value FROM imputed),
levels AS (SELECT place, value, row_number() OVER (PARTITION BY place ORDER BY value) AS level
  FROM (SELECT DISTINCT place, value FROM cells WHERE value IS NOT NULL)),
numbered AS (SELECT place, value, row_number() OVER (ORDER BY place, level) - 1 AS number FROM levels WHERE level > 1)
SELECT line_no, CAST(coalesce(list(number ORDER BY number) FILTER (number IS NOT NULL), []) AS INTEGER[]) AS ones,
  CAST((SELECT count(*) FROM numbered) AS INTEGER) AS width
FROM cells LEFT JOIN numbered USING (place, value) GROUP BY line_no"""


def select_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """The text-typed columns of the typed ledger, chosen from its schema, with the row id."""
    df = common.typed(spark, folder)
    text = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.select("line_no", *text)


SELECT_CATEGORICAL_SQL = (f"WITH {_TYPED} SELECT line_no, year_of_birth, gender, acquisition_channel_id, "
                          "profit_loss, segment FROM typed")


def fill_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """The fill value learned for each ledger column, stored with the model folder."""
    _, prep = common.imputed(spark, folder)
    path = save_model(spark, new_table_path(spark, "preprocessing"), prep=prep)
    return spark.read.parquet(f"{path}/fill_values")


def ordinal_levels(spark: SparkSession, folder: str) -> DataFrame:
    """The learned band-to-code maps of the birth and tenure bands, stored with the model folder."""
    prep = common.preprocessing(spark, folder)
    path = save_model(spark, new_table_path(spark, "preprocessing"), prep=prep)
    return spark.read.parquet(f"{path}/ordinal_levels")


ORDINAL_LEVELS_SQL = f"""{_BANDED}
SELECT 'year_of_birth' AS feature, CAST(band AS INTEGER) AS band, code FROM birth_levels
UNION ALL SELECT 'customer_fidelity', CAST(band AS INTEGER), code FROM tenure_levels"""
