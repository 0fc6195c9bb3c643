"""Shared inputs of the ledger jobs: typed ledgers and fitted preprocessing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsekit.config import DEFAULT_CONFIG, ChurnConfig
from lapsekit.plans.features import IMPUTED_COLUMNS, Preprocessing, fit_preprocessing
from lapsekit.session import new_table_path, write_table
from lapsekit.sources.ledger import keyed, read_ledger_table, typed_ledger

TRAINING_LEDGER = "bet_ledger"
SCORING_LEDGER = "scoring_ledger"


def raw_ledger(spark: SparkSession, folder: str, name: str = TRAINING_LEDGER) -> DataFrame:
    return read_ledger_table(spark, folder, name)


def typed(spark: SparkSession, folder: str, name: str = TRAINING_LEDGER) -> DataFrame:
    """The typed ledger: null tokens and NaN removed, dates parsed."""
    return typed_ledger(read_ledger_table(spark, folder, name))


def keyed_typed(spark: SparkSession, folder: str, name: str = TRAINING_LEDGER) -> DataFrame:
    """Typed records that name a customer."""
    return keyed(typed(spark, folder, name))


def preprocessing(spark: SparkSession, folder: str, name: str = TRAINING_LEDGER,
                  cfg: ChurnConfig = DEFAULT_CONFIG, all_columns: bool = False) -> Preprocessing:
    return fit_preprocessing(keyed_typed(spark, folder, name), cfg, all_columns)


def imputed(spark: SparkSession, folder: str, name: str = TRAINING_LEDGER,
            columns: tuple[str, ...] = IMPUTED_COLUMNS) -> tuple[DataFrame, Preprocessing]:
    """The keyed records with missing values of ``columns`` filled, and the preprocessing used."""
    ledger = keyed_typed(spark, folder, name)
    prep = fit_preprocessing(ledger, columns=columns, bands=())
    return prep.impute(ledger), prep


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a job's result table to the shared folder and return it read back."""
    return write_table(df, new_table_path(df.sparkSession, name))
