"""A stored churn model: classifier weights plus the fill values and band codes it was trained with.

Everything is written as small Parquet tables in one folder on shared storage,
so a scoring run on any cluster can reload it:

    <path>/coefficients       feature, position, weight
    <path>/fill_values        column_name, fill_value (text)
    <path>/ordinal_levels     feature, band, code
    <path>/settings           name, value (observation date and horizon)
    <path>/training_customers customer_key (optional)

Doubles are stored as Parquet doubles (bit for bit); fill values as text.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lapsekit.config import DEFAULT_CONFIG, TYPED_LEDGER_COLUMNS, ChurnConfig
from lapsekit.operators.encoding import OrdinalLevels
from lapsekit.operators.imputation import FillValues
from lapsekit.plans.features import Preprocessing
from lapsekit.plans.model import LinearModel

_TYPED_SCHEMA = T.StructType([
    T.StructField(c, T.DateType() if c.endswith("_date") else (
        T.DoubleType() if c in ("bet_nb", "bet_amount", "deposit_nb", "deposit_amount") else (
            T.LongType() if c in ("line_no", "customer_key") else T.StringType())))
    for c in TYPED_LEDGER_COLUMNS
])


@dataclass(frozen=True)
class StoredModel:
    model: LinearModel | None
    preprocessing: Preprocessing | None


def save_model(spark: SparkSession, path: str, model: LinearModel | None = None,
               prep: Preprocessing | None = None, training_customers: DataFrame | None = None) -> str:
    """Write the parts that are given under ``path``; returns ``path``."""
    if model is not None:
        model.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/coefficients")
    if prep is not None:
        prep.fills.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/fill_values")
        prep.levels.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/ordinal_levels")
        cfg = prep.config
        settings = [("as_of", cfg.as_of.isoformat()), ("horizon_days", str(cfg.horizon_days))]
        spark.createDataFrame(settings, "name string, value string").coalesce(1) \
            .write.mode("overwrite").parquet(f"{path}/settings")
    if training_customers is not None:
        training_customers.write.mode("overwrite").parquet(f"{path}/training_customers")
    return path


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def load_model(spark: SparkSession, path: str, base: ChurnConfig = DEFAULT_CONFIG) -> StoredModel:
    """Read back what ``save_model`` wrote; missing parts come back as ``None``."""
    model = None
    if _exists(spark, f"{path}/coefficients"):
        model = LinearModel.from_frame(spark.read.parquet(f"{path}/coefficients"))
    prep = None
    if _exists(spark, f"{path}/fill_values"):
        fills = FillValues.from_frame(spark.read.parquet(f"{path}/fill_values"), _TYPED_SCHEMA)
        levels = OrdinalLevels.from_frame(spark.read.parquet(f"{path}/ordinal_levels"))
        settings = {r["name"]: r["value"] for r in spark.read.parquet(f"{path}/settings").collect()}
        cfg = replace(base, as_of=dt.date.fromisoformat(settings["as_of"]),
                      horizon_days=int(settings["horizon_days"]))
        prep = Preprocessing(fills, levels, cfg)
    return StoredModel(model, prep)
