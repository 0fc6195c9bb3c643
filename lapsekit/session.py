"""Where jobs put the tables they write.

Jobs write their results (feature tables, scores, stored models, stream state)
under the shared folder the cluster names in ``spark.checkpoint.dir``. Only a
local session without that setting gets a private scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

# The folders handed out while a ``result_only`` job runs.
_handed_out: ContextVar[list[str] | None] = ContextVar("handed_out", default=None)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables; set up a local one only in local mode."""
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage that every executor shares")
    path = tempfile.mkdtemp(prefix="lapsekit-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one written table."""
    path = f"{shared_dir(spark)}/lapsekit/{name}/{uuid.uuid4().hex}"
    held = _handed_out.get()
    if held is not None:
        held.append(path)
    return path


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the table read back (this cuts lineage)."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def drop_table(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``new_table_path`` handed out earlier in this run."""
    if "/lapsekit/" not in path or not path.startswith(shared_dir(spark)):
        raise ValueError(f"{path} is not a table folder this library made")
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def result_only(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``job`` with its result written as a table, and all other tables that it has written on the way deleted."""

    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        outer, held, result = _handed_out.get(), [], None
        _handed_out.set(held)
        try:
            table = job(spark, *args, **kwargs)
            result = new_table_path(spark, job.__name__)
            return write_table(table, result)
        finally:
            _handed_out.set(outer)
            for path in held:
                if path != result:
                    drop_table(spark, path)
            if outer is not None and result:
                outer.append(result)

    return run
