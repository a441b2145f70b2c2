"""Named tables that are replaced as a whole: each version is a snapshot of its
own, and a small list of versions says which one is current.

A new version appears to readers in one step, once it is completely written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.session import work_dir


def _versions(spark: SparkSession, name: str) -> str:
    return f"{work_dir(spark)}/cadenza/published/{name}"


def publish(spark: SparkSession, name: str, path: str) -> None:
    """Make the snapshot at ``path`` the current version of table ``name``."""
    version = spark.range(1).select(F.lit(path).alias("path"), F.current_timestamp().alias("published_at"))
    version.coalesce(1).write.mode("append").parquet(_versions(spark, name))


def published_path(spark: SparkSession, name: str) -> str:
    """The folder that holds the current version of ``name``."""
    newest = spark.read.parquet(_versions(spark, name)).orderBy(F.desc("published_at"), F.desc("path")).first()
    return newest["path"]


def read_published(spark: SparkSession, name: str) -> DataFrame:
    """The current version of table ``name``."""
    return spark.read.parquet(published_path(spark, name))
