"""The exported entity table: reading its list literals and writing it as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.text import list_literal, parse_list_literal

CSV_COLUMNS = ["id", "name", "genres", "popularity", "followers", "ranking"]

# In the file, "" is an empty text and nothing at all is a null.  Spark's reader
# makes both null unless the former is given another name while reading.
EMPTY = "\u0000"


def read_entity_profiles(profiles: DataFrame) -> DataFrame:
    """Decode ``genres`` list literals into ``tags`` arrays, items exactly as
    written.  ``'[]'`` gives an empty array and NULL stays NULL."""
    return profiles.select(
        "ranking", "id", "name", parse_list_literal(F.col("genres")).alias("tags"),
        F.col("popularity").cast("int").alias("popularity"),
        F.col("followers").cast("bigint").alias("followers"))


def entity_csv_frame(entities: DataFrame) -> DataFrame:
    """Entity rows as CSV fields: tags as list literals, numbers as decimal text."""
    return entities.select(
        "id", "name", list_literal(F.col("tags")).alias("genres"),
        F.col("popularity").cast("string").alias("popularity"),
        F.col("followers").cast("string").alias("followers"),
        F.col("ranking").cast("string").alias("ranking"))


def write_entity_csv(entities: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a headed CSV folder.  Fields holding commas, quotes or line breaks
    are quoted, and quotes are doubled, so they read back unchanged."""
    (entity_csv_frame(entities).write.mode(mode)
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path


def read_entity_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by :func:`write_entity_csv` back as text fields."""
    schema = ", ".join(f"{c} string" for c in CSV_COLUMNS)
    rows = (spark.read.schema(schema).option("header", True).option("quote", '"')
            .option("escape", '"').option("multiLine", True).option("emptyValue", EMPTY).csv(path))
    return rows.select(*[F.when(F.col(c) == EMPTY, "").otherwise(F.col(c)).alias(c) for c in CSV_COLUMNS])
