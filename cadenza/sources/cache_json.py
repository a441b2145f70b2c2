"""Key-to-record JSON snapshots of the resolution cache, one entry per line.

Each line is ``{"<cache_key>": {"id", "name", "genres", "popularity",
"followers", "ranking"}}``.  One entry per line keeps the snapshot splittable,
unlike a single indented object.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_TYPE = ("struct<id:string,name:string,genres:array<string>,popularity:int,"
               "followers:bigint,ranking:bigint>")
CACHE_COLUMNS = ["cache_key", "id", "name", "genres", "popularity", "followers", "ranking"]
CACHE_SCHEMA = ("cache_key string, id string, name string, genres array<string>, "
                "popularity int, followers bigint, ranking bigint")


def cache_lines(cache: DataFrame) -> DataFrame:
    """``(cache_key, line)`` with each entry as a one-key JSON object."""
    record = F.struct("id", "name", "genres", "popularity", "followers", "ranking")
    return cache.select("cache_key", F.to_json(F.create_map("cache_key", record)).alias("line"))


def write_cache_json(cache: DataFrame, path: str, mode: str = "errorifexists") -> str:
    cache_lines(cache).select("line").write.mode(mode).text(path)
    return path


def parse_cache_lines(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Turn snapshot lines back into cache rows; NULL ranking where absent."""
    parsed = F.from_json(F.col(line_col), f"map<string,{RECORD_TYPE}>")
    return (lines.select(F.explode(parsed).alias("cache_key", "r"))
            .select("cache_key", "r.id", "r.name",
                    F.coalesce("r.genres", F.array().cast("array<string>")).alias("genres"),
                    "r.popularity", "r.followers", "r.ranking"))


def read_cache_json(spark: SparkSession, path: str) -> DataFrame:
    """Load a snapshot folder; a missing folder is an empty cache, not an error."""
    try:
        lines = spark.read.text(path)
    except AnalysisException:
        return spark.createDataFrame([], CACHE_SCHEMA)
    return parse_cache_lines(lines)
