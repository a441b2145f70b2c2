"""Resolve ranked names as they arrive, with a cache that grows as it goes.

Copies of a seed may arrive in any batch and are counted once when the logs are
read, so no row is dropped for being late.  Batch ``n`` resolves against
the starting cache plus every name that batches before ``n`` resolved by
search, so a replayed batch sees exactly the cache it saw the first time.
A name resolves to the same artist by either route, so the union of all
batches equals the batch resolution however the stream was cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.text import is_blank
from cadenza.operators import resolve as res
from cadenza.streaming import batch_log as B

CACHE_SCHEMA = ("cache_key string, id string, name string, genres array<string>, "
                "popularity int, followers bigint")
RESOLVED_SCHEMA = ("entry_id bigint, chart_id bigint, ranking bigint, query_name string, "
                   "artist_id string, name string, source string")
REJECT_SCHEMA = "entry_id bigint, chart_id bigint, ranking bigint, query_name string, reason string"


def start(seeds: DataFrame, cache: DataFrame, hits: DataFrame, responses: DataFrame,
          out: str, checkpoint: str, available_now: bool = True):
    """``hits`` and ``responses`` are the latest stored search hits and
    responses per name (static tables, reused by every batch)."""
    spark = seeds.sparkSession
    start_cache = cache.select("cache_key", "id", "name", "genres", "popularity", "followers")

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.select("entry_id", "chart_id", "ranking", "query_name", "listed_at").dropDuplicates(["entry_id"])
                .withColumn("usable", ~is_blank(F.col("query_name"))))
        added = B.read_log(spark, f"{out}/cache_log", CACHE_SCHEMA, before=batch_id).drop("batch_id")
        known = start_cache.unionByName(added)
        resolved = res.resolve_with_cache(rows, known, hits).persist()
        B.append_batch(resolved.select(*[c.split()[0] for c in RESOLVED_SCHEMA.split(", ")]),
                       f"{out}/resolved_log", batch_id)
        B.append_batch(res.unresolved_seeds(rows, resolved, responses), f"{out}/reject_log", batch_id)
        new = (resolved.where(F.col("source") == "search")
               .select(F.col("query_name").alias("cache_key"), F.col("artist_id").alias("id"), "name",
                       F.col("tags").alias("genres"), "popularity", "followers")
               .dropDuplicates(["cache_key"]))
        B.append_batch(new.join(known.select("cache_key"), "cache_key", "left_anti"),
                       f"{out}/cache_log", batch_id)
        resolved.unpersist()

    return B.run_stream(seeds, step, checkpoint, available_now)


def resolved(spark: SparkSession, out: str) -> DataFrame:
    rows = B.read_log(spark, f"{out}/resolved_log", RESOLVED_SCHEMA).drop("batch_id")
    return rows.dropDuplicates(["entry_id"])


def rejected(spark: SparkSession, out: str) -> DataFrame:
    rows = B.read_log(spark, f"{out}/reject_log", REJECT_SCHEMA).drop("batch_id")
    return rows.dropDuplicates(["entry_id"])


def final_cache(spark: SparkSession, cache: DataFrame, out: str) -> DataFrame:
    """The starting cache plus every name added by search; rank is NULL."""
    added = B.read_log(spark, f"{out}/cache_log", CACHE_SCHEMA).drop("batch_id")
    base = cache.select("cache_key", "id", "name", "genres", "popularity", "followers")
    return base.unionByName(added).withColumn("ranking", F.lit(None).cast("bigint"))
