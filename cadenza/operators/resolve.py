"""Resolving seed names to catalog artists from stored searches and a cache.

Resolution is decided once per distinct query name and then joined back to
the seeds, so a name typed in thousands of charts is scored once.  The
per-name tables hold one row per name; AQE's skew-join handling splits the
seed side when one name dominates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.text import name_similarity

CUTOFF = 0.8
LIMIT = 5
RECORD = ["artist_id", "name", "tags", "popularity", "followers"]


def score_name_pairs(pairs: DataFrame, left: str = "query_name", right: str = "hit_name",
                     cutoff: float = CUTOFF) -> DataFrame:
    """Ratcliff/Obershelp score of each distinct (left, right) pair on their
    match keys, the left name as the query; ``match`` when score >= cutoff."""
    distinct = pairs.select(left, right).distinct()
    scored = distinct.withColumn("score", name_similarity(F.col(left), F.col(right)))
    return scored.withColumn("match", F.col("score") >= F.lit(cutoff))


def top_hit_by_name(hits: DataFrame) -> DataFrame:
    """``(query_name, artist_id, name)`` from the first hit of each latest response."""
    return (hits.where(F.col("pos") == 1)
            .select("query_name", F.col("id").alias("artist_id"), "name"))


def fuzzy_hit_by_name(hits: DataFrame, cutoff: float = CUTOFF, limit: int = LIMIT) -> DataFrame:
    """The first of the first ``limit`` hits whose score reaches ``cutoff``,
    even when a later hit scores higher.  One row per resolved name."""
    head = hits.where(F.col("pos") <= limit)
    scores = score_name_pairs(head.select("query_name", F.col("name").alias("hit_name")),
                              cutoff=cutoff)
    passed = (head.join(scores.where("match").withColumnRenamed("hit_name", "name"),
                        ["query_name", "name"]))
    rec = F.struct(F.col("id").alias("artist_id"), "name", "tags", "popularity", "followers", "score")
    return (passed.groupBy("query_name").agg(F.min_by(rec, "pos").alias("r"))
            .select("query_name", "r.*"))


def resolve_top_hit(seeds: DataFrame, hits: DataFrame) -> DataFrame:
    usable = seeds.where("usable").select("entry_id", "chart_id", "ranking", "query_name")
    return usable.join(top_hit_by_name(hits), "query_name").select(
        "entry_id", "chart_id", "ranking", "query_name", "artist_id", "name")


def resolve_fuzzy(seeds: DataFrame, hits: DataFrame, cutoff: float = CUTOFF,
                  limit: int = LIMIT) -> DataFrame:
    usable = seeds.where("usable").select("entry_id", "chart_id", "ranking", "query_name")
    return usable.join(fuzzy_hit_by_name(hits, cutoff, limit), "query_name").select(
        "entry_id", "chart_id", "ranking", "query_name", "artist_id", "name", "score")


def resolve_with_cache(seeds: DataFrame, cache: DataFrame, hits: DataFrame,
                       cutoff: float = CUTOFF, limit: int = LIMIT) -> DataFrame:
    """Exact raw-name cache hits first (no expiry); only misses are searched.

    The rank always comes from the seed, never from the cache.
    """
    usable = seeds.where("usable").select("entry_id", "chart_id", "ranking", "query_name")
    cached = cache.select(F.col("cache_key").alias("query_name"), F.col("id").alias("artist_id"),
                          "name", F.col("genres").alias("tags"), "popularity", "followers")
    from_cache = (usable.join(cached, "query_name")
                  .withColumn("source", F.lit("cache")))
    misses = usable.join(cached.select("query_name"), "query_name", "left_anti")
    from_search = (misses.join(fuzzy_hit_by_name(hits, cutoff, limit).drop("score"), "query_name")
                   .withColumn("source", F.lit("search")))
    cols = ["entry_id", "chart_id", "ranking", "query_name", *RECORD, "source"]
    return from_cache.select(*cols).unionByName(from_search.select(*cols))


def unresolved_seeds(seeds: DataFrame, resolved: DataFrame, responses: DataFrame) -> DataFrame:
    """Seeds resolution drops, with 'empty_name', 'no_search' or 'no_match'."""
    searched = responses.select("query_name").withColumn("searched", F.lit(True))
    missed = seeds.join(resolved.select("entry_id"), "entry_id", "left_anti")
    reason = (F.when(~F.col("usable"), F.lit("empty_name"))
              .when(F.col("searched").isNull(), F.lit("no_search"))
              .otherwise(F.lit("no_match")))
    return (missed.join(searched, "query_name", "left")
            .select("entry_id", "chart_id", "ranking", "query_name", reason.alias("reason")))


def upsert_cache(cache: DataFrame, resolved: DataFrame) -> DataFrame:
    """The cache plus one entry per raw name newly resolved by search.

    Existing entries are kept (rank set to NULL: rank belongs to the seed);
    a name resolves to one artist, so the new entries are one per name.
    """
    cols = ["cache_key", "id", "name", "genres", "popularity", "followers"]
    old = cache.select(*cols)
    new = (resolved.where(F.col("source") == "search")
           .select(F.col("query_name").alias("cache_key"), F.col("artist_id").alias("id"), "name",
                   F.col("tags").alias("genres"), "popularity", "followers")
           .dropDuplicates(["cache_key"]))
    fresh = new.join(old.select("cache_key"), "cache_key", "left_anti")
    return old.unionByName(fresh).withColumn("ranking", F.lit(None).cast("bigint"))


def compact_ranks(resolved: DataFrame) -> DataFrame:
    """Renumber each chart's resolved seeds 1..n by (ranking, entry_id).

    A chart holds at most a hundred entries, so one chart per window group
    is a small, bounded group.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("chart_id").orderBy("ranking", "entry_id")
    return resolved.select("entry_id", "chart_id", "ranking",
                           F.row_number().over(w).cast("bigint").alias("compact_rank"))


def chart_resolution_summary(seeds: DataFrame, resolved: DataFrame,
                             unresolved: DataFrame) -> DataFrame:
    """Per chart: seeds, resolved by source, and rejected by reason."""
    outcome = (resolved.select("chart_id", F.col("source").alias("o"))
               .unionByName(unresolved.select("chart_id", F.col("reason").alias("o"))))
    counts = outcome.groupBy("chart_id").agg(
        F.count("*").alias("n_seeds"),
        *[F.count(F.when(F.col("o") == v, 1)).alias(f"n_{v}")
          for v in ("cache", "search", "empty_name", "no_search", "no_match")])
    return counts


def untagged_entities(resolved: DataFrame) -> DataFrame:
    """Resolved entries with no tags, under the name that was searched."""
    return (resolved.where(F.col("tags").isNull() | (F.size("tags") == 0))
            .select("entry_id", "ranking", "query_name", "artist_id"))
