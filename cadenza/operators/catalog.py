"""Joins of entities and caches with the current catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.text import name_key


def _empty():
    return F.array().cast("array<string>")


def lookup_records(resolved: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach the current record to each resolved seed; ids without one drop."""
    return (resolved.select("entry_id", "ranking", "artist_id")
            .join(catalog.select("artist_id", "name", "tags", "popularity", "followers"), "artist_id")
            .select("entry_id", "ranking", "artist_id", "name", "tags", "popularity", "followers"))


def lookup_tags(ids: DataFrame, catalog: DataFrame, id_col: str = "id") -> DataFrame:
    """Catalog tags for each distinct id; an id without a record keeps [] ."""
    distinct = ids.select(id_col).distinct()
    cat = catalog.select(F.col("artist_id").alias(id_col), F.col("tags").alias("_t"),
                         F.lit(True).alias("_found"))
    return (distinct.join(cat, id_col, "left")
            .select(id_col, F.coalesce("_t", _empty()).alias("tags"),
                    F.coalesce("_found", F.lit(False)).alias("found")))


def backfill_tags(entities: DataFrame, catalog: DataFrame, key: str = "ranking") -> DataFrame:
    """Fill NULL or empty tags from the catalog; measures are never changed."""
    cat = catalog.select(F.col("artist_id").alias("id"), F.col("tags").alias("_cat"))
    empty = F.col("tags").isNull() | (F.size("tags") == 0)
    return (entities.join(cat, "id", "left")
            .select(key, "id",
                    F.when(empty, F.coalesce("_cat", _empty())).otherwise(F.col("tags")).alias("tags"),
                    "popularity", "followers", empty.alias("backfilled")))


def with_catalog_tags(resolved: DataFrame, catalog: DataFrame) -> DataFrame:
    """``resolved`` with the catalog's tags where it has none."""
    cat = catalog.select("artist_id", F.col("tags").alias("_cat"))
    empty = F.col("tags").isNull() | (F.size("tags") == 0)
    return (resolved.join(cat, "artist_id", "left")
            .withColumn("tags", F.when(empty, F.coalesce("_cat", _empty())).otherwise(F.col("tags"))).drop("_cat"))


def refresh_record_cache(cache: DataFrame, catalog: DataFrame) -> DataFrame:
    """Take newer catalog values for cached ids; keep the cached tags when the
    catalog has none.  Keys are never added or removed; rank becomes NULL."""
    cat = catalog.select(F.col("artist_id").alias("id"),
                         *[F.col(c).alias(f"_{c}") for c in ("name", "tags", "popularity",
                                                             "followers", "fetched_at")])
    newer = F.coalesce(F.col("_fetched_at") > F.col("cached_at"), F.lit(False))
    pick = lambda new, old: F.when(newer, F.col(new)).otherwise(F.col(old))
    return (cache.join(cat, "id", "left")
            .select("cache_key", "id", pick("_name", "name").alias("name"),
                    F.when(newer & (F.size("_tags") > 0), F.col("_tags"))
                     .otherwise(F.col("genres")).alias("genres"),
                    pick("_popularity", "popularity").alias("popularity"),
                    pick("_followers", "followers").alias("followers"),
                    F.lit(None).cast("bigint").alias("ranking"),
                    pick("_fetched_at", "cached_at").alias("cached_at"),
                    newer.alias("refreshed")))


def cache_staleness(cache: DataFrame, catalog: DataFrame) -> DataFrame:
    """How far the cached measures of each id are behind the catalog.

    Only entries cached before the catalog's fetch count, and of these the one that
    differs most.  ``staleness`` joins both gaps, each in standard deviations of its
    measure over the catalog; an id that the catalog lacks has none.
    """
    spread = catalog.agg(F.stddev_samp("popularity").alias("popularity"), F.stddev_samp("followers").alias("followers")).first()
    cat = catalog.select(F.col("artist_id").alias("id"), F.col("popularity").alias("_popularity"),
                         F.col("followers").alias("_followers"), "fetched_at")

    def gap(measure: str):
        now = F.col(f"_{measure}").cast("bigint")
        return F.max(F.when(F.col("fetched_at") > F.col("cached_at"), F.abs(now - F.col(measure))).when(now.isNotNull(), 0)).alias(f"{measure}_gap")

    gaps = (cache.join(cat, "id", "left").groupBy("id")
            .agg(F.count("*").alias("n_keys"), F.min("cached_at").alias("oldest_cached_at"), gap("popularity"), gap("followers"),
                 F.count("fetched_at").alias("_found")))
    parts = [F.coalesce(F.col(f"{m}_gap") / F.lit(spread[m]), F.lit(0.0)) if spread[m] else F.lit(0.0) for m in ("popularity", "followers")]
    return gaps.withColumn("staleness", F.when(F.col("_found") > 0, F.hypot(*parts))).drop("_found")


def cache_key_aliases(cache: DataFrame) -> DataFrame:
    """Raw cache keys grouped by the id they point to, with distinct match keys."""
    keys = cache.select("id", "cache_key").withColumn("k", name_key(F.col("cache_key")))
    return keys.groupBy("id").agg(
        F.array_sort(F.collect_list("cache_key")).alias("keys"),
        F.count("*").alias("n_keys"),
        F.count_distinct("k").alias("n_name_keys"))


def approx_tag_counts(records: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct artists per catalog tag from HyperLogLog++ sketches.

    With a relative standard deviation of 1%, a 5% error is five standard
    deviations away.  Sketches merge map-side, so the hot artist and common
    tags never gather into one task.
    """
    tagged = records.select("artist_id", F.explode(F.array_distinct("tags")).alias("tag"))
    return (tagged.groupBy("tag")
            .agg(F.approx_count_distinct("artist_id", relative_sd).cast("double").alias("est_artists")))
