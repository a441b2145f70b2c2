"""Jobs that read charts and catalog together: related charts, how categories are
received, and a resolution cache that keeps the tags fetched for it.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.operators import resolve as res
from cadenza.operators.graph import shared_counts
from cadenza.plans.catalog import current_catalog
from cadenza.plans.resolution import Resolution
from cadenza.session import cut_lineage, run_dir
from cadenza.sources.tables import read_table, write_table


def chart_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of charts with resolved artists in common, by how many they share.

    Charts with equally many have the same rank.  The rank comes from the number
    of pairs per count, so the pairs themselves are never sorted or shuffled.  They
    are written once as a table, which takes a few bytes a pair.
    """
    entries = cut_lineage(Resolution(spark, tables_dir).resolved.select("artist_id", "chart_id").distinct())
    pairs = spark.read.parquet(write_table(shared_counts(entries, "chart_id", "artist_id"), f"{run_dir(spark, 'chart_overlap')}/pairs"))
    above = Window.orderBy(F.desc("n_shared")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (pairs.groupBy("n_shared").agg(F.count("*").alias("n"))
             .select("n_shared", (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).alias("rank")))
    return (pairs.join(F.broadcast(ranks), "n_shared")  # one row per count
            .select(F.col("src").alias("chart_a"), F.col("dst").alias("chart_b"), "n_shared", "rank"))


def category_reception(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popularity, followers and chart positions of the artists of each category.

    Artists count once per category, chart entries each time.  Categories without
    artists are listed with counts of 0 and null means.
    """
    taxonomy = read_table(spark, tables_dir, "genre_taxonomy")
    catalog = cut_lineage(current_catalog(spark, tables_dir).select("artist_id", "tags", "popularity", "followers"))
    members = (catalog.select("artist_id", "popularity", "followers", F.explode("tags").alias("tag"))
               .join(taxonomy, "tag").select("category", "artist_id", "popularity", "followers").distinct())
    entries = (Resolution(spark, tables_dir).resolved.groupBy("artist_id")
               .agg(F.count("*").alias("n"), F.sum("ranking").alias("rankings"), F.count("ranking").alias("n_ranked")))
    received = members.join(entries, "artist_id", "left").groupBy("category").agg(
        F.count("*").alias("n_artists"), F.avg("popularity").alias("avg_popularity"), F.avg("followers").alias("avg_followers"),
        F.sum("n").alias("n_entries"), F.try_divide(F.sum("rankings"), F.sum("n_ranked")).alias("avg_ranking"))
    return (taxonomy.select("category").distinct().join(received, "category", "left")
            .select("category", F.coalesce("n_artists", F.lit(0)).alias("n_artists"), "avg_popularity", "avg_followers",
                    F.coalesce("n_entries", F.lit(0)).alias("n_entries"), "avg_ranking"))


def save_backfilled_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the resolution cache with the catalog's tags where a name of the
    charts was found without any, so the next run need not fetch them again.

    The snapshot is a new one; the cache that was read stays as it is.
    """
    charts = Resolution(spark, tables_dir)
    looked_up = charts.resolved.select(F.col("query_name").alias("cache_key")).distinct().withColumn("_used", F.lit(True))
    fetched = current_catalog(spark, tables_dir).select(F.col("artist_id").alias("id"), F.col("tags").alias("_tags"))
    backfilled = F.col("_used").isNotNull() & (F.size("genres") == 0) & (F.coalesce(F.size("_tags"), F.lit(0)) > 0)
    cache = (res.upsert_cache(charts.cache, charts.resolved).join(looked_up, "cache_key", "left").join(fetched, "id", "left")
             .select("cache_key", "id", "name", F.when(backfilled, F.col("_tags")).otherwise(F.col("genres")).alias("genres"),
                     "popularity", "followers", F.lit(None).cast("bigint").alias("ranking"), backfilled.alias("backfilled")))
    return spark.read.parquet(write_table(cache, f"{run_dir(spark, 'save_backfilled_tags')}/record_cache"))
