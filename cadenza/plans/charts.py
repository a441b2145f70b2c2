"""Every ranked list segmented by itself: resolve its names, scale its measures,
cluster its artists and profile the clusters.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import profiles as prof
from cadenza.operators.catalog import with_catalog_tags
from cadenza.operators.features import MEASURES
from cadenza.operators.group_segments import segment_groups, standardize_within
from cadenza.plans.catalog import current_catalog
from cadenza.plans.resolution import Resolution
from cadenza.session import cut_lineage, run_dir
from cadenza.sources.tables import write_table


def tagged_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The resolved entries of all charts, with catalog tags where they had none."""
    return with_catalog_tags(Resolution(spark, tables_dir).resolved, current_catalog(spark, tables_dir))


def segment_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster the artists of each chart on the chart's own scale and tags.

    Writes the labels, one profile per chart and cluster, and the entries that lack a
    measure and so have no cluster; returns the labels.
    """
    entries, out = tagged_entries(spark, tables_dir), run_dir(spark, "segment_charts")
    scaled = cut_lineage(standardize_within(
        entries.select("entry_id", "chart_id", "artist_id", *MEASURES, "tags"), "chart_id"))
    labels = segment_groups(scaled, "chart_id", "entry_id").drop("chart_id")
    clustered = scaled.join(labels, "entry_id").select("entry_id", "chart_id", "ranking", "artist_id", "cluster")
    clustered = spark.read.parquet(write_table(clustered, f"{out}/labels"))

    within = clustered.select("entry_id", F.struct("chart_id", "cluster").alias("cluster"))
    profiles = prof.cluster_summary(prof.cluster_means(within, scaled, "entry_id"),
                                    prof.top_tags(prof.cluster_tag_counts(within, scaled, "entry_id")))
    write_table(profiles.select("cluster.chart_id", "cluster.cluster", *profiles.columns[1:]), f"{out}/profiles")
    lacking = F.greatest(*[F.col(f"z_{m}").isNull() for m in MEASURES])
    write_table(scaled.where(lacking).select("entry_id", "chart_id", "artist_id", *MEASURES), f"{out}/rejected")
    return clustered
