"""Cluster profiles: tag counts, top tags, standardised means, members."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.text import list_literal
from cadenza.operators.positions import ordered_positions


def explode_tags(entities: DataFrame, key: str = "ranking", tags_col: str = "tags",
                 keep: tuple = ("id",)) -> DataFrame:
    """One row per tag with its 0-based ``pos``; repeats kept; an untagged
    entity keeps one row with NULL ``pos`` and ``tag``."""
    tags = F.when(F.size(tags_col) > 0, F.col(tags_col))
    return entities.select(key, *keep, F.posexplode_outer(tags).alias("pos", "tag"))


def cluster_tag_counts(labels: DataFrame, entities: DataFrame, key: str = "ranking",
                       tags_col: str = "tags") -> DataFrame:
    """``(cluster, tag, n)``: members carrying each tag (once per member)."""
    tagged = entities.select(key, F.explode(F.array_distinct(tags_col)).alias("tag"))
    return (labels.select(key, "cluster").join(tagged, key)
            .groupBy("cluster", "tag").agg(F.count("*").alias("n")))


def top_tags(counts: DataFrame, n: int = 5) -> DataFrame:
    """``(cluster, top_tags)``: the ``n`` largest counts, ties by tag.

    Each cluster's list is bounded by the vocabulary, and the row-number
    filter against a literal plans as a per-partition group limit.
    """
    rank = F.row_number().over(Window.partitionBy("cluster").orderBy(F.desc("n"), "tag"))
    top = counts.withColumn("rn", rank).where(F.col("rn") <= n)
    return (top.groupBy("cluster")
            .agg(F.array_sort(F.collect_list(F.struct("rn", "tag"))).alias("t"))
            .select("cluster", F.col("t.tag").alias("top_tags")))


def cluster_means(labels: DataFrame, zscores: DataFrame, key: str = "ranking",
                  measures: tuple = ("ranking", "popularity", "followers")) -> DataFrame:
    """Mean of each z-score per cluster, matched by column name."""
    joined = labels.select(key, "cluster").join(zscores, key)
    return joined.groupBy("cluster").agg(
        F.count("*").alias("n_members"),
        *[F.avg(f"z_{m}").alias(f"avg_{m}") for m in measures])


def cluster_summary(means: DataFrame, tops: DataFrame) -> DataFrame:
    """One row per cluster with members; clusters without tagged members get []."""
    return (means.join(tops, "cluster", "left")
            .select("cluster", "n_members", "avg_ranking", "avg_popularity", "avg_followers",
                    F.coalesce("top_tags", F.array().cast("array<string>")).alias("top_tags")))


def write_summary_csv(summary: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Headed CSV with the tag lists written as list literals."""
    (summary.withColumn("top_tags", list_literal(F.col("top_tags")))
     .write.mode(mode).option("header", True).option("escape", '"').csv(path))
    return path


def cluster_members(labels: DataFrame, entities: DataFrame, cluster: int | None = None,
                    key: str = "ranking") -> DataFrame:
    """Members of each cluster in seed order, ``position`` from 0."""
    members = labels.select(key, "cluster")
    if cluster is not None:
        members = members.where(F.col("cluster") == cluster)
    members = members.join(entities.select(key, "name"), key)
    return ordered_positions(members, ["cluster"], key, key).select(
        "cluster", "position", key, "name")


def cluster_profile_long(means: DataFrame,
                         measures: tuple = ("ranking", "popularity", "followers")) -> DataFrame:
    """Wide means to ``(cluster, feature, value)``; NULL means stay as rows."""
    renamed = means.select("cluster", *[F.col(f"avg_{m}").alias(m) for m in measures])
    return renamed.unpivot("cluster", list(measures), "feature", "value")
