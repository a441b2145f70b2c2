"""Entity segmentation jobs: entity table -> features -> k-means -> profiles.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
:class:`Segmentation` holds the shared steps so a caller running several of
them (as :func:`segment_entities` does) fits the model once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import features as feat
from cadenza.operators import kmeans as km
from cadenza.operators import profiles as prof
from cadenza.operators.geometry import principal_plane, silhouettes
from cadenza.session import cut_lineage, run_dir
from cadenza.sources.feature_file import read_feature_csv, write_feature_csv
from cadenza.sources.profiles import read_entity_csv, read_entity_profiles, write_entity_csv
from cadenza.sources.snapshots import publish
from cadenza.sources.tables import read_table, write_table

K = 10
RESTARTS = 10
SEED = 42
ELBOW_KS = range(1, 31)

# DuckDB statement of read_entity_profiles: each quoted item of the genres
# list literal, in order and exactly as written; NULL stays NULL.
READ_PROFILES_SQL = """
SELECT ranking, id, name,
       CASE WHEN genres IS NOT NULL THEN
         list_transform(regexp_extract_all(genres, '''[^'']*''|"[^"]*"'),
                        lambda x: substr(x, 2, length(x) - 2)) END AS tags,
       CAST(popularity AS INTEGER) AS popularity, CAST(followers AS BIGINT) AS followers
FROM artist_profiles
"""

# DuckDB statement of tag_vocabulary: entity rows carrying each distinct tag.
TAG_VOCABULARY_SQL = f"""
SELECT tag, count(*) AS n_entities
FROM (SELECT DISTINCT ranking, unnest(tags) AS tag FROM ({READ_PROFILES_SQL}))
GROUP BY tag
"""

# DuckDB statement of standardize: sample z-scores per measure; a column with
# fewer than two values or no spread gives 0.0, and NULL stays NULL.
STANDARDIZE_SQL = f"""
WITH p AS ({READ_PROFILES_SQL}), m AS (
  SELECT avg(ranking) AS mr, stddev_samp(ranking) AS sr, count(ranking) AS nr,
         avg(popularity) AS mp, stddev_samp(popularity) AS sp, count(popularity) AS np,
         avg(followers) AS mf, stddev_samp(followers) AS sf, count(followers) AS nf
  FROM p
)
SELECT ranking,
  CASE WHEN ranking IS NULL THEN NULL WHEN nr < 2 OR coalesce(sr, 0) = 0 THEN 0.0
       ELSE (ranking - mr) / sr END AS z_ranking,
  CASE WHEN popularity IS NULL THEN NULL WHEN np < 2 OR coalesce(sp, 0) = 0 THEN 0.0
       ELSE (popularity - mp) / sp END AS z_popularity,
  CASE WHEN followers IS NULL THEN NULL WHEN nf < 2 OR coalesce(sf, 0) = 0 THEN 0.0
       ELSE (followers - mf) / sf END AS z_followers
FROM p, m
"""

# DuckDB statement of explode_tags: one row per tag with its 0-based position;
# an entity with NULL or no tags keeps one row with NULL position and tag.
EXPLODE_TAGS_SQL = f"""
WITH p AS ({READ_PROFILES_SQL})
SELECT ranking, id, CAST(i - 1 AS INTEGER) AS pos, tags[i] AS tag
FROM (SELECT * FROM p WHERE len(tags) > 0) t, range(1, len(tags) + 1) AS r(i)
UNION ALL
SELECT ranking, id, NULL, NULL FROM p WHERE tags IS NULL OR len(tags) = 0
"""


class Segmentation:
    """The segmentation of one entity table, computed step by step on demand."""

    def __init__(self, spark: SparkSession, tables_dir: str, k: int = K,
                 restarts: int = RESTARTS, seed: int = SEED, entities: DataFrame | None = None):
        """``entities`` are segmented instead of the stored ones if given."""
        if entities is not None:
            self.entities = entities
        self.spark, self.tables_dir = spark, tables_dir
        self.k, self.restarts, self.seed = k, restarts, seed

    @cached_property
    def entities(self) -> DataFrame:
        return read_entity_profiles(read_table(self.spark, self.tables_dir, "artist_profiles"))

    @cached_property
    def vocabulary_table(self) -> DataFrame:
        return cut_lineage(feat.vocabulary_table(self.entities))

    @cached_property
    def n_tags(self) -> int:
        return self.vocabulary_table.count()

    @property
    def vocabulary(self) -> list[str]:
        """The tags in order, for what needs them in one place, such as a header."""
        return [row["tag"] for row in self.vocabulary_table.orderBy("tag_index").collect()]

    @cached_property
    def zscores(self) -> DataFrame:
        return feat.standardize(self.entities)

    @cached_property
    def assembled(self) -> tuple[DataFrame, DataFrame]:
        kept, rejected = feat.assemble_features(self.entities, self.vocabulary_table)
        return cut_lineage(kept), rejected

    @property
    def points(self) -> DataFrame:
        """Sparse feature vectors, which all fitting works on."""
        return self.assembled[0]

    @property
    def features(self) -> DataFrame:
        """The same vectors as arrays with a place for every tag."""
        return self.points.select("ranking", "id", feat.dense_features(self.n_tags).alias("features"))

    @property
    def rejected(self) -> DataFrame:
        return self.assembled[1]

    def fit(self, ks: list[int]) -> list[km.Model]:
        return km.fit_many(self.points, ks, self.restarts, self.seed, dim=len(feat.MEASURES) + self.n_tags)

    @cached_property
    def model(self) -> km.Model | None:
        """The best fit with ``k`` clusters, or with as many as there are distinct
        vectors; None for an empty table."""
        if "_sweep" in self.__dict__ and self.k in self._sweep:
            return self._sweep[self.k]
        best = km.best_models(self.fit([self.k]))
        return best[max(best)] if best else None

    @cached_property
    def labels(self) -> DataFrame:
        if self.model is None:
            return self.points.limit(0).select("ranking", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
        return cut_lineage(km.assign_clusters(self.points, self.model.centers))

    def elbow(self, ks=ELBOW_KS) -> DataFrame:
        """Best-of-restarts inertia for each k (capped at the number of distinct
        vectors); k = 1 is the exact total sum of squares.  Every (k, restart)
        model is seeded by (k, restart) alone, so the k of the final fit, when
        swept, is that same fit and is reused."""
        self._sweep = best = km.best_models(self.fit(list(ks)))
        rows = [(k, best[k].inertia, round(best[k].inertia, 4)) for k in ks if k in best]
        return self.spark.createDataFrame(rows, "k int, inertia double, rounded double")

    @cached_property
    def tag_counts(self) -> DataFrame:
        return prof.cluster_tag_counts(self.labels, self.entities)

    @cached_property
    def means(self) -> DataFrame:
        return prof.cluster_means(self.labels, self.zscores)

    @cached_property
    def summary(self) -> DataFrame:
        return prof.cluster_summary(self.means, prof.top_tags(self.tag_counts))


def read_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entity table with its tag list literals decoded."""
    return Segmentation(spark, tables_dir).entities


def explode_entity_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.explode_tags(Segmentation(spark, tables_dir).entities)


def entity_tag_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.tag_vocabulary(Segmentation(spark, tables_dir).entities)


def multi_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    seg = Segmentation(spark, tables_dir)
    return feat.multi_hot(seg.entities, seg.vocabulary_table)


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Segmentation(spark, tables_dir).zscores


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept feature vectors; rejected entities are written beside them."""
    seg = Segmentation(spark, tables_dir)
    write_table(seg.rejected, f"{run_dir(spark, 'assemble_features')}/rejected")
    return seg.features


def fit_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return km.centers_frame(spark, Segmentation(spark, tables_dir).model)


def assign_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Segmentation(spark, tables_dir).labels


def cluster_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-cluster means of every feature over the assigned members, long form."""
    seg = Segmentation(spark, tables_dir)
    members = seg.labels.select("ranking", "cluster")
    sizes = {row["cluster"]: row["count"] for row in members.groupBy("cluster").count().collect()}
    sums = (members.join(seg.points, "ranking").select("cluster", F.explode(F.arrays_zip("at", "value")).alias("f"))
            .groupBy("cluster", F.col("f.at").alias("at")).agg(F.sum("f.value").alias("sum")))
    measures = spark.createDataFrame(list(enumerate(feat.MEASURES)), "at int, feature string")
    names = measures.union(seg.vocabulary_table.select(F.col("tag_index") + len(feat.MEASURES), "tag"))
    if not sizes:
        return members.select("cluster", F.lit("").alias("feature"), F.lit(0.0).alias("value"))
    every = F.explode(F.array(*[F.struct(F.lit(c).alias("cluster"), F.lit(n).alias("n")) for c, n in sizes.items()]))
    return (names.select("at", "feature", every.alias("c")).select("at", "feature", "c.cluster", "c.n").join(sums, ["cluster", "at"], "left")
            .select("cluster", "feature", (F.coalesce("sum", F.lit(0.0)) / F.col("n")).alias("value")))


def inertia(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of squared distances of the assigned entities to their centres."""
    seg = Segmentation(spark, tables_dir)
    return seg.labels.agg(F.lit(seg.model.k if seg.model else 0).alias("k"),
                          F.sum(F.col("distance") * F.col("distance")).alias("inertia"))


def elbow_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Segmentation(spark, tables_dir).elbow()


def cluster_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Segmentation(spark, tables_dir).tag_counts


def cluster_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Segmentation(spark, tables_dir).means


def top_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.top_tags(Segmentation(spark, tables_dir).tag_counts)


def cluster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    seg = Segmentation(spark, tables_dir)
    summary = cut_lineage(seg.summary)
    prof.write_summary_csv(summary, f"{run_dir(spark, 'cluster_summary')}/summary_csv")
    return summary


def cluster_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    seg = Segmentation(spark, tables_dir)
    return prof.cluster_members(seg.labels, seg.entities)


def cluster_profile_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.cluster_profile_long(Segmentation(spark, tables_dir).means)


def graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One node per entity; the cluster label is NULL for unfeatured ones."""
    seg = Segmentation(spark, tables_dir)
    return (seg.entities.join(seg.labels.select("ranking", "cluster"), "ranking", "left")
            .select("ranking", "id", "name", "cluster",
                    F.coalesce("tags", F.array().cast("array<string>")).alias("tags")))


def segment_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end: writes labels, summary, elbow curve and rejects; returns the summary."""
    seg = Segmentation(spark, tables_dir)
    out = run_dir(spark, "segment_entities")
    write_table(seg.rejected, f"{out}/rejected")
    write_table(seg.elbow(), f"{out}/elbow")
    write_table(seg.labels, f"{out}/labels")
    summary = cut_lineage(seg.summary)
    prof.write_summary_csv(summary, f"{out}/summary_csv")
    return summary


def export_entity_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the published entity CSV and read it back as text.

    Readers find the folder under the name ``entity_csv``; the one it replaces stays
    whole for those who are still reading it."""
    path = write_entity_csv(Segmentation(spark, tables_dir).entities, f"{run_dir(spark, 'export_entity_csv')}/entities_csv")
    publish(spark, "entity_csv", path)
    return read_entity_csv(spark, path)


def export_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the published feature CSV (``feature_csv``), a line per entity with one
    named column per tag, and read it back by position."""
    seg = Segmentation(spark, tables_dir)
    table = seg.zscores.join(seg.entities.select("ranking", "tags"), "ranking").withColumnRenamed("ranking", "entity")
    path = write_feature_csv(table, seg.vocabulary, f"{run_dir(spark, 'export_feature_table')}/features_csv")
    publish(spark, "feature_csv", path)
    return read_feature_csv(spark, path, 4 + seg.n_tags)


def cluster_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the members of each cluster fit it rather than the next one, from 1
    (well) to -1; the labels judged are written beside it."""
    seg = Segmentation(spark, tables_dir)
    write_table(seg.labels.select("ranking", "cluster"), f"{run_dir(spark, 'cluster_silhouette')}/labels")
    return (silhouettes(seg.features, seg.labels).groupBy("cluster")
            .agg(F.count("*").alias("n_members"), F.avg("silhouette").alias("mean_silhouette")))


def project_entities_2d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clustered entity's place on the plane of the two principal components."""
    seg = Segmentation(spark, tables_dir)
    return (principal_plane(seg.features).join(seg.features.select("ranking", "id"), "ranking")
            .join(seg.labels.select("ranking", "cluster"), "ranking").select("ranking", "id", "pc1", "pc2", "cluster"))
