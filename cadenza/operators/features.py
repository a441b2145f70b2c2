"""Entity features: tag vocabulary, multi-hot indicators, z-scores, vectors.

Tags are atomic values (no splitting at any character).  The vocabulary is a
numbered table that is joined, so it may have any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.positions import numbered

MEASURES = ["ranking", "popularity", "followers"]


def tag_vocabulary(entities: DataFrame, tags_col: str = "tags") -> DataFrame:
    """``(tag, n_entities)``: every distinct tag, counted once per entity row."""
    return (entities.select(F.explode(F.array_distinct(tags_col)).alias("tag"))
            .groupBy("tag").agg(F.count("*").alias("n_entities")))


def vocabulary_table(entities: DataFrame, tags_col: str = "tags") -> DataFrame:
    """``(tag_index, tag)``: the distinct tags numbered from 0 in code-point order."""
    distinct = entities.select(F.explode(tags_col).alias("tag")).distinct()
    return numbered(distinct, "tag", "tag_index").select(F.col("tag_index").cast("int"), "tag")


def multi_hot(entities: DataFrame, vocabulary: DataFrame, key: str = "ranking",
              tags_col: str = "tags") -> DataFrame:
    """Sparse indicators ``(key, tag_index, tag, value=1)``; repeats count once,
    untagged entities have no rows."""
    exploded = entities.select(key, F.explode(F.array_distinct(tags_col)).alias("tag"))
    return (exploded.join(vocabulary, "tag")
            .select(key, "tag_index", "tag", F.lit(1).alias("value")))


def measure_moments(entities: DataFrame, cols: list[str] = MEASURES) -> dict[str, tuple]:
    """Mean, sample deviation and count of non-null values of each column,
    in one aggregate whose single row is collected."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}__m"), F.stddev_samp(x).alias(f"{c}__s"),
                 F.count(x).alias(f"{c}__n")]
    row = entities.agg(*aggs).first()
    return {c: (row[f"{c}__m"], row[f"{c}__s"], row[f"{c}__n"]) for c in cols}


def standardize(entities: DataFrame, cols: list[str] = MEASURES, key: str = "ranking",
                keep: list[str] | None = None) -> DataFrame:
    """``z_<col> = (x - mean) / sd`` with the sample deviation (n - 1).

    NULL stays NULL.  A constant column, or one with fewer than two values,
    gives 0.0 for its non-null values.
    """
    moments = measure_moments(entities, cols)
    out = [key] + list(keep or [])
    for c in cols:
        mean, sd, n = moments[c]
        x = F.col(c).cast("double")
        if n < 2 or sd is None or sd == 0.0:
            z = F.when(x.isNotNull(), F.lit(0.0))
        else:
            z = (x - F.lit(mean)) / F.lit(sd)
        out.append(z.alias(f"z_{c}"))
    return entities.select(*out)


def sparse_vectors(scaled: DataFrame, vocabulary: DataFrame, key: str = "ranking", cols: list[str] = MEASURES,
                   tags_col: str = "tags", keep: tuple = ()) -> DataFrame:
    """``key, *keep, at, value``: the places of each row's feature vector that are
    not plainly 0, and what they hold.

    First come the scaled measures ``z_<col>``, all of which the rows must have, then
    an unscaled 0/1 indicator per tag.  A row takes the space of its own tags, so the
    vocabulary may have any size.
    """
    tags = (multi_hot(scaled, vocabulary, key, tags_col).groupBy(key)
            .agg(F.sort_array(F.collect_list(F.col("tag_index") + len(cols))).alias("_tags")))
    tag_places = F.coalesce("_tags", F.array().cast("array<int>"))
    return scaled.join(tags, key, "left").select(
        key, *keep, F.concat(F.array(*[F.lit(i) for i in range(len(cols))]), tag_places).alias("at"),
        F.concat(F.array(*[F.col(f"z_{c}") for c in cols]), F.transform(tag_places, lambda _: F.lit(1.0))).alias("value"))


def assemble_features(entities: DataFrame, vocabulary: DataFrame, key: str = "ranking",
                      cols: list[str] = MEASURES, tags_col: str = "tags") -> tuple[DataFrame, DataFrame]:
    """Sparse feature vectors ``(key, id, at, value)`` of the entities.

    Returns ``(kept, rejected)``: entities with a NULL z-score cannot be
    placed in feature space and are reported instead of clustered.
    """
    z = standardize(entities, cols, key, keep=["id", tags_col])
    zcols = [f"z_{c}" for c in cols]
    kept = sparse_vectors(z.dropna(subset=zcols), vocabulary, key, cols, tags_col, keep=("id",))
    return kept, z.where(F.greatest(*[F.col(c).isNull() for c in zcols])).select(key, "id", *zcols)


def dense_features(n_tags: int, n_measures: int = len(MEASURES)):
    """The whole vector of a row of :func:`sparse_vectors` as one array."""
    measures = F.slice("value", 1, n_measures)
    if not n_tags:
        return measures
    places = F.sequence(F.lit(n_measures), F.lit(n_measures + n_tags - 1))
    return F.concat(measures, F.transform(places, lambda i: F.array_contains("at", i).cast("double")))
