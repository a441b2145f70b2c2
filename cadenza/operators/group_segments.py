"""K-means inside each of many groups, such as one segmentation per ranked list.

Every group has its own scaling and tag vocabulary.  Nearly all groups are small, so
each is fitted whole in one task, thousands of them side by side.  A group whose
feature table would not fit there is fitted by all tasks together instead.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators import features as feat
from cadenza.operators import kmeans as km
from cadenza.session import cut_lineage

#: Entries x tags up to which one task fits a group: 128 MB of numbers.
LOCAL_CELLS = 1 << 24


def standardize_within(entries: DataFrame, group: str, cols: list[str] = feat.MEASURES) -> DataFrame:
    """``entries`` with ``z_<col>``: each measure in deviations from its group's mean.

    NULL stays NULL; a measure that does not vary in the group is 0."""
    value = {c: F.col(c).cast("double") for c in cols}
    moments = entries.groupBy(group).agg(
        *[F.avg(x).alias(f"_mean_{c}") for c, x in value.items()], *[F.stddev_samp(x).alias(f"_sd_{c}") for c, x in value.items()])
    scaled = {f"z_{c}": F.when(F.col(f"_sd_{c}") > 0, (x - F.col(f"_mean_{c}")) / F.col(f"_sd_{c}")).when(x.isNotNull(), 0.0)
              for c, x in value.items()}
    return entries.join(moments, group).withColumns(scaled).drop(*[f"_{m}_{c}" for c in cols for m in ("mean", "sd")])


def segment_groups(scaled: DataFrame, group: str, key: str, k: int = 10, restarts: int = 10, seed: int = 42,
                   cols: list[str] = feat.MEASURES, tags_col: str = "tags", local_cells: int = LOCAL_CELLS) -> DataFrame:
    """``group, key, cluster`` for the rows of :func:`standardize_within`'s result
    that have all measures.

    Features are the scaled measures and a 0/1 indicator per tag of the group.  A
    group has ``k`` clusters, or as many as it has different feature vectors.
    """
    z = [f"z_{c}" for c in cols]
    points = scaled.dropna(subset=z).select(group, key, *z, F.coalesce(tags_col, F.array().cast("array<string>")).alias("tags"))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        tags, at = np.unique(np.concatenate([*rows["tags"], np.empty(0, object)]).astype(str), return_inverse=True)
        x = np.zeros((len(rows), len(z) + len(tags)))
        x[:, :len(z)] = rows[z]
        x[np.repeat(np.arange(len(rows)), rows["tags"].map(len)), len(z) + at] = 1
        distinct, place, weight = np.unique(x, axis=0, return_inverse=True, return_counts=True)
        labels = km.fit_in_memory(distinct, weight.astype(float), k, restarts, seed)
        return rows[[group, key]].assign(cluster=labels[place.ravel()])

    n_tags = points.groupBy(group).agg((F.count("*") * (len(z) + F.sum(F.size("tags")))).alias("cells"))
    large = [row[group] for row in n_tags.where(F.col("cells") > local_cells).select(group).collect()]
    types = {f.name: f.dataType.simpleString() for f in points.schema}
    small = points.where(~F.col(group).isin(large)) if large else points
    fitted = [small.groupBy(group).applyInPandas(fit, f"{group} {types[group]}, {key} {types[key]}, cluster int")]
    for name in large:  # each has millions of cells, so there are few
        own = points.where(F.col(group) == name)
        vocabulary = cut_lineage(feat.vocabulary_table(own))
        vectors = cut_lineage(feat.sparse_vectors(own, vocabulary, key, cols))
        best = km.best_models(km.fit_many(vectors, [k], restarts, seed, dim=len(cols) + vocabulary.count()))
        labels = km.assign_clusters(vectors, best[max(best)].centers, key)
        fitted.append(labels.select(F.lit(name).cast(types[group]).alias(group), key, "cluster"))
    return reduce(DataFrame.unionByName, fitted)
