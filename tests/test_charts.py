"""Segments of single charts, and segments and network by merged tags."""

import numpy as np
import pytest

from cadenza.operators import group_segments as groups
from cadenza.plans import charts
from conftest import tables
from test_segmentation import numpy_kmeans


def vectors(entries):
    """Features of one chart's entries (a pandas table), worked out by hand."""
    x = []
    for measure in ("ranking", "popularity", "followers"):
        values = entries[measure].astype(float)
        x.append((values - values.mean()) / values.std(ddof=1) if values.std(ddof=1) > 0 else values * 0)
    tags = entries.tags.map(lambda t: set() if t is None else set(t))
    x += [tags.map(lambda own, t=t: float(t in own)) for t in sorted(set().union(*tags))]
    return np.array(x, float).T


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_charts_are_segmented_on_their_own_scale(spark, name):
    entries = charts.tagged_entries(spark, tables(name)).toPandas()
    labels = charts.segment_charts(spark, tables(name)).toPandas()
    cluster = labels.set_index("entry_id").cluster
    assert labels.entry_id.is_unique and set(labels.entry_id) <= set(entries.entry_id)
    ours = reference = 0.0
    for chart, own in entries.groupby("chart_id"):
        x = vectors(own)
        whole = ~np.isnan(x).any(axis=1)
        assert set(own.entry_id[whole]) == set(labels.entry_id[labels.chart_id == chart])
        x, lab = x[whole], cluster[own.entry_id[whole]].to_numpy()
        k = min(10, len(np.unique(x, axis=0)))
        assert sorted(set(lab)) == list(range(k))
        distance = ((x[:, None] - np.array([x[lab == j].mean(0) for j in range(k)])) ** 2).sum(-1)
        assert (distance[np.arange(len(x)), lab] <= distance.min(1) + 1e-9).all()
        ours += distance[np.arange(len(x)), lab].sum()
        reference += numpy_kmeans(x, k, restarts=3) if k < len(x) else 0
    assert ours <= 1.05 * reference


def test_large_groups_are_fitted_by_all_tasks_together(spark):
    rows = [(g, 100 * g + i, i % 3 * 1000 + i, i % 3 * 50, None if i == 3 else 5, ["a", "b"][:g] * (i % 3 == 1))
            for g in (1, 2) for i in range(30)]
    entries = spark.createDataFrame(rows, "chart int, entry int, ranking int, popularity int, followers int, tags array<string>")
    scaled = groups.standardize_within(entries, "chart")
    small, large = (groups.segment_groups(scaled, "chart", "entry", k=3, local_cells=cells).toPandas().sort_values("entry")
                    for cells in (1 << 24, 0))
    assert small.entry.tolist() == large.entry.tolist() and len(small) == 58
    for chart in (1, 2):  # the same parts, however they are numbered
        pairs = {(a, b) for a, b in zip(small.cluster[small.chart == chart], large.cluster[large.chart == chart])}
        assert len(pairs) == 3
