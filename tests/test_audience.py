"""Charts and catalog together, against pandas over the same stored rows."""

from collections import Counter
from itertools import combinations

import pytest

from cadenza.operators import resolve as res
from cadenza.plans import audience
from cadenza.plans.catalog import current_catalog
from cadenza.plans.resolution import Resolution
from cadenza.sources.tables import read_table
from conftest import tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request):
    return tables(request.param)


def test_chart_overlap(spark, base):
    seeds = Resolution(spark, base).resolved.select("chart_id", "artist_id").toPandas().drop_duplicates()
    want = Counter(pair for charts in seeds.groupby("artist_id").chart_id for pair in combinations(sorted(charts[1]), 2))
    rows = audience.chart_overlap(spark, base).collect()
    assert {(r.chart_a, r.chart_b): r.n_shared for r in rows} == want
    counts = sorted(want.values(), reverse=True)
    assert all(r["rank"] == counts.index(r.n_shared) + 1 for r in rows[:200])


def test_category_reception(spark, base):
    taxonomy = read_table(spark, base, "genre_taxonomy").toPandas()
    category = dict(zip(taxonomy.tag, taxonomy.category))
    catalog = current_catalog(spark, base).collect()
    entries = Resolution(spark, base).resolved.select("artist_id", "ranking").toPandas()
    rows = {r.category: r for r in audience.category_reception(spark, base).collect()}
    assert set(rows) == set(category.values())
    for name, row in rows.items():
        own = [a for a in catalog if name in {category.get(t) for t in a.tags}]
        seeds = entries[entries.artist_id.isin([a.artist_id for a in own])]
        known = [a.popularity for a in own if a.popularity is not None]
        assert (row.n_artists, row.n_entries) == (len(own), len(seeds))
        assert row.avg_popularity == (pytest.approx(sum(known) / len(known)) if known else None)
        assert row.avg_ranking == (pytest.approx(seeds.ranking.mean()) if len(seeds) else None)


def test_backfilled_tags_are_kept(spark, base):
    charts = Resolution(spark, base)
    before = {r.cache_key: r for r in res.upsert_cache(charts.cache, charts.resolved).collect()}
    used = {r.query_name for r in charts.resolved.select("query_name").collect()}
    tags = {r.artist_id: r.tags for r in current_catalog(spark, base).collect()}
    after = {r.cache_key: r for r in audience.save_backfilled_tags(spark, base).collect()}
    assert after.keys() == before.keys()
    for key, row in after.items():
        fill = key in used and not before[key].genres and bool(tags.get(row.id))
        assert row.backfilled == fill and row.genres == (tags[row.id] if fill else before[key].genres)
        assert (row.id, row.name, row.popularity) == (before[key].id, before[key].name, before[key].popularity)
