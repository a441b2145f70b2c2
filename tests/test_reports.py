"""Reports on resolved charts, and what the catalog and its caches hold, against
values worked out row by row."""

import json
from collections import Counter, defaultdict
from math import hypot
from statistics import stdev

import pytest

from cadenza.plans import catalog, pages, resolution
from cadenza.sources.catalog_log import flatten_catalog_records
from cadenza.sources.tables import read_table


@pytest.fixture(scope="module")
def resolved(spark, odd):
    return resolution.resolve_with_cache(spark, odd).collect()


def test_compact_ranks_close_the_gaps(spark, odd, resolved):
    charts = defaultdict(list)
    for r in sorted(resolved, key=lambda r: (r.ranking, r.entry_id)):
        charts[r.chart_id].append(r.entry_id)
    want = {entry: i + 1 for entries in charts.values() for i, entry in enumerate(entries)}
    assert {r.entry_id: r.compact_rank for r in resolution.compact_ranks(spark, odd).collect()} == want


def test_untagged_entities_keep_the_searched_name(spark, odd, resolved):
    want = {(r.entry_id, r.ranking, r.query_name, r.artist_id) for r in resolved if not r.tags}
    assert set(map(tuple, resolution.untagged_entities(spark, odd).collect())) == want and want


def test_chart_summary_counts_every_seed_once(spark, odd, resolved):
    seeds = {(r.entry_id, r.chart_id) for r in read_table(spark, odd, "seed_entries").collect()}
    n_seeds, sources = Counter(chart for _, chart in seeds), Counter((r.chart_id, r.source) for r in resolved)
    empty = Counter(r.chart_id for r in resolution.ranked_seeds(spark, odd).where("not usable").collect())
    rows = resolution.chart_resolution_summary(spark, odd).collect()
    assert {r.chart_id for r in rows} == n_seeds.keys()
    for r in rows:
        assert r.n_seeds == n_seeds[r.chart_id] and r.n_empty_name == empty[r.chart_id]
        assert (r.n_cache, r.n_search) == (sources[r.chart_id, "cache"], sources[r.chart_id, "search"])
        assert r.n_no_search + r.n_no_match == r.n_seeds - r.n_cache - r.n_search - r.n_empty_name


def test_fuzzy_resolution_takes_the_first_hit_that_is_close(spark, odd):
    hits, scores = defaultdict(list), {(r.query_name, r.hit_name): r.score for r in resolution.score_name_pairs(spark, odd).collect()}
    for r in resolution.Resolution(spark, odd).hits.orderBy("pos").collect():
        if r.pos <= 5 and scores[r.query_name, r.name] >= 0.8:
            hits[r.query_name].append(r.id)
    seeds = resolution.ranked_seeds(spark, odd).where("usable").collect()
    want = {r.entry_id: hits[r.query_name][0] for r in seeds if hits[r.query_name]}
    assert {r.entry_id: r.artist_id for r in resolution.resolve_fuzzy(spark, odd).collect()} == want


def test_exported_cache_lines_hold_the_entries(spark, odd):
    cache = {r.cache_key: r for r in read_table(spark, odd, "record_cache").collect()}
    lines = catalog.export_record_cache_json(spark, odd).collect()
    assert len(lines) == len(cache)
    for r in lines:
        (key, entry), = json.loads(r.line).items()
        assert key == r.cache_key
        assert all(entry.get(c) == cache[key][c] for c in ("id", "name", "genres", "popularity", "followers", "ranking"))


def test_staleness_is_the_largest_gap_of_entries_that_are_behind(spark, odd):
    current = {r.artist_id: r for r in catalog.current_catalog(spark, odd).collect()}
    spread = {m: stdev(v for r in current.values() if (v := r[m]) is not None) for m in ("popularity", "followers")}
    entries = defaultdict(list)
    for r in read_table(spark, odd, "record_cache").collect():
        entries[r.id].append(r)
    rows = catalog.cache_staleness(spark, odd).collect()
    assert len(rows) == len(entries) and any(r.staleness for r in rows)
    for r in rows:
        own, now = entries[r.id], current.get(r.id)
        gaps = {m: None if now is None or now[m] is None else
                max([abs(now[m] - e[m]) for e in own if now.fetched_at > e.cached_at], default=0) for m in spread}
        assert (r.n_keys, r.oldest_cached_at) == (len(own), min(e.cached_at for e in own))
        assert (r.popularity_gap, r.followers_gap) == (gaps["popularity"], gaps["followers"])
        assert r.staleness == (now and pytest.approx(hypot(*[(gaps[m] or 0) / spread[m] for m in spread])))


def test_estimated_tag_counts_are_close(spark, odd):
    artists = defaultdict(set)
    for r in flatten_catalog_records(read_table(spark, odd, "artist_records")).collect():
        for tag in r.tags:
            artists[tag].add(r.artist_id)
    got = {r.tag: r.est_artists for r in catalog.approx_tag_counts(spark, odd).collect()}
    assert got.keys() == artists.keys()
    assert all(abs(n - len(artists[tag])) <= 0.05 * len(artists[tag]) for tag, n in got.items())


def test_enriched_entities_agree_with_their_sources(spark, odd, resolved):
    current = {r.artist_id: r.tags for r in catalog.current_catalog(spark, odd).collect()}
    categories = {r.artist_id: r.categories for r in pages.map_segmented_tags(spark, odd).collect()}
    taxonomy = {r.tag: r.category for r in read_table(spark, odd, "genre_taxonomy").collect()}
    rows = {r.entry_id: r for r in pages.enrich_entities(spark, odd).collect()}
    assert rows.keys() == {r.entry_id for r in resolved} and categories.keys() == current.keys()
    for r in resolved:
        row = rows[r.entry_id]
        assert row.tags == (r.tags or current.get(r.artist_id, []))
        assert (row.artist_id, row.name, row.popularity, row.followers) == (r.artist_id, r.name, r.popularity, r.followers)
        assert row.categories == categories.get(r.artist_id, [])
        assert row.page_text is not None or not row.categories
        assert set(row.categories) <= set(taxonomy.values())


def test_vocabularies_come_from_catalog_pages_and_taxonomy(spark, odd):
    got = {(r.source, r.term) for r in pages.discover_vocabulary(spark, odd).collect()}
    listed = {r.id for r in read_table(spark, odd, "artist_profiles").collect()}
    want = {("catalog", tag) for r in catalog.current_catalog(spark, odd).collect() if r.artist_id in listed for tag in r.tags}
    want |= {("page", r.term) for r in pages.lexicon_matches(spark, odd).collect()}
    want |= {("category", r.category) for r in read_table(spark, odd, "genre_taxonomy").collect()}
    assert got == want
