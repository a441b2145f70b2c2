"""Catalog name search: exact top five against brute force, and the
remote-style ranking against the stored search responses."""

import difflib

from cadenza.functions.text import name_key_py
from cadenza.plans import resolution as jobs
from cadenza.plans.resolution import Resolution
from cadenza.sources import catalog_log as log
from conftest import tables


def brute_top(queries, catalog, limit=5):
    out = {}
    keyed = [(a, name_key_py(n)) for a, n in catalog if n is not None]
    for q in queries:
        qk = name_key_py(q)
        if not qk:
            continue
        sc = sorted((-difflib.SequenceMatcher(None, qk, k, autojunk=False).ratio(), a) for a, k in keyed)
        top = [(a, -s) for s, a in sc if s < 0][:limit]
        if top:
            out[q] = top
    return out


def grouped(rows):
    g = {}
    for r in rows:
        g.setdefault(r.query_name, []).append((r.pos, r.artist_id, r.score))
    return {q: [(a, s) for _, a, s in sorted(v)] for q, v in g.items()}


def test_search_candidates_exact_on_stored_tables(spark):
    base = tables("sf0.001")
    got = grouped(jobs.search_candidates(spark, base).collect())
    r = Resolution(spark, base)
    catalog = [(x.artist_id, x.name) for x in log.current_catalog(r.table("artist_records")).collect()]
    queries = [x.query_name for x in r.seeds.where("usable").select("query_name").distinct().collect()]
    assert got == brute_top(queries, catalog)


def test_remote_style_search_agrees_with_stored_responses(spark):
    base = tables("sf0.01")
    r = Resolution(spark, base)
    ours = {x.query_name: x.artist_id for x in jobs.remote_catalog_search(spark, base).where("pos = 1").collect()}
    stored = {x.query_name: x.id for x in r.hits.where("pos = 1").collect()}
    common = [q for q in stored if q in ours]
    agree = sum(ours[q] == stored[q] for q in common) / len(common)
    assert len(common) > 100 and agree > 0.5


def test_lcs_bound_never_below_ratio():
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from cadenza.functions.text import lcs_length

    @settings(max_examples=500, deadline=None)
    @given(st.text(alphabet="abcé -", max_size=14), st.text(alphabet="abcé -", max_size=14))
    def check(a, b):
        blocks = difflib.SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks()
        matched = sum(x.size for x in blocks)
        lcs = lcs_length(a, b)
        assert matched <= lcs <= min(len(a), len(b))
        assert lcs == lcs_length(b, a)

    check()
