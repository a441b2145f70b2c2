"""Seed resolution checked against a brute-force Python resolver built from
json, unicodedata and difflib over the same stored rows."""

import difflib
import json

import pytest

from cadenza.functions.text import name_key_py
from cadenza.operators import resolve as res
from cadenza.plans import resolution as jobs
from cadenza.sources.tables import read_table
from conftest import tables


@pytest.mark.parametrize("name, want", [
    ("Beyoncé", "beyonce"), ("BEYONCE\u0301", "beyonce"), ("D.J. Ötzi", "d.j. otzi"), (" Two  Spaces ", " two  spaces "),
    ("Łódź", "łodz"), ("", ""), (None, "")])
def test_name_keys(name, want):
    assert name_key_py(name) == want


def ratio(a, b):
    return difflib.SequenceMatcher(None, name_key_py(a), name_key_py(b), autojunk=False).ratio()


def python_resolution(spark, base):
    seeds = read_table(spark, base, "seed_entries").toPandas().drop_duplicates("entry_id")
    cache = {r.cache_key: r for r in read_table(spark, base, "record_cache").toPandas().itertuples()}
    latest = {}
    for r in read_table(spark, base, "search_responses").toPandas().itertuples():
        if r.http_status != 200 or r.response is None:
            continue
        try:
            items = json.loads(r.response)["artists"]["items"]
        except (ValueError, KeyError, TypeError):
            continue
        if not isinstance(items, list):
            continue
        k = (r.searched_at, r.request_id)
        if r.query_name not in latest or k > latest[r.query_name][0]:
            latest[r.query_name] = (k, items)
    resolved, rejected = {}, {}
    for s in seeds.itertuples():
        q = s.query_name
        if q is None or not q.strip():
            rejected[s.entry_id] = "empty_name"
        elif q in cache:
            resolved[s.entry_id] = (cache[q].id, cache[q].name, "cache")
        elif q not in latest:
            rejected[s.entry_id] = "no_search"
        else:
            hit = next((h for h in latest[q][1][:5] if ratio(q, h["name"]) >= 0.8), None)
            if hit is None:
                rejected[s.entry_id] = "no_match"
            else:
                resolved[s.entry_id] = (hit["id"], hit["name"], "search")
    return resolved, rejected, latest


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    base = tables(request.param)
    return spark, base, python_resolution(spark, base)


def test_resolve_with_cache_matches_python(case):
    spark, base, (resolved, _, _) = case
    got = {r.entry_id: (r.artist_id, r.name, r.source)
           for r in jobs.resolve_with_cache(spark, base).collect()}
    assert got == resolved


def test_unresolved_reasons_and_cover(case):
    spark, base, (resolved, rejected, _) = case
    got = {r.entry_id: r.reason for r in jobs.unresolved_seeds(spark, base).collect()}
    assert got == rejected
    assert not set(got) & set(resolved)


def test_top_hit_uses_latest_response(case):
    spark, base, (_, _, latest) = case
    got = jobs.resolve_top_hit(spark, base).collect()
    for r in got:
        assert latest[r.query_name][1][0]["id"] == r.artist_id


def test_chart_summary_adds_up(case):
    spark, base, _ = case
    for r in jobs.chart_resolution_summary(spark, base).collect():
        assert r.n_seeds == r.n_cache + r.n_search + r.n_empty_name + r.n_no_search + r.n_no_match


def test_upserted_cache_resolves_everything_from_cache(spark):
    base = tables("sf0.01")
    r = jobs.Resolution(spark, base)
    new_cache = res.upsert_cache(r.cache, r.resolved)
    again = res.resolve_with_cache(r.seeds, new_cache, r.hits)
    first = {x.entry_id: x.artist_id for x in r.resolved.collect()}
    second = {x.entry_id: (x.artist_id, x.source) for x in again.collect()}
    assert {k: v[0] for k, v in second.items()} == first
    assert {v[1] for v in second.values()} == {"cache"}
    assert new_cache.where("ranking IS NOT NULL").count() == 0


def test_name_key_examples():
    assert name_key_py("Myá") == name_key_py("Mýa") == "mya"
    assert name_key_py(None) == "" and name_key_py("") == ""
    assert name_key_py("  Lil’ Kim ") == "  lil’ kim "


@pytest.mark.parametrize("a,b,score", [
    ("Lil’ Kim", "Lil' Kim", 0.875), ("kesha", "ke$ha", 0.8), ("p!nk", "pink", 0.75),
    ("ciara", "caira", 0.8), ("", "", 1.0), ("Eve", "Even", 6 / 7)])
def test_score_examples(spark, a, b, score):
    df = spark.createDataFrame([(a, b)], "query_name string, hit_name string")
    row = res.score_name_pairs(df).first()
    assert row.score == pytest.approx(score)
    assert row.match == (score >= 0.8)


def test_first_passing_hit_wins(spark):
    hits = spark.createDataFrame(
        [("Eve", 1, "a1", "Even", 10, 1, []), ("Eve", 2, "a2", "Eve", 10, 1, []),
         ("Zed", 6, "z6", "Zed", 10, 1, [])],
        "query_name string, pos int, id string, name string, popularity int, followers long, "
        "tags array<string>")
    got = {r.query_name: r.name for r in res.fuzzy_hit_by_name(hits).collect()}
    assert got == {"Eve": "Even"}


def test_cache_key_is_exact_text(spark):
    seeds = spark.createDataFrame([(1, 1, 1, "adele", True)],
                                  "entry_id long, chart_id long, ranking long, query_name string, usable boolean")
    cache = spark.createDataFrame([("Adele", "x", "Adele", [], 1, 1)],
                                  "cache_key string, id string, name string, genres array<string>, "
                                  "popularity int, followers long")
    hits = spark.createDataFrame([], "query_name string, pos int, id string, name string, popularity int, "
                                     "followers long, tags array<string>")
    assert res.resolve_with_cache(seeds, cache, hits).count() == 0
