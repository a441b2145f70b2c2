"""Catalog fetch log: validation, flattening and the current catalog, checked
against a brute-force reading of the same rows with Python's json module."""

import json
from datetime import datetime

import pandas as pd
import pytest

from cadenza.plans import catalog as jobs
from cadenza.sources import catalog_log as log
from cadenza.sources.tables import read_table
from conftest import tables


def _py_validate(pdf: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for r in pdf.itertuples(index=False):
        reason, rec = None, None
        if r.http_status != 200:
            reason = "status"
        else:
            try:
                obj = json.loads(r.payload) if r.payload is not None else None
            except ValueError:
                obj = None
            if not isinstance(obj, dict):
                reason = "unparsable"
            elif not isinstance(obj.get("id"), str) or obj["id"] != r.artist_id:
                reason = "id_mismatch"
            else:
                rec = obj
        rows.append((r.fetch_id, r.artist_id, r.fetched_at, reason, rec))
    return pd.DataFrame(rows, columns=["fetch_id", "artist_id", "fetched_at", "reason", "rec"])


def _py_popularity(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and v.isascii() and v.isdigit():
        return int(v)
    return None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    base = tables(request.param)
    raw = read_table(spark, base, "artist_records").toPandas()
    return spark, base, _py_validate(raw).drop_duplicates("fetch_id")


def test_quarantine_matches_python_json(case):
    spark, base, expected = case
    got = jobs.quarantine_catalog_records(spark, base).toPandas()
    exp = expected[expected.reason.notna()]
    assert sorted(got.fetch_id) == sorted(exp.fetch_id)
    merged = got.merge(exp, on="fetch_id")
    assert (merged.reason_x == merged.reason_y).all()


def test_valid_and_rejected_cover_every_fetch(case):
    spark, base, expected = case
    valid = set(jobs.flatten_catalog_records(spark, base).toPandas().fetch_id)
    bad = set(jobs.quarantine_catalog_records(spark, base).toPandas().fetch_id)
    assert not valid & bad
    assert valid | bad == set(expected.fetch_id)


def test_flattened_fields_match_python(case):
    spark, base, expected = case
    got = jobs.flatten_catalog_records(spark, base).toPandas().set_index("fetch_id")
    exp = expected[expected.reason.isna()].set_index("fetch_id")
    assert len(got) == len(exp)
    for fid, r in exp.iterrows():
        g = got.loc[fid]
        rec = r.rec
        assert g["name"] == rec.get("name")
        assert list(g["tags"]) == (rec.get("genres") or [])
        pop = _py_popularity(rec.get("popularity"))
        assert (pd.isna(g["popularity"]) and pop is None) or g["popularity"] == pop
        fol = (rec.get("followers") or {}).get("total")
        assert (pd.isna(g["followers"]) and fol is None) or g["followers"] == fol


def test_current_catalog_is_latest_valid_fetch(case):
    spark, base, expected = case
    got = jobs.ingest_catalog_records(spark, base).toPandas().set_index("artist_id")
    exp = expected[expected.reason.isna()].sort_values(["fetched_at", "fetch_id"])
    latest = exp.groupby("artist_id").tail(1).set_index("artist_id")
    counts = exp.groupby("artist_id").fetch_id.nunique()
    assert set(got.index) == set(latest.index)
    for aid, r in latest.iterrows():
        assert got.loc[aid, "name"] == r.rec.get("name")
        assert got.loc[aid, "n_fetches"] == counts[aid]
        assert got.loc[aid, "fetched_at"] == r.fetched_at


def test_rerun_gives_same_table(spark):
    base = tables("sf0.01")
    a = jobs.ingest_catalog_records(spark, base)
    b = jobs.ingest_catalog_records(spark, base)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_parse_edge_rows(spark):
    rows = [  # made-up fetch rows for the test
        (1, "A", 200, '{"id": "A", "name": "x", "popularity": "57", "genres": null}'),
        (2, "B", 200, '{"id": 12, "name": "y"}'),
        (3, "c", 200, '{"id": "C", "name": "z"}'),
        (4, "D", 200, '[{"id": "D"}]'),
        (5, "E", 200, '{"id": "E", "popularity": 5.5, "followers": {"total": 7}'),
        (6, "F", 500, "<html>oops</html>"),
        (7, "G", 200, None),
        (8, "H", 200, '{"id": "H", "popularity": 41, "followers": {"total": 9}, "genres": ["a b", "Pop "]}'),
    ]
    df = spark.createDataFrame(
        [(i, a, datetime(2024, 1, 1), datetime(2024, 1, 1), s, p) for i, a, s, p in rows],
        "fetch_id long, artist_id string, fetched_at timestamp, ingested_at timestamp, "
        "http_status int, payload string")
    got = {r.fetch_id: r for r in log.parse_fetches(df).collect()}
    assert got[1].valid and got[1].popularity == 57 and got[1].tags == []
    assert got[2].reason == "id_mismatch"
    assert got[3].reason == "id_mismatch"
    assert got[4].reason == "unparsable"
    assert got[5].reason == "unparsable"
    assert got[6].reason == "status"
    assert got[7].reason == "unparsable"
    assert got[8].valid and got[8].tags == ["a b", "Pop "] and got[8].followers == 9
