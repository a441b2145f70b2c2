"""Periods of equal tags, against a plain walk over each artist's fetches."""

import random

from pyspark.sql import functions as F

from cadenza.operators.history import state_periods, with_changes
from cadenza.plans import catalog
from cadenza.sources.catalog_log import flatten_catalog_records
from cadenza.sources.tables import read_table
from conftest import tables


def walk(fetches):
    """``{artist: [(tags, first, last, n, added, removed)]}`` of sorted fetches."""
    periods = {}
    for artist, at, tags in fetches:
        own = periods.setdefault(artist, [])
        if own and own[-1][0] == tags:
            own[-1][2], own[-1][3] = at, own[-1][3] + 1
        else:
            before = own[-1][0] if own else []
            own.append([tags, at, at, 1, [t for t in tags if t not in before], [t for t in before if t not in tags]])
    return periods


def test_history_equals_a_walk_per_artist(spark, odd):
    for base in (tables("sf0.01"), odd):
        fetches = []
        for i, name in enumerate(("artist_records", "artist_rechecks")):
            fetches += [(r.artist_id, r.fetched_at, i, r.fetch_id, sorted(set(r.tags)))
                        for r in flatten_catalog_records(read_table(spark, base, name)).collect()]
        want = walk((artist, at, tags) for artist, at, _, _, tags in sorted(fetches))
        got = {}
        for r in catalog.artist_tag_history(spark, base).orderBy("artist_id", "period").collect():
            own = got.setdefault(r.artist_id, [])
            assert r.period == len(own) + 1
            own.append([r.tags, r.first_fetched_at, r.last_fetched_at, r.n_fetches, r.added, r.removed])
        assert got == want


def test_periods_continue_from_one_part_of_the_log_to_the_next(spark):
    """One artist has nearly all rows, so its periods span several tasks."""
    rng, rows, state = random.Random(4), [], "a"
    for i in range(3000):
        state = rng.choice("ab") if rng.random() < 0.01 or 1500 < i < 1600 else state
        rows.append(("hot" if i % 50 else f"cold {i}", i // 2, i, [state]))
    log = spark.createDataFrame(rows, "artist string, at long, tie long, tags array<string>")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        periods = state_periods(log.repartition(7), "artist", "tags", "at", ["tie"])
        got = with_changes(periods, "artist", "tags").where(F.col("artist") == "hot").orderBy("period").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want = walk((artist, at, tags) for artist, at, _, tags in rows)["hot"]
    assert [[r.tags, r.first_at, r.last_at, r.n, r.added, r.removed] for r in got] == want and len(want) > 20
    assert state_periods(log.limit(0), "artist", "tags", "at", ["tie"]).count() == 0
