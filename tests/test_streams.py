"""Streams give the batch results whatever the batching, and resume after a
stop without loss or repeats."""

import os
from collections import Counter
import tempfile

import pytest
from pyspark.sql import functions as F

from cadenza.operators import pages as P
from cadenza.operators import resolve as res
from cadenza.operators import tags as T
from cadenza.plans import catalog as catalog_jobs
from cadenza.plans.resolution import Resolution
from cadenza.sources import search_log as search
from cadenza.sources.tables import read_table
from cadenza.streaming import batch_log as B
from cadenza.streaming import catalog_upserts, page_tags, seed_resolution
from conftest import tables


def split_table(spark, base, name, order, parts, folder):
    """Write ``name`` as ``parts`` files cut in ``order``, like arriving input."""
    pdf = read_table(spark, base, name).toPandas().sort_values(order, kind="stable")
    target = os.path.join(folder, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    step = -(-len(pdf) // parts)
    chunks = [pdf.iloc[i:i + step] for i in range(0, len(pdf), step)]

    def write(i):
        chunk = chunks[i].copy()
        for c in chunk.columns:
            if str(chunk[c].dtype).startswith("datetime64") and chunk[c].dt.tz is None:
                chunk[c] = chunk[c].dt.tz_localize("UTC")
        chunk.to_parquet(os.path.join(target, f"part-{i:03d}.parquet"), index=False,
                         coerce_timestamps="us", allow_truncated_timestamps=True)
    return chunks, write


def same_rows(a, b, cols):
    def bag(df):
        rows = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.select(*cols).collect()]
        return Counter(rows)
    return bag(a) == bag(b)


@pytest.mark.parametrize("base_name", ["sf0.01", "odd"])
def test_catalog_stream_equals_batch_after_restart(spark, base_name):
    base = tables(base_name)
    folder = tempfile.mkdtemp(prefix="cadenza-test-")
    chunks, write = split_table(spark, base, "artist_records", ["ingested_at", "fetch_id"], 5, folder)
    out, ck = f"{folder}/out", f"{folder}/ck"
    for i in range(2):
        write(i)
    catalog_upserts.start(B.stream_table(spark, folder, "artist_records", 1), out, ck)
    for i in range(2, len(chunks)):
        write(i)
    catalog_upserts.start(B.stream_table(spark, folder, "artist_records", 1), out, ck)
    expected = catalog_jobs.ingest_catalog_records(spark, base)
    cols = ["artist_id", "name", "tags", "popularity", "followers", "fetched_at", "n_fetches"]
    assert same_rows(catalog_upserts.current(spark, out), expected, cols)
    bad = catalog_jobs.quarantine_catalog_records(spark, base)
    assert same_rows(catalog_upserts.quarantine(spark, out), bad, ["fetch_id", "reason"])


def test_replayed_batch_counts_once(spark):
    folder = tempfile.mkdtemp(prefix="cadenza-test-")
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    B.append_batch(df, f"{folder}/log", 0)
    B.append_batch(df, f"{folder}/log", 0)
    B.append_batch(df, f"{folder}/log", 1)
    assert B.read_log(spark, f"{folder}/log", "k string, v int").count() == 2
    assert B.read_log(spark, f"{folder}/nothing", "k string, v int").count() == 0


def test_seed_stream_equals_batch_after_restart(spark):
    base = tables("sf0.01")
    folder = tempfile.mkdtemp(prefix="cadenza-test-")
    chunks, write = split_table(spark, base, "seed_entries", ["listed_at", "entry_id"], 4, folder)
    responses = read_table(spark, base, "search_responses")
    hits = search.latest_hits(responses).persist()
    latest = search.latest_responses(responses).select("query_name").persist()
    cache = read_table(spark, base, "record_cache")
    out, ck = f"{folder}/out", f"{folder}/ck"
    write(0)
    seed_resolution.start(B.stream_table(spark, folder, "seed_entries", 1), cache, hits, latest, out, ck)
    for i in range(1, len(chunks)):
        write(i)
    seed_resolution.start(B.stream_table(spark, folder, "seed_entries", 1), cache, hits, latest, out, ck)
    r = Resolution(spark, base)
    assert same_rows(seed_resolution.resolved(spark, out), r.resolved,
                     ["entry_id", "chart_id", "ranking", "artist_id", "name"])
    assert same_rows(seed_resolution.rejected(spark, out), r.unresolved, ["entry_id", "reason"])
    batch_cache = res.upsert_cache(r.cache, r.resolved)
    assert same_rows(seed_resolution.final_cache(spark, cache, out), batch_cache,
                     ["cache_key", "id", "name", "genres", "popularity", "followers", "ranking"])


def test_page_stream_keeps_latest_fetch(spark):
    base = tables("odd")
    folder = tempfile.mkdtemp(prefix="cadenza-test-")
    chunks, write = split_table(spark, base, "wiki_pages", ["fetched_at", "page_id"], 3, folder)
    mapping = T.taxonomy_map(read_table(spark, base, "genre_taxonomy"))
    out, ck = f"{folder}/out", f"{folder}/ck"
    for i in range(len(chunks)):
        write(i)
        page_tags.start(B.stream_table(spark, folder, "wiki_pages", 1), mapping, out, ck)
    pages = read_table(spark, base, "wiki_pages")
    latest = (pages.groupBy("url").agg(F.max_by(F.struct("page_id", "http_status", "html"),
                                                F.struct("fetched_at", "page_id")).alias("p"))
              .select("url", "p.page_id", "p.http_status", "p.html"))
    ok = P.page_tags(latest.where("http_status = 200"), mapping, ["url", "page_id"])
    failed = latest.where("http_status != 200").select("url", "page_id", F.array().cast("array<string>").alias("tags"))
    assert same_rows(page_tags.current(spark, out), ok.unionByName(failed), ["url", "page_id", "tags"])


def test_half_written_attempt_is_ignored(spark):
    folder = tempfile.mkdtemp(prefix="cadenza-test-")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    rows.limit(1).write.parquet(f"{folder}/log/batch_id=0/attempt=a0000")  # the process died here, before its commit
    assert B.read_log(spark, f"{folder}/log", "k string, v int").count() == 0
    B.append_batch(rows, f"{folder}/log", 0)
    assert B.read_log(spark, f"{folder}/log", "k string, v int").count() == 2


def test_late_fetches_are_kept_whatever_the_file_order(spark):
    """Made-up fetches of three artists; the oldest arrives last, with a repeat."""
    folder = tempfile.mkdtemp(prefix="cadenza-test-")
    payload = '{"id": "%s", "name": "%s", "popularity": 5}'
    days = {"c": 20, "b": 10, "a": 1}
    for n, (artist, day) in enumerate(days.items()):
        rows = [(i, a, f"2024-01-{days[a]:02d} 00:00:00", payload % (a, a)) for i, a in ((n, artist), (0, "c"))]
        (spark.createDataFrame(rows, "fetch_id long, artist_id string, at string, payload string")
         .selectExpr("fetch_id", "artist_id", "timestamp(at) AS fetched_at", "timestamp(at) AS ingested_at", "200 AS http_status", "payload")
         .coalesce(1).write.mode("append").parquet(f"{folder}/artist_records.parquet"))
    catalog_upserts.start(B.stream_table(spark, folder, "artist_records", 1), f"{folder}/out", f"{folder}/ck")
    assert {(r.artist_id, r.n_fetches) for r in catalog_upserts.current(spark, f"{folder}/out").collect()} == {
        ("a", 1), ("b", 1), ("c", 1)}
