"""Edge cases of stored formats, on rows made up for the tests."""

import json
import tempfile

from pyspark.sql import functions as F

from cadenza.functions.text import list_literal, parse_list_literal
from cadenza.operators.kmeans import best_models, fit_many
from cadenza.sources.catalog_log import parse_fetches
from cadenza.sources.profiles import read_entity_csv, write_entity_csv
from cadenza.sources.snapshots import publish, read_published


def test_payloads_are_valid_as_json_reads_them(spark):
    payloads = ['{"id":"A","popularity":57}', '{"id":"A"} junk', '{"id":"A"},{"id":"A"}', '{"id":"B","id":"A","popularity":-1}',
                '{"id":"A","popularity":57.0}', '{"id":"A","popularity":"12"}', '{"id":"A","popularity":"-1"}', '["A"]', "{", None]
    rows = [(i, "A", None, None, 200, p) for i, p in enumerate(payloads)]
    got = parse_fetches(spark.createDataFrame(
        rows, "fetch_id int, artist_id string, fetched_at timestamp, ingested_at timestamp, http_status int, payload string"))

    def expected(payload):
        try:
            record = json.loads(payload)
        except (TypeError, ValueError):
            return False, None
        if not isinstance(record, dict) or record.get("id") != "A":
            return False, None
        value = record.get("popularity")
        return True, value if type(value) is int else int(value) if isinstance(value, str) and value.isdigit() else None

    assert {r.fetch_id: (r.valid, r.popularity if r.valid else None) for r in got.collect()} == {
        i: expected(p) for i, p in enumerate(payloads)}


def test_list_literals_keep_breaks_and_backslashes(spark):
    tags = [["a\nb", "c\\d", "it's", " x "], [], None]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(tags)], "i int, t array<string>")
    got = frame.select("i", parse_list_literal(list_literal(F.col("t"))).alias("t")).collect()
    assert {r.i: r.t for r in got} == dict(enumerate(tags))


def test_csv_keeps_spaces_and_empty_texts(spark):
    rows = [(1, "x", " Kesha ", ["pop"], 1, 2), (2, "", None, None, None, 5), (3, "a,\"b\"", "line\nbreak", [], 0, 0)]
    entities = spark.createDataFrame(rows, "ranking long, id string, name string, tags array<string>, popularity int, followers long")
    path = write_entity_csv(entities, tempfile.mkdtemp(prefix="cadenza-test-") + "/csv")
    assert {(r.id, r.name) for r in read_entity_csv(spark, path).collect()} == {(r[1], r[2]) for r in rows}


def test_kmeans_on_few_vectors(spark):
    for n in (0, 1, 4):
        points = spark.createDataFrame([([float(i), 0.0],) for i in range(n)] * 2, "features array<double>")
        best = best_models(fit_many(points, [10], restarts=2))
        assert list(best) == ([n] if n else []) and all(m.inertia == 0 and m.converged for m in best.values())


def test_published_table_is_replaced(spark):
    folder = tempfile.mkdtemp(prefix="cadenza-test-")
    for n in (3, 5):
        spark.range(n).write.parquet(f"{folder}/{n}")
        publish(spark, folder.rsplit("/", 1)[1], f"{folder}/{n}")
    assert read_published(spark, folder.rsplit("/", 1)[1]).count() == 5
