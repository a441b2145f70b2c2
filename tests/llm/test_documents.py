"""Operators on single documents: exact copies, token counts, mixing, sharding,
quality.  The rows are made up for the tests."""

import hashlib
import os
import random

import duckdb
import pytest

from cadenza.llm import exact_dedup, mixing, quality, sharding, token_counts

COLUMNS = "doc_id long, text string, lang string, source string, digest string, size string, shard int"
WORDS = ["river", "stone", "Émile", "the", "of", "lamp", "9", "Glass", "naïve", "water"]


def prose(n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def table(spark, texts, sources=None):
    """Documents with two more columns whose names the operators use themselves."""
    rows = [(i, t, "en" if i % 3 else None, (sources or ["a", "b", None])[i % 3], "x", "y", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


ODD = ["Same text", "same TEXT", None, "", "Ünlike", "ünlike", prose(30_000, 1), " ", "same text", "\n"]


@pytest.mark.parametrize("digest", ["md5", "constant"])
def test_copies_with_and_without_hash_collisions(spark, digest):
    from pyspark.sql import functions as F
    options = {} if digest == "md5" else {"digest": lambda c: F.lit("one group")}
    docs = table(spark, ODD)
    got = sorted(map(tuple, exact_dedup.exact_duplicates(docs, keep="largest", **options).collect()))
    con = duckdb.connect()
    documents = docs.select("doc_id", "text").toArrow()  # read by name in the statement
    con.register("documents", documents)
    assert got == sorted(con.sql(exact_dedup.DEDUP_DOCUMENTS_SQL).fetchall())
    assert {r[0] for r in got if r[3]} == {3, 4, 5, 6, 7, 8, 9}


def test_smallest_id_and_empty_table(spark):
    docs = table(spark, ODD)
    assert {r.doc_id for r in exact_dedup.exact_duplicates(docs).where("kept").collect()} == {0, 2, 4, 5, 6, 7, 9}
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = ODD + ["a<|endoftext|>b <|endoftext|>", "é x ́y", "tab\tline\n\n  two", "漢字" * 500, "Σίσυφος ΣΑΣ", "I'll  don't"]
    if name.endswith(".json"):
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(path)
        want = [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts]
    else:
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        want = [len(model.encode(t or "")) for t in texts]
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(table(spark, texts), path).collect()}
    assert got == {i: (len((t or "").encode()), n) for i, (t, n) in enumerate(zip(texts, want))}


def fair_targets(sizes, weights, cap):
    """Share by weight, fix what is above its cap, share the rest again."""
    left, open_, target = sum(sizes), set(range(len(sizes))), {}
    while open_:
        level = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if level * weights[i] > cap * sizes[i]}
        if not full:
            return [target.get(i, level * weights[i]) for i in range(len(sizes))]
        for i in full:
            target[i] = cap * sizes[i]
            left -= target[i]
        open_ -= full
    return [target[i] for i in range(len(sizes))]


def test_mix_reaches_capped_targets(spark):
    rng = random.Random(3)
    sources = ["a"] * 400 + ["b"] * 30 + ["c"] * 5 + ["é"] * 60 + [None] * 50
    texts = [prose(rng.randrange(0, 60), i) for i in range(len(sources))]
    docs = spark.createDataFrame([(i, t or None, s, 7) for i, (t, s) in enumerate(zip(texts, sources))],
                                 "doc_id long, text string, source string, copies int")
    rows = mixing.mix_sources(docs).collect()
    assert rows == mixing.mix_sources(docs.repartition(7)).collect() or sorted(rows) == sorted(
        mixing.mix_sources(docs.repartition(7)).collect())
    by_source = {}
    for r in rows:
        assert r["size"] == len(texts[r.doc_id].split()) and 0 <= r.copies <= 3
        by_source.setdefault(r.source, []).append(r)
    order = ["a", "b", "c", "é", None]
    sizes = [sum(len(t.split()) for t, s in zip(texts, sources) if s == name) for name in order]
    for name, size, target in zip(order, sizes, fair_targets(sizes, [1, 2, 3, 1, 2], 3)):
        own = by_source[name]
        assert own[0].source_size == size and own[0].target == pytest.approx(target)
        assert sum(r.copies * r["size"] for r in own) == pytest.approx(target, rel=0.1)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("dims", [2, 3])
def test_curve_visits_neighbours(spark, dims):
    from pyspark.sql import functions as F
    names = [f"d{i}" for i in range(dims)]
    cells = spark.range(8 ** dims).select(*[(F.shiftright("id", 3 * i) % 8).alias(n) for i, n in enumerate(names)])
    rows = sharding.hilbert_index(cells, names, bits=3).orderBy("curve").collect()
    assert [r.curve for r in rows] == list(range(8 ** dims))
    assert {sum(abs(a[n] - b[n]) for n in names) for a, b in zip(rows, rows[1:])} == {1}


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    texts = ODD + [prose(random.Random(i).randrange(1, 80), i) for i in range(600)]
    texts[6] = "short"
    docs = table(spark, texts)
    shards = {}
    for r in sharding.assign_shards(docs).collect():
        assert r["size"] == len((texts[r.doc_id] or "").encode()) + 1
        shards.setdefault(r.shard, []).append(r)
    sizes = [sum(r["size"] for r in rows) for rows in shards.values()]
    assert len(shards) == 8 and max(sizes) - min(sizes) <= 2 * max(len((t or "").encode()) + 1 for t in texts)
    for rows in shards.values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
    placed = sharding.sharded_documents(docs)
    assert placed.count() == len(texts) and {"text", "shard", "slot"} <= set(placed.columns)
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_repeated_rows_keep_their_own_slots(spark):
    docs = table(spark, [prose(20, i) for i in range(40)])
    repeated = docs.union(docs.where("doc_id % 2 = 0")).union(docs.where("doc_id % 4 = 0"))
    drawn = sorted((r.doc_id, r.shard, r.slot) for r in sharding.assign_shards(repeated).collect())
    assert sorted((r.doc_id, r.shard, r.slot) for r in sharding.sharded_documents(repeated).collect()) == drawn
    assert len({place[1:] for place in drawn}) == 70


def test_columns_of_documents_stay_as_they_are(spark):
    docs = table(spark, [prose(20, i) for i in range(6)]).selectExpr("*", "doc_id * 10 AS `Copy number`")
    got = {r.doc_id: r["Copy number"] for r in sharding.sharded_documents(docs).collect()}
    assert got == {i: i * 10 for i in range(6)}


def test_quality_on_held_out_texts(spark):
    """Good texts are prose; bad ones are made-up shouting with symbols."""
    texts = [prose(60, i) if i % 4 else "!!! ".join(prose(40, i).upper().split()) for i in range(1200)]
    docs = table(spark, texts + [None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 1200, 3)] + [(1, None)], "doc_id long, quality int")
    rows = quality.score_quality(docs, labels).collect()
    assert len(rows) == 1202 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 1200]
    assert len(held) > 200 and all(r.predicted == int(r.doc_id % 4 > 0) for r in held)
    assert quality.good_documents(docs, labels).columns == docs.columns
    assert {r.score for r in quality.score_quality(docs, labels.limit(0)).collect()} == {1.0}
    assert quality.score_quality(docs.limit(0), labels).count() == 0


def test_digest_is_of_the_normalised_text(spark):
    row = exact_dedup.exact_duplicates(table(spark, ["ÀB"])).first()
    assert row.text_sha256 == hashlib.sha256("Àb".encode()).hexdigest()
