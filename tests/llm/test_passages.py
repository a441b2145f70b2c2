"""Operators that compare documents, against brute force on small made-up texts."""

import difflib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from cadenza.llm import decontamination, jaccard_join, repeated_passages
from cadenza.llm.words import hash_words, shingle_sets

SYLLABLES = ["ka", "lo", "mi", "ren", "sut", "vo", "pel", "dra"]


def words(n, rng):
    return ["".join(rng.choices(SYLLABLES, k=3)) for _ in range(n)]


def corpus(seed):
    """Texts with copies, edited copies, shared passages, and odd rows."""
    rng = random.Random(seed)
    texts = [words(rng.choice([3, 8, 40, 200]), rng) for _ in range(40)]
    shared = words(70, rng)
    for i in range(30):
        copy = list(texts[rng.randrange(40)])
        for _ in range(rng.randrange(0, 4)):
            copy[rng.randrange(len(copy))] = "changed"
        texts.append(copy)
    texts += [words(30, rng) + shared + words(30, rng) for _ in range(6)]
    return [" ".join(t) for t in texts] + [None, "", " \n", "One", "one", "A b c d e", "a B c d e"]


def split(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]


def runs(text, n=5):
    w = split(text)
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set())


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, key string, n int")


def test_word_hashes_tell_words_apart():
    import pyarrow as pa
    texts = ["a b", "ab", "", "A  b\tc", "é e", "x" * 40, "a b c d e a b c d e"]
    hashed = hash_words(pa.array(texts))
    flat = [w for t in texts for w in split(t)]
    assert len(flat) == len(hashed.hashes) and len(set(flat)) == len(set(hashed.hashes.tolist()))
    first = shingle_sets(hashed)[1]
    assert [b - a for a, b in itertools.pairwise(first.tolist())] == [len(runs(t)) for t in texts]


def groups_of_all_pairs(sets):
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return group


def crowd(seed):
    """Copies of one text with up to 8 edits, many of them linked through others only,
    and other texts that share its beginning."""
    rng = random.Random(seed)
    base = words(120, rng)
    texts = []
    for edits in [n for n in range(9) for _ in range(12)]:
        copy = list(base)
        for at in rng.sample(range(120), edits):
            copy[at] = rng.choice(SYLLABLES)
        texts.append(copy)
    return [" ".join(t) for t in texts + [base[:40] + words(60, rng) for _ in range(30)]]


@pytest.mark.parametrize("texts", [corpus(1), corpus(2), crowd(3), crowd(4)], ids=["mixed 1", "mixed 2", "crowd 3", "crowd 4"])
def test_near_duplicates_equal_all_pairs(spark, texts):
    sets = [runs(t) for t in texts]
    group = groups_of_all_pairs(sets)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(table(spark, texts)).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_one_row_stays_of_each_group(spark):
    rng = random.Random(5)
    text, other = (" ".join(words(50, rng)) for _ in range(2))
    rows = [(1, text), (1, text), (1, text), (2, text + " more"), (3, other), (4, ""), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = jaccard_join.without_near_duplicates(docs).collect()
    assert sorted(map(tuple, kept)) == [(1, text), (3, other), (4, "")]


def test_near_duplicates_of_nothing(spark):
    assert jaccard_join.similar_documents(table(spark, ["x"]).limit(0)).count() == 0


def test_repeated_passages_equal_brute_force(spark):
    texts, seen, want = corpus(5), set(), {}
    for i, t in enumerate(texts):
        w = split(t)
        for at in range(len(w) - 49):
            if tuple(w[at:at + 50]) in seen:
                want.setdefault(i, set()).update(range(at, at + 50))
            seen.add(tuple(w[at:at + 50]))
    got = {}
    for r in repeated_passages.repeated_passages(table(spark, texts)).collect():
        assert r.end_word - r.start_word >= 50
        got.setdefault(r.doc_id, set()).update(range(r.start_word, r.end_word))
    assert got == want
    assert repeated_passages.repeated_passages(table(spark, texts).limit(0)).count() == 0


def test_passage_in_very_many_texts_keeps_one_copy(spark):
    notice, n = " ".join(words(50, random.Random(6))), 20_100
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.lit(notice).alias("text"))
    rows = repeated_passages.repeated_passages(docs).collect()
    assert {(r.doc_id, r.start_word, r.end_word, r.first_id) for r in rows} == {(i, 0, 50, 0) for i in range(1, n)}


def test_short_passage_that_ends_in_a_frequent_notice(spark):
    rng = random.Random(7)
    notices = [words(30, rng) for _ in range(5)]
    texts = [words(20, rng) + notices[i // 60] + [f"text{i}"] + words(30, rng) for i in range(300)]
    want = set()
    for i in range(0, 300, 30):  # twenty words before the notice are shared with one other text
        texts[i + 17][:20] = texts[i][:20]
        want.add((i + 17, 0, 50, i))
    rows = repeated_passages.repeated_passages(table(spark, [" ".join(t) for t in texts])).collect()
    assert {(r.doc_id, r.start_word, r.end_word, r.first_id) for r in rows} == want


def test_leaks_equal_brute_force(spark):
    rng = random.Random(8)
    items = [" ".join(words(n, rng)) for n in (12, 30, 59, 200, 3)] + [None]
    texts = corpus(8)
    texts += [f"{' '.join(words(n, rng))} {items[n % 3].upper()} {' '.join(words(20, rng))}" for n in range(40, 80)]
    texts += [" ".join(items[1].split()[:15] + words(60, rng)), items[3]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(table(spark, texts), benchmark).collect()}
    sets = {k: runs(v) for k, v in enumerate(items) if v and len(v.split()) >= 5}
    assert got == {(i, k) for i, t in enumerate(texts) for k, s in sets.items() if len(s & runs(t)) >= 0.8 * len(s)}
    kept = decontamination.without_leaks(table(spark, texts), benchmark)
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {i for i, _ in got}
    assert decontamination.benchmark_leaks(table(spark, texts), benchmark.limit(0)).count() == 0


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]
