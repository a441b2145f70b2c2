"""Periodic runs, licence notices and source divergence, against plain versions.
The rows are made up for the tests."""

import os
import random

import duckdb
import pytest

from cadenza.llm import divergence, license_scan, periodic_runs
from cadenza.llm.license_scan import NAMES, SENTENCES, Notice

SF = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")


def table(spark, texts, lang="en", source="a"):
    """Documents with more columns, named like those the operators use themselves."""
    rows = [(i, t, lang, source, "x", 3, 4) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, term string, n int, runs int")


def plain_runs(words, least=6, times=4):
    """Every period tried at every place; of equal stretches the shortest period."""
    found = {}
    for period in range(1, len(words) // times + 1):
        i = 0
        while i < len(words) - period:
            j = i
            while j < len(words) - period and words[j] == words[j + period]:
                j += 1
            if j + period - i >= max(least, times * period):
                found.setdefault((i, j + period), period)
            i = max(j, i + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_runs_and_collapsed_texts_equal_a_plain_search(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "a", "word " * 5, "Word word " * 9, "é x " * 8, "no run here", "no run here", "tick tock " * 40_000]
    for _ in range(300):
        words = [rng.choice(rng.choice(["ab", "abc", "abcdefgh"])) for _ in range(rng.randrange(60))]
        at, length = rng.randrange(len(words) + 1), rng.randrange(1, 9)
        words[at:at] = words[at:at + length] * rng.randrange(7)
        texts.append(rng.choice(["", "\t"]) + rng.choice([" ", "\r\n "]).join(words))
    for row in periodic_runs.periodic_runs(table(spark, texts)).collect():
        words = "".join(" " if c in "\t\n\r" else c for c in texts[row.doc_id] or "").split(" ")
        words = [w for w in words if w]
        want = [(0, 80_000, 2)] if len(words) == 80_000 else plain_runs(words)
        assert [tuple(r) for r in row.runs] == want
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_run_report_names_the_longest_run(spark):
    rows = periodic_runs.run_report(table(spark, ["a b " * 4 + "c " * 8, "x", None])).orderBy("doc_id").collect()
    assert tuple(rows[0])[:6] == (0, 2, 0, 8, 2, 4000)
    assert tuple(rows[1])[:6] == (1, 0, None, None, None, None) and rows[1].runs_sha256 == rows[2].runs_sha256
    assert periodic_runs.run_report(table(spark, ["x"]).limit(0)).count() == 0


def fewest_edits(pattern, text):
    """The fewest edits that turn some part of ``text`` into ``pattern``."""
    row = list(range(len(pattern) + 1))
    best = row[-1]
    for c in text:
        new = [0]
        for i, p in enumerate(pattern):
            new.append(min(row[i] + (p != c), row[i + 1] + 1, new[i] + 1))
        row, best = new, min(best, new[-1])
    return best


def test_notices_equal_a_search_by_edit_distance(spark):
    rng, notices, texts = random.Random(6), NAMES + SENTENCES, [None, "", "...", "MIT License", "mit-license, mit license"]
    for _ in range(150):
        letters = list(rng.choice(notices).words)
        for _ in range(rng.randrange(10)):
            at = rng.randrange(len(letters))
            letters[at:at + rng.randrange(2)] = rng.choice(["", "x", " ", "e"])
        texts.append("some words, " * rng.randrange(3) + "".join(letters).title() + " (c) " + rng.choice(notices).words)
    rows = license_scan.notices_in(table(spark, texts)).collect()
    for row in rows:
        words = license_scan.BETWEEN.sub(" ", (texts[row.doc_id] or "").lower()).split()
        text = f" {' '.join(words)} "
        assert row.n_words == len(words)
        assert {m.notice for m in row.found} == {i for i, n in enumerate(notices) if fewest_edits(f" {n.words} ", text) <= n.edits}
        for m in row.found:
            found = f" {' '.join(words[m.start_word:m.end_word])} "
            assert fewest_edits(found, f" {notices[m.notice].words} ") <= m.edits <= notices[m.notice].edits
            assert m.edits or found == f" {notices[m.notice].words} "


def test_notices_in_long_and_repeated_texts(spark):
    texts = ["word " * 200_000 + "MIT licence " + "word " * 200_000] + ["the mit license"] * 2
    found = {r.doc_id: [(m.start_word, m.end_word, m.edits) for m in r.found] for r in license_scan.notices_in(table(spark, texts)).collect()}
    assert found == {0: [(200_000, 200_002, 1)], 1: [(1, 3, 0)], 2: [(1, 3, 0)]}
    assert license_scan.license_report(table(spark, texts).limit(0)).count() == 0
    with pytest.raises(ValueError):
        license_scan.notices_in(table(spark, texts), [Notice("x", "Not lower-case", 1)])


def sql(query, documents):
    con = duckdb.connect()
    con.register("documents", documents)
    return sorted(con.sql(query).fetchall(), key=repr)


def test_named_licenses_equal_sql(spark):
    docs = table(spark, ["mit license", "MIT LICENSE apache license", "General Public-License mit license", None, "license"]).union(
        spark.read.parquet(SF).select("doc_id", "text", "lang", "source", "source", "n_chars", "n_chars").where("doc_id > 4"))
    got = license_scan.license_report(docs).drop("labels", "score").collect()
    assert sorted(map(tuple, got), key=repr) == sql(license_scan.NAMED_LICENSES_SQL, docs.select("doc_id", "text").toArrow())


def test_divergence_equals_sql(spark):
    rng = random.Random(7)
    rows = [(i % 190, rng.choice([None, " ".join(rng.choices(["Red", "red", "blue", "naïve", "É", "x9y", "sky"], k=rng.randrange(12)))]),
             rng.choice(["en", "fr", None, ""]), rng.choice(["a", "B", "é", None])) for i in range(200)]
    rows += [(500, "9 9 9", "en", "no terms"), (501, "rare words", "xx", "one"), (502, None, "xx", "two"), (503, "sky " * 100_000, "fr", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "1 AS n", "2 AS total")
    got = sorted(map(tuple, divergence.source_divergence(docs).collect()), key=repr)
    assert got == sql(divergence.AUDIT_SOURCES_SQL, docs.toArrow())
    assert {r[4] for r in got if r[0] == "xx"} == {0}
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_shares_of_very_frequent_terms_are_exact():
    import numpy as np
    count, total = 10 ** 14 + 7, 3 * 10 ** 14 + 1
    assert divergence._share(np.array([count]), np.int64(total))[0] == 1 + 10 ** 9 * (count + 1) // total
