"""Licence notices in texts, also when they are misspelt, abridged or slightly changed.

A notice that is found with at most ``k`` edits contains at least one of its
``k + 1`` parts unchanged.  So the parts of all notices are searched at once, which
costs one pass over the text however many notices there are.  Only around a part
that occurs is the whole notice looked for.  An edit changes at most three of its
runs of three characters, so most places drop out because too few of these runs are
there; at the others the ``regex`` library counts the edits and says where the match
begins and ends.

Texts and notices are compared as words: lower case, one space between two.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.text import whole_text
from cadenza.sources.tables import read_table

#: What stands between two words of a text in lower case.
BETWEEN = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@dataclass(frozen=True)
class Notice:
    """Words that point to a licence, found with at most ``edits`` characters
    changed, added or left out."""

    label: str
    words: str
    edits: int


#: Names of licences: found as written, or with one wrong character.
NAMES = (
    Notice("mit", "mit license", 1),
    Notice("apache", "apache license", 1),
    Notice("gpl", "general public license", 1),
)
#: Sentences that licences ask to be placed in a work: one in ten characters may differ.
SENTENCES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 7),
    Notice("apache", "licensed under the apache license version 2 0", 4),
    Notice("gpl", "under the terms of the gnu general public license", 4),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", 9),
    Notice("mpl", "subject to the terms of the mozilla public license", 5),
    Notice("cc-by", "licensed under a creative commons attribution", 4),
    Notice("cc-by-nc", "licensed under cc by nc", 2),
    Notice("reserved", "all rights reserved", 1),
)


class NoticeFinder:
    """Finds ``notices`` in texts of words that are each between two spaces."""

    def __init__(self, notices: Sequence[Notice]):
        self.notices = notices
        self.texts = [f" {n.words} " for n in notices]
        self.patterns = [regex.compile(f"(?e)(?:{regex.escape(t, literal_spaces=True)}){{e<={n.edits}}}")
                         for n, t in zip(notices, self.texts, strict=True)]
        self.triples = [[t[j:j + 3] for j in range(len(t) - 2)] for t in self.texts]
        parts = defaultdict(list)
        for i, (notice, text) in enumerate(zip(notices, self.texts, strict=True)):
            cuts = [len(text) * j // (notice.edits + 1) for j in range(notice.edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                parts[text[start:end]].append((i, end))
        self.parts = ahocorasick.Automaton()
        for part, places in parts.items():
            self.parts.add_word(part, places)
        self.parts.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """``notice, start, end, edits`` of all matches, in characters.  Every exact
        occurrence is one; inexact ones overlap no other match of their notice."""
        exact, near = defaultdict(set), defaultdict(set)
        for last, places in self.parts.iter(text):
            for i, end in places:
                start = last + 1 - end
                (exact if start >= 0 and text.startswith(self.texts[i], start) else near)[i].add(start)
        found = [(i, start, start + len(self.texts[i]), 0) for i, starts in exact.items() for start in starts]
        for i, starts in near.items():
            found += [(i, *match) for match in self._inexact(text, i, sorted(starts), sorted(exact[i]))]
        return sorted(found)

    def _inexact(self, text: str, i: int, starts: list[int], exact: list[int]) -> Iterator[tuple[int, int, int]]:
        length, edits = len(self.texts[i]), self.notices[i].edits
        free, taken = 0, iter([*exact, len(text) + length])
        following = next(taken)
        for start in starts:
            while following + length <= start + length // 2:  # that match lies before this place
                free, following = max(free, following + length - 1), next(taken)
            begin, end = max(free, start - edits), min(start + length + edits, following + 1)
            nearby = text[begin:end]
            if sum(t in nearby for t in self.triples[i]) < len(self.triples[i]) - 3 * edits:
                continue
            match = self.patterns[i].search(text, begin, end)
            if match:
                yield match.start(), match.end(), sum(match.fuzzy_counts)
                free = match.end() - 1  # two notices may share the space between them


def notices_in(docs: DataFrame, notices: Sequence[Notice] = NAMES + SENTENCES, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, found`` for every row of ``docs``.

    ``found`` lists every place of every notice as ``notice`` (its number in
    ``notices``), ``label``, ``start_word``, ``end_word`` (the first one after it,
    words counted from 0) and ``edits``.  A word is a run of ASCII letters and digits
    and of characters outside ASCII; A-Z count as a-z.

    A null or empty text has no words and no notices.  Repeated rows are read each;
    an empty table gives an empty result; other columns are ignored.
    """
    for n in notices:
        if not n.words or BETWEEN.sub(" ", n.words) != n.words or n.edits > len(n.words):
            raise ValueError(f"not words in lower case with one space between two: {n.words!r}")
    names = ("notice", "start_word", "end_word", "edits")
    place = pa.struct([("label", pa.string()), *((name, pa.int64()) for name in names)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(notices)
        for batch in batches:
            n_words, found = [], []
            for text in pc.ascii_lower(batch.column("text")):
                words = BETWEEN.sub(" ", text.as_py()).strip(" ")
                n_words.append(words.count(" ") + 1 if words else 0)
                found.append(_in_words(f" {words} ", finder, notices))
            yield pa.record_batch([batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(found, pa.list_(place))],
                                  names=["doc_id", "n_words", "found"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
            .mapInArrow(scan, f"doc_id {id_type}, n_words long, found array<struct<label:string,notice:long,"
                              "start_word:long,end_word:long,edits:long>>"))


def _in_words(text: str, finder: NoticeFinder, notices: Sequence[Notice]) -> list[dict]:
    """The matches in ``text`` with their places in words."""
    matches, rows, at, word = finder.find(text), [], 0, 0
    for i, start, end, edits in sorted(matches, key=lambda m: m[1:]):
        first = start + (text[start] == " ")
        word, at = word + text.count(" ", at, first), max(at, first)
        inside = text[first:end].rstrip(" ")
        rows.append({"label": notices[i].label, "notice": i, "start_word": word - 1,
                     "end_word": word + inside.count(" "), "edits": edits})
    return rows


def license_report(docs: DataFrame) -> DataFrame:
    """One row per document: where licences are named as written, their labels, and
    the labels of all notices found.  ``score`` is the share of the best notice that
    is unchanged, 0 without any."""
    found = F.col("found")
    named = F.filter(found, lambda m: (m["notice"] < len(NAMES)) & (m["edits"] == 0))
    lengths = F.array(*[F.lit(len(n.words)) for n in NAMES + SENTENCES])
    unchanged = F.transform(found, lambda m: 1 - m["edits"] / F.get(lengths, m["notice"].cast("int")))
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")
    return (notices_in(docs).withColumn("named", named)
            .select("doc_id", "n_words", F.size("named").cast("long").alias("n_base"), F.array_min("named.start_word").alias("first_word"),
                    F.array_max("named.start_word").alias("last_word"), labels(F.col("named")).alias("base_labels"),
                    labels(found).alias("labels"), F.coalesce(F.array_max(unchanged), F.lit(0.0)).alias("score")))


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in all ``documents``."""
    return license_report(read_table(spark, tables_dir, "documents"))


#: DuckDB: the columns of ``scan_licenses`` that depend on exact names alone.
NAMED_LICENSES_SQL = r"""
WITH d AS (
  SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
  FROM documents
), places AS (
  SELECT doc_id, i - 1 AS start, CASE WHEN w[i:i + 1] = ['mit', 'license'] THEN 'mit' WHEN w[i:i + 1] = ['apache', 'license'] THEN 'apache'
         WHEN w[i:i + 2] = ['general', 'public', 'license'] THEN 'gpl' END AS label
  FROM d, range(1, len(w) + 1) AS r(i) WHERE list_contains(w, 'license')
)
SELECT d.doc_id, any_value(len(w)) AS n_words, count(label) AS n_base, min(start) FILTER (label IS NOT NULL) AS first_word,
       max(start) FILTER (label IS NOT NULL) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM d LEFT JOIN places ON places.doc_id = d.doc_id GROUP BY d.doc_id
"""
