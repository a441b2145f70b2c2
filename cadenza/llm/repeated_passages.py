"""Passages that repeat across documents, by the hashes of their windows.

A window is a run of as many words as the shortest passage has, and one begins
at almost every word.  Grouping them all would be costly, so each window is
first known by its minimiser: the smallest hash among the short runs of words in
it.  Equal windows have equal minimisers, so a window whose minimiser occurs once
in the corpus cannot repeat and is left out.

The others are grouped by their hash, and each is compared with the first place
of its group.  Windows that overlap are joined, so together they cover a passage
of any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.text import whole_text
from cadenza.llm.words import Words, hash_runs, hash_words, scatter, slices
from cadenza.sources.tables import read_table

#: Words of the short runs among which a window's minimiser is chosen.
HEAD = 10


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (such as the minimum) of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def _chain(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash for two runs of words, in this order."""
    return scatter(a * np.uint64(0x9E3779B97F4A7C15) + b)


def minimisers(words: Words, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where the windows of ``least`` words begin, as word numbers of the batch,
    and each one's minimiser; then where minimisers stand, and their hashes.
    """
    heads, width = hash_runs(words, min(HEAD, least)), least - min(HEAD, least) + 1
    if len(heads) < least:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    smallest = _sliding(heads, width, np.minimum)[:len(heads) - least + 1]
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    within = text[:len(smallest)] == text[least - 1:]
    edge = np.zeros(width - 1, np.uint64)
    highest = _sliding(np.concatenate((edge, np.where(within, smallest, 0), edge)), width, np.maximum)
    at, window = np.flatnonzero((highest == heads[:len(highest)]) & (highest > 0)), np.flatnonzero(within)
    return window, smallest[window].view(np.int64), at, heads[at].view(np.int64)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 50) -> DataFrame:
    """``doc_id, start_word, end_word, first_id`` for every passage of at least
    ``least`` words that an earlier place of the corpus also has.

    Words are counted from 0 and ``end_word`` is the first one after the passage.
    Places are ordered by id, then by position; the first place of a passage,
    in ``first_id``, is not listed itself, so cutting out all listed passages
    leaves one copy.  A passage may repeat inside one text.  A-Z count as a-z.

    Null and empty texts have no passages.  Rows that repeat an id are read as
    one text each and reported under that id; an empty table gives an empty
    result.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = hash_words(part.column("text"))
                _, _, at, head = minimisers(words, least)
                text = np.searchsorted(words.first, at, side="right") - 1
                yield pa.record_batch([part.column("doc_id").take(pa.array(text)), pa.array(head)], names=["doc_id", "head"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = hash_words(part.column("text"))
                at, head, _, _ = minimisers(words, least)
                text = np.searchsorted(words.first, at, side="right") - 1
                bounds = np.searchsorted(text, np.arange(len(part) + 1))
                shared = np.zeros(len(at), bool)
                for i, wanted in enumerate(part.column("heads")):
                    shared[bounds[i]:bounds[i + 1]] = np.isin(head[bounds[i]:bounds[i + 1]], wanted.values.to_numpy())
                at, text = at[shared], text[shared]
                hashes = _sliding(words.hashes, least, _chain) if len(at) else words.hashes
                yield pa.record_batch([part.column("doc_id").take(pa.array(text)), pa.array(at - words.first[text]),
                                       pa.array(hashes[at].view(np.int64))], names=["doc_id", "at", "window"])

    kept = texts.mapInArrow(heads, f"doc_id {id_type}, head long")
    repeated = kept.groupBy("head").agg(F.count("*").alias("n")).where("n > 1").select("head")
    by_text = (kept.distinct().join(repeated, "head").groupBy("doc_id")
               .agg(F.collect_list("head").alias("heads")))  # no more than the text has words
    places = (texts.join(by_text, "doc_id").select("doc_id", "text", "heads")
              .mapInArrow(windows, f"doc_id {id_type}, at long, window long").repartition("window"))

    first = (places.groupBy("window").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("window", "first"))
    copies = (places.join(first, "window").where(F.struct("doc_id", "at") != F.col("first"))
              .select("doc_id", F.col("first.doc_id").alias("first_id"), "at"))

    along = Window.partitionBy("doc_id", "first_id").orderBy("at")
    return (copies.withColumn("new", (F.col("at") > F.coalesce(F.lag("at").over(along), F.lit(-least - 1)) + least).cast("long"))
            .withColumn("passage", F.sum("new").over(along)).groupBy("doc_id", "first_id", "passage")
            .agg(F.min("at").alias("start_word"), (F.max("at") + least).alias("end_word"))
            .select("doc_id", "start_word", "end_word", "first_id"))


def find_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of 50 words and more over all ``documents``."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
