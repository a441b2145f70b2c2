"""A text quality classifier learnt from trusted good texts and unlabelled ones.

Bad web text has no end of forms, so none is taken as an example.  A linear
model minimises the non-negative unbiased risk of positive-unlabelled learning:
the share of good texts is known, so what good texts add to the loss of calling
unlabelled texts bad can be subtracted, and the remainder is kept from falling
below zero, which would be overfitting.

A text is described by its characters and words alone: how much of it is
letters, capitals, digits, marks and symbols, how often a word follows itself,
how varied and how long the words are, and the text's length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cadenza.llm.text import whole_text
from cadenza.llm.words import hash_words, slices, text_bytes
from cadenza.sources.tables import read_table

#: Texts of each kind, good and unlabelled, that the model is fitted on at most.
SAMPLE = 10_000
ACCEPT = 0.7


def _kinds_of_bytes() -> np.ndarray:
    """The kind of each byte: small letters and all letters outside ASCII,
    capitals, digits, spaces, line breaks, marks of a clause, other marks of
    prose, and the remaining symbols."""
    kinds = np.full(256, 7)
    kinds[128:] = 0
    for kind, members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                    b" \t", b"\n\r", b".,", b";:'\"-?!()")):
        kinds[list(members)] = kind
    return kinds


_KINDS = _kinds_of_bytes()


def describe(texts: pa.Array) -> np.ndarray:
    """One row of features per text."""
    data, offsets = text_bytes(texts)
    n, size = len(texts), np.diff(offsets)
    counts = np.bincount(np.repeat(np.arange(n) * 8, size) + _KINDS[data], minlength=n * 8).reshape(n, 8)
    words = hash_words(texts)
    n_words = np.diff(words.first)
    text = np.repeat(np.arange(n), n_words)
    again = np.zeros(len(text), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    order = np.lexsort((words.hashes, text))
    hashes, owner = words.hashes[order], text[order]
    first_seen = np.ones(len(text), bool)
    first_seen[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    some = np.maximum(n_words, 1)
    return np.column_stack([np.sqrt(counts / np.maximum(size, 1)[:, None]),
                            np.sqrt(np.bincount(text[again], minlength=n) / some),
                            np.bincount(owner[first_seen], minlength=n) / some,
                            np.log1p(size), np.log1p(size / some)]).astype(np.float32)


@dataclass
class QualityModel:
    centre: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip((features - self.centre) @ self.weights + self.bias, -30, 30)))


def fit_positive_unlabelled(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 500,
                            rate: float = 0.05, shrink: float = 1e-4) -> QualityModel:
    """Minimise the non-negative risk with the logistic loss.

    ``prior`` is the share of good texts among the unlabelled.  Each step follows
    the whole risk; where the estimated loss on bad texts is negative, it goes
    back up that part alone.
    """
    centre, spread = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    good, unlabelled = (good - centre) / spread, (unlabelled - centre) / spread
    weights, bias = np.zeros(good.shape[1]), 0.0
    mean, square = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, steps + 1):
        g, u = good @ weights + bias, unlabelled @ weights + bias
        called_good, called_good_u = 1 / (1 + np.exp(-g)), 1 / (1 + np.exp(-u))
        bad_loss = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, g).mean()
        on_good, on_unlabelled = -prior * called_good / len(g), called_good_u / len(u)
        if bad_loss < 0:
            on_good, on_unlabelled = -on_good, -on_unlabelled
        else:
            on_good = on_good + prior * (called_good - 1) / len(g)
        slope = np.append(on_good @ good + on_unlabelled @ unlabelled + shrink * weights, on_good.sum() + on_unlabelled.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        move = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return QualityModel(centre.astype(np.float32), (weights / spread).astype(np.float32), float(bias))


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of all rows, by id: their labels are never learnt."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", sample: int = SAMPLE, prior: float | None = None) -> QualityModel | None:
    """Fit a model on up to ``sample`` good and ``sample`` unlabelled texts.

    Rows are drawn by a hash of their id, outside the held-out quarter.
    ``prior`` is estimated as the share of good ones among all labels there.  Ids
    with several labels count as good only if all say so; null labels count as
    none.  Without labels there is no model.
    """
    drawn = F.xxhash64("doc_id", F.lit("quality"))
    known = (labels.where(~held_out(id_col) & F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("doc_id"))
             .agg(F.min(label_col).alias("label")))
    share = known.agg(F.avg((F.col("label") == 1).cast("double"))).first()[0]
    if share is None:
        return None
    texts = docs.where(~held_out(id_col)).select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    good = known.where("label = 1").orderBy(drawn, "doc_id").select("doc_id").limit(sample)
    unlabelled = texts.select("doc_id").orderBy(drawn, "doc_id").limit(sample)
    wanted = (good.withColumn("good", F.lit(True)).union(unlabelled.withColumn("good", F.lit(False)))
              .groupBy("doc_id").agg(F.max("good").alias("good"), F.min("good").alias("both")))

    def features(batches):
        for batch in batches:
            for part in slices(batch):
                rows = describe(part.column("text"))
                yield pa.record_batch([part.column("good"), part.column("both"),
                                       pa.array([r.tobytes() for r in rows], pa.binary())], names=["good", "both", "features"])

    rows = (texts.join(F.broadcast(wanted), "doc_id")  # at most twice the sample
            .select("text", "good", "both").mapInArrow(features, "good boolean, both boolean, features binary").toArrow())
    if not len(rows):
        return None
    table = np.frombuffer(b"".join(rows.column("features").to_pylist()), np.float32).reshape(len(rows), -1)
    is_good, also = np.array(rows.column("good").to_pylist(), bool), ~np.array(rows.column("both").to_pylist(), bool)
    if not is_good.any() or not also.any():
        return None
    return fit_positive_unlabelled(table[is_good], table[also], share if prior is None else prior)


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """The probability that a text is good; 1 without a model, for then nothing
    speaks against any text."""
    if model is None:
        return F.lit(1.0)

    @F.arrow_udf(DoubleType())
    def score(column: pa.Array) -> pa.Array:
        parts = [model.score(describe(p.column("text"))) for p in slices(pa.record_batch([column], names=["text"]))]
        return pa.array(np.concatenate([np.empty(0), *parts]), pa.float64())

    return score(text)


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  **options) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    ``score`` runs from 0 to 1; ``predicted`` is 1 from ``ACCEPT`` upwards.  A
    null text counts as empty and is scored like any other.  Rows that repeat an
    id are scored each; an empty table gives an empty result.
    """
    model = train_quality(docs, labels, id_col, text_col, **options)
    return (docs.select(F.col(id_col).alias("doc_id"), held_out(id_col).alias("held_out"),
                        quality_score(whole_text(text_col), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPT).cast("int")))


def good_documents(docs: DataFrame, labels: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts."""
    model = train_quality(docs, labels, text_col=text_col, **options)
    return docs.where(quality_score(whole_text(text_col), model) >= ACCEPT)


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all ``documents``, learnt from ``labels``."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
