"""Finding benchmark items in training texts.

The test items are the indexed side: a BM25 inverted index with the highest
weight of each term per block of items.  Every training text is cut into
overlapping passages, and every passage is a query.  The block maxima bound what
any item of a block can score; blocks below the threshold are skipped, and the
items of the others are scored in full.  So all items above the threshold are
found.  What is retrieved is then verified word by word.

An item's score is a share of the highest it can get, the one for a passage that
holds all of its words, so one threshold fits long and short items.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from cadenza.llm.text import whole_text
from cadenza.llm.words import Words, hash_runs, hash_words, slices
from cadenza.sources.tables import read_table

K1, B = 1.2, 0.75
RUN = 5
#: Items are indexed in parts of at most so many words.
PART_WORDS = 64
#: Parts per block of the index, per table of weights, and per pass over the texts.
BLOCK, TABLE, PASS = 8, 256, 1 << 14

_LEAKS = "array<struct<item:int,score:double,overlap:double>>"


@dataclass
class ItemTable:
    """Up to ``TABLE`` parts of items.  ``terms`` are sorted word hashes;
    ``weights`` and ``bounds`` have a row per term, with a column per part and
    per block, and a last row of zeros.  ``runs`` are sorted hashes of ``RUN``
    words, ``run_part`` says whose, ``run_count`` how many a part has."""

    items: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray
    runs: np.ndarray
    run_part: np.ndarray
    run_count: np.ndarray


def index_items(texts: list[str], threshold: float) -> list[ItemTable]:
    """The index of ``texts``; weights are divided by what a part must score."""
    words = hash_words(pa.array(texts, pa.string()))
    runs = hash_runs(words, RUN)
    parts = []
    for item in range(len(texts)):
        a, b = words.first[item], words.first[item + 1]
        if b - a >= RUN:
            cuts = np.linspace(a, b, -(-(b - a) // PART_WORDS) + 1).astype(int)
            parts += [(item, i, j, min(j, b - RUN + 1)) for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
    if not parts:
        return []
    present, holders = np.unique(np.concatenate([np.unique(words.hashes[i:j]) for _, i, j, _ in parts]), return_counts=True)
    rarity = np.log(1 + (len(parts) - holders + 0.5) / (holders + 0.5))
    mean = np.mean([j - i for _, i, j, _ in parts])
    tables = []
    for t in range(0, len(parts), TABLE):
        own = parts[t:t + TABLE]
        terms = np.unique(np.concatenate([words.hashes[i:j] for _, i, j, _ in own]))
        weights = np.zeros((len(terms) + 1, -(-len(own) // BLOCK) * BLOCK), np.float32)
        for p, (_, i, j, _) in enumerate(own):
            term, n = np.unique(words.hashes[i:j], return_counts=True)
            w = rarity[np.searchsorted(present, term)] * n * (K1 + 1) / (n + K1 * (1 - B + B * (j - i) / mean))
            weights[np.searchsorted(terms, term), p] = w / (threshold * w.sum())
        spelled = [np.unique(runs[i:stop]) for _, i, _, stop in own]
        all_runs, run_part = np.concatenate(spelled), np.repeat(np.arange(len(own)), [len(s) for s in spelled])
        order = np.argsort(all_runs, kind="stable")
        tables.append(ItemTable(np.array([item for item, *_ in own]), terms, weights,
                                weights.reshape(len(terms) + 1, -1, BLOCK).max(axis=2), all_runs[order], run_part[order],
                                np.array([len(s) for s in spelled])))
    return tables


def _positions(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``first[i], first[i] + 1, ...``, ``count[i]`` of them, for every i."""
    return np.repeat(first - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())


def retrieve(table: ItemTable, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, part and score of every passage and part that reach the threshold.

    A passage is two neighbouring stretches of ``PART_WORDS`` words, so each
    part lies whole in one of them wherever it begins.
    """
    nothing = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    at = np.searchsorted(table.terms, words.hashes)
    at[at == len(table.terms)] = 0
    known = np.flatnonzero(table.terms[at] == words.hashes)
    if not len(known):
        return nothing
    n_stretches = -(-np.diff(words.first) // PART_WORDS)
    base = np.concatenate(([0], np.cumsum(n_stretches + 1)))  # one empty stretch after each text
    text = np.searchsorted(words.first, known, side="right") - 1
    stretch = base[text] + (known - words.first[text]) // PART_WORDS
    pairs = np.unique(stretch * len(table.terms) + at[known])
    stretch, term = np.divmod(pairs, len(table.terms))
    begin = np.searchsorted(stretch, np.arange(base[-1] + 2))
    full = np.flatnonzero(np.diff(begin))
    bounds = np.zeros((base[-1] + 1, table.bounds.shape[1]), np.float32)
    bounds[full] = np.add.reduceat(table.bounds[term], begin[full], axis=0)
    passage, block = np.nonzero(bounds[:-1] + bounds[1:] >= 1)
    if not len(passage):
        return nothing
    count = begin[passage + 2] - begin[passage]
    query = np.repeat(np.arange(len(passage)), count)
    both = np.unique(query * len(table.terms) + term[_positions(begin[passage], count)])
    query, term = np.divmod(both, len(table.terms))
    blocks = table.weights.reshape(len(table.weights), -1, BLOCK)
    scores = np.add.reduceat(blocks[term, block[query]], np.searchsorted(query, np.arange(len(passage))), axis=0)
    hit, inner = np.nonzero(scores >= 1)
    text = np.searchsorted(base, passage[hit], side="right") - 1
    return text, block[hit] * BLOCK + inner, scores[hit, inner]


def overlaps(table: ItemTable, words: Words, runs: np.ndarray, text: int, part: int) -> float:
    """The share of a part's runs of words that the text holds."""
    own = runs[words.first[text]:max(words.first[text], words.first[text + 1] - RUN + 1)]
    return float(np.isin(table.runs[table.run_part == part], own).sum() / table.run_count[part])


def leak_finder(texts: list[str], threshold: float, overlap: float, context):
    """A column function: the items of ``texts`` that a text leaks, by number."""
    index = context.broadcast(index_items(texts, threshold))  # at most PASS items

    def find(column: pa.Array) -> pa.Array:
        found = []
        for part in slices(pa.record_batch([column], names=["text"])):
            words = hash_words(part.column("text"))
            runs = hash_runs(words, RUN)
            leaks: list[dict[int, dict]] = [{} for _ in range(len(part))]
            for table in index.value:
                best: dict[tuple[int, int], float] = {}
                for t, p, score in zip(*(x.tolist() for x in retrieve(table, words)), strict=True):
                    best[t, p] = max(score, best.get((t, p), 0.0))
                for (t, p), score in best.items():
                    share, item = overlaps(table, words, runs, t, p), int(table.items[p])
                    if share >= overlap and share > leaks[t].get(item, {"overlap": 0.0})["overlap"]:
                        leaks[t][item] = {"item": item, "score": score * threshold, "overlap": share}
            found += [list(x.values()) for x in leaks]
        return pa.array(found, pa.list_(pa.struct([("item", pa.int32()), ("score", pa.float64()), ("overlap", pa.float64())])))

    return F.arrow_udf(find, _LEAKS)


def _passes(items: DataFrame, item_text_cols: tuple[str, ...], id_col: str):
    """The items in lists of bounded length: ids and texts."""
    rows = items.select(F.col(id_col), F.concat_ws(" ", *item_text_cols)).toLocalIterator()
    ids, texts = [], []
    for item_id, text in rows:
        ids.append(item_id)
        texts.append(text)
        if len(ids) == PASS:
            yield ids, texts
            ids, texts = [], []
    if ids:
        yield ids, texts


def benchmark_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_id_col: str = "item_id", item_text_cols: tuple[str, ...] = ("text",),
                    threshold: float = 0.6, overlap: float = 0.8) -> DataFrame:
    """``doc_id, item_id, score, overlap`` for every text and the items it leaks.

    ``item_text_cols`` are an item's question and answer, in this order, or one
    column with both.  A passage must reach ``threshold`` of an item's highest
    BM25 score, and ``overlap`` of the item's runs of five words must be in the
    text: a question without its answer is a leak only if the answer is short
    beside it.  Of items over 64 words, each part of up to 64 counts by itself.
    A-Z count as a-z.

    Null and empty texts leak nothing.  Items with fewer than five words are
    passed over, for they turn up by chance.  Rows and items that repeat are
    reported each.  Empty tables give an empty result; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    id_type, found = items.schema[item_id_col].dataType, None
    for ids, item_texts in _passes(items, item_text_cols, item_id_col):
        find = leak_finder(item_texts, threshold, overlap, docs.sparkSession.sparkContext)
        names = docs.sparkSession.createDataFrame(
            list(enumerate(ids)), StructType([StructField("item", IntegerType()), StructField("item_id", id_type)]))
        leaks = (texts.select("doc_id", F.inline(find("text"))).join(F.broadcast(names), "item")  # at most PASS rows
                 .select("doc_id", "item_id", "score", "overlap"))
        found = leaks if found is None else found.union(leaks)
    if found is None:
        return texts.limit(0).select("doc_id", F.lit(None).cast(id_type).alias("item_id"),
                                     F.lit(0.0).alias("score"), F.lit(0.0).alias("overlap"))
    return found


def without_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                  item_text_cols: tuple[str, ...] = ("text",), threshold: float = 0.6, overlap: float = 0.8) -> DataFrame:
    """The rows of ``docs`` whose text leaks no item."""
    for _, item_texts in _passes(items, item_text_cols, item_id_col):
        find = leak_finder(item_texts, threshold, overlap, docs.sparkSession.sparkContext)
        docs = docs.where(F.size(find(whole_text(text_col))) == 0)
    return docs


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text of ``documents`` that holds an item of ``benchmark``."""
    return benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
