"""Near-duplicate documents: an exact join on the Jaccard similarity of their
word shingles, and the groups it connects.

*Keys.*  All shingles stand in one order, the more frequent the later.  Two sets
that share 80 % must share one of the first 20 % of their shingles, so those are the
only keys.  The place of the first shared one also bounds how many can follow.
Large sets are entered under each of these shingles and meet by scanning the
lists.  Small sets are entered under each pair of them: more keys per set, but a
pair is far rarer than a shingle.  The size at which pairs stop paying is chosen
from the corpus' own counts.

*Pairs.*  Sets under one key are not compared all with all but joined to groups
step by step (``linking``).

*Comparison.*  Each set has a bitmap of parities, from which follows a lower
bound of the difference of two sets.  Only pairs that pass it are compared
shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from cadenza.llm.linking import link_lists
from cadenza.llm.membership import passes, wanted_filter
from cadenza.llm.text import whole_text
from cadenza.llm.words import hash_words, scatter, shingle_sets, slices
from cadenza.session import cut_lineage
from cadenza.sources.tables import read_table

COUNTER_BITS = 20
_BLOCK = 1 << 12  # counters per row of the frequency table
#: Lists of frequent shingles are looked through in so many parts; from this level
#: on, a class of shingles stands 8 standard deviations out from the mean.
LIST_PARTS, FREQUENT = 64, 13
#: Sets of this size and more are always entered under single shingles.
LARGEST_SMALL = 64


def _least_overlap(n, percent: int):
    """Shingles that a set of ``n`` shares with any set it links to."""
    return -(-n * percent // 100)


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _set_ids(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each set; among ten billion different sets about
    three pairs would share one."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(scatter(shingles ^ np.uint64(0x5851F42D4C957F2D)))))
    return scatter(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _parities(shingles: np.ndarray) -> bytes:
    """For 2 to 4 bits per shingle: is the number of shingles on it odd?"""
    bits = max(64, 1 << int(2 * len(shingles) - 1).bit_length())
    return np.packbits(np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1,
                       bitorder="little").tobytes()


def _least_difference(a: bytes, b: bytes) -> int:
    """A lower bound of the shingles that only one of two sets has."""
    x, y = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
    return int(np.bitwise_count(np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0) ^ x).sum())


def _linked(n: int, m: int, shared: int, percent: int) -> bool:
    return 100 * shared >= percent * (n + m - shared)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))


def shingle_profiles(texts: DataFrame, length: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, parities`` per text."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                shingles, first = shingle_sets(hash_words(part.column("text")), length)
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(np.diff(first)), pa.array(_set_ids(shingles, first)),
                     pa.array([_parities(shingles[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())],
                    names=["doc_id", "n_shingles", "set_id", "parities"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(profile, f"doc_id {id_type}, n_shingles long, set_id long, parities binary")


def shingle_counts(texts: DataFrame, length: int) -> np.ndarray:
    """How often the shingles of each of ``2 ** COUNTER_BITS`` classes occur, over
    all texts.  The table has a fixed size; with more text its counts grow, and
    frequent shingles still stand out from the mean."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for part in slices(batch):
                counts += np.bincount(_counter(shingle_sets(hash_words(part.column("text")), length)[0]),
                                      minlength=len(counts))
        blocks = counts.reshape(-1, _BLOCK)
        part = np.random.default_rng(int(counts.sum())).integers(64)
        yield pa.record_batch([pa.array(np.arange(len(blocks))), pa.array(np.full(len(blocks), part)),
                               pa.array([b.tobytes() for b in blocks], pa.binary())], names=["block", "part", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(c, np.int64) for c in rows["counts"]], axis=0)
        return rows.head(1).assign(counts=[total.tobytes()])

    schema = "block long, part long, counts binary"
    sums = texts.select("text").mapInArrow(count, schema)
    sums = sums.groupBy("block", "part").applyInPandas(add, schema).groupBy("block").applyInPandas(add, schema)
    counts = np.zeros((1 << COUNTER_BITS) // _BLOCK * _BLOCK, np.int64).reshape(-1, _BLOCK)
    for row in sums.select("block", "counts").collect():
        counts[row["block"]] = np.frombuffer(row["counts"], np.int64)
    return counts.ravel()


def smallest_large_set(sizes: dict[int, int], list_length: float, percent: int) -> int:
    """The set size from which single shingles are cheaper keys than pairs.

    ``sizes`` counts the sets of each size.  A set under pairs costs one entry
    per pair; under single shingles it costs a scan of each one's list.  Sets
    just below the boundary also need single shingles, for larger partners.
    """
    def cost(boundary: int) -> float:
        total = 0.0
        for n, count in sizes.items():
            keys = n - _least_overlap(n, percent) + 1
            total += count * (comb(keys + 1, 2) * (n < boundary) + keys * list_length * (100 * n >= percent * boundary))
        return total

    return min(range(2, LARGEST_SMALL + 1), key=cost)


def list_entries(texts: DataFrame, length: int, percent: int, levels: np.ndarray, boundary: int) -> DataFrame:
    """``key, part, set_id, n, most``: the lists in which each set is entered.
    ``levels`` tells for each class of shingles how frequent it is.

    ``most`` is how many shingles the set can share with one that it meets under
    this key for the first time: those of the key and those that follow it."""
    def keys_of(shingles: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Keys, the rows of their sets, whether the key is frequent, and ``most``."""
        n = np.diff(first)
        owner = np.repeat(np.arange(len(n)), n)
        level = levels[_counter(shingles)]
        order = np.lexsort((shingles, level, owner))
        shingles, level = shingles[order], level[order]
        place = np.arange(len(shingles)) - first[owner]
        keys = n - _least_overlap(n, percent) + 1
        single = (place < keys[owner]) & (100 * n[owner] >= percent * boundary)
        yield shingles[single], owner[single], level[single] >= FREQUENT, (n[owner] - place)[single]
        for size in np.unique(n[(n > 1) & (n < boundary)]):
            rows = np.flatnonzero(n == size)
            i, j = np.triu_indices(int(size - _least_overlap(size, percent) + 2), 1)
            at = first[rows][:, None]
            pairs = scatter(shingles[at + i] * np.uint64(3) + scatter(shingles[at + j]))
            yield (pairs.ravel(), np.repeat(rows, len(i)), (np.minimum(level[at + i], level[at + j]) >= FREQUENT).ravel(),
                   np.tile(size - j + 1, len(rows)))

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entered: set[int] = set()  # copies are entered once per task
        for batch in batches:
            for part in slices(batch):
                shingles, first = shingle_sets(hash_words(part.column("text")), length)
                ids, n = _set_ids(shingles, first), np.diff(first)
                new = np.zeros(len(ids), bool)
                new[np.unique(ids, return_index=True)[1]] = True
                new &= [i not in entered for i in ids.tolist()]
                entered.update(ids.tolist())
                for key, row, late, most in keys_of(shingles, first):
                    key, row, late, most = key[new[row]], row[new[row]], late[new[row]], most[new[row]]
                    parts = np.where(late, 1 + ids[row] % LIST_PARTS, 0).astype(np.int32)
                    yield pa.record_batch([pa.array(key.view(np.int64)), pa.array(parts), pa.array(ids[row]),
                                           pa.array(n[row].astype(np.int32)), pa.array(most.astype(np.int32))],
                                          names=["key", "part", "set_id", "n", "most"])

    return texts.select("text").mapInArrow(enter, "key long, part int, set_id long, n int, most int")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 5,
                      percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    A text's set holds its distinct runs of ``length`` words, A-Z counting as
    a-z; with fewer words, all of them as one run.  Two texts are linked when at
    least ``percent`` of all their runs are in both.  ``component_id`` is the
    smallest id that links reach.

    A null or empty text, or one without words, has no runs and is linked with
    nothing.  Equal sets are always linked, so copies and rows that repeat an id
    share a component.  An empty table gives an empty result; other columns are
    ignored.
    """
    texts = _texts(docs, id_col, text_col)
    profiles = cut_lineage(shingle_profiles(texts, length))
    sets = cut_lineage(profiles.where("n_shingles > 0").groupBy("set_id")
                       .agg(F.min("doc_id").alias("first_id"), F.min(F.struct("n_shingles", "parities")).alias("s"))
                       .select("set_id", "first_id", F.col("s.n_shingles").alias("n"), "s.parities"))

    counts = shingle_counts(texts, length)
    mean = counts.mean()
    levels = (4 * np.log2(1 + np.maximum(counts - mean, 0) / (np.sqrt(mean) + 1))).astype(np.uint8)
    list_length = max(1.0, float((counts.astype(float) ** 2).sum() / max(1, counts.sum()) - mean))
    sizes = {r["n_shingles"]: r["count"] for r in profiles.where(F.col("n_shingles").between(2, 2 * LARGEST_SMALL))
             .groupBy("n_shingles").count().collect()}
    boundary = smallest_large_set(sizes, list_length, percent)

    entries = list_entries(texts, length, percent, levels, boundary)
    one_list = Window.partitionBy("key", "part")
    shared = (F.col("part") > 0) | (F.min("set_id").over(one_list) != F.max("set_id").over(one_list))
    lists = cut_lineage(entries.withColumn("_shared", shared).where("_shared")
                        .select("key", F.col("set_id").alias("item"), F.struct("n", "most").alias("trait")).distinct())

    def may_link(a: Column, b: Column) -> Column:
        most = F.least(a["most"], b["most"])
        return most * 100 >= (a["n"] + b["n"] - most) * percent

    groups = link_lists(lists, may_link, lambda pairs: linked_pairs(pairs, sets, texts, length, percent))
    members = (sets.join(groups, F.col("set_id") == F.col("node"), "left")
               .select("set_id", "first_id", F.coalesce("component", "set_id").alias("component")))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_set = members.join(smallest, "component").select("set_id", "component_id")
    with_words = profiles.where("n_shingles > 0").join(by_set, "set_id").select("doc_id", "n_shingles", "component_id")
    return with_words.union(profiles.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id"))


def linked_pairs(pairs: DataFrame, sets: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a, b``: set ids) whose sets are similar enough."""
    @F.pandas_udf(BooleanType())
    def possible(a: pd.Series, n: pd.Series, b: pd.Series, m: pd.Series) -> pd.Series:
        return pd.Series([_linked(i, j, (i + j - _least_difference(x, y)) // 2, percent)
                          for x, i, y, j in zip(a, n, b, m, strict=True)], dtype=bool)

    @F.pandas_udf(BooleanType())
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        both = ((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in zip(a, b, strict=True))
        return pd.Series([_linked(len(x), len(y), len(np.intersect1d(x, y, assume_unique=True)), percent)
                          for x, y in both], dtype=bool)

    def side(name: str) -> DataFrame:
        return sets.select(F.col("set_id").alias(name), F.col("n").alias(f"{name}_n"), F.col("parities").alias(f"{name}_p"))

    close = cut_lineage(pairs.join(side("a"), "a").join(side("b"), "b").where(possible("a_p", "a_n", "b_p", "b_n"))
                        .select("a", "b"))
    wanted = wanted_filter(close.select("a").union(close.select("b")))

    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()  # copies are spelled out once per task
        for batch in batches:
            for part in slices(batch):
                shingles, first = shingle_sets(hash_words(part.column("text")), length)
                ids = _set_ids(shingles, first)
                rows = {int(ids[i]): i for i in np.flatnonzero(passes(wanted, ids)) if int(ids[i]) not in done}
                done.update(rows)
                yield pa.record_batch([pa.array(list(rows), pa.int64()),
                                       pa.array([shingles[first[i]:first[i + 1]].tobytes() for i in rows.values()], pa.binary())],
                                      names=["set_id", "shingles"])

    spelled = cut_lineage(texts.select("text").mapInArrow(spell_out, "set_id long, shingles binary").dropDuplicates(["set_id"]))
    left = spelled.select(F.col("set_id").alias("a"), F.col("shingles").alias("a_s"))
    right = spelled.select(F.col("set_id").alias("b"), F.col("shingles").alias("b_s"))
    return (close.join(left, "a").join(right, "b").where(similar("a_s", "b_s")).select("a", "b"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate texts over all ``documents``."""
    return similar_documents(read_table(spark, tables_dir, "documents"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text leads its group: one per group, the one
    with the smallest id.  Rows that repeat both this id and its text stay once."""
    groups = similar_documents(docs, id_col, text_col)
    leaders = groups.where("doc_id = component_id").select(F.col("doc_id").alias(id_col)).distinct()
    kept = docs.join(leaders, id_col, "left_semi")
    repeated = docs.groupBy(id_col).count().where("count > 1").select(id_col)
    once = kept.join(repeated, id_col, "left_semi").dropDuplicates([id_col, text_col])
    return kept.join(repeated, id_col, "left_anti").unionByName(once)
