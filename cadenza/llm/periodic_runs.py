"""Texts that got stuck: stretches in which the same few words return again and again.

A *run* is a stretch of words that equals itself shifted by its period.  Runs of
any period are found without trying every place:

*Candidates.*  A run of four periods holds at least ``3 * period`` places whose word
returns one period later, so one place in every ``3 * period`` is enough to hit it.
Over all periods these grids have about ``n * log(n)`` places, and most drop out
because the two words differ.

*Extension.*  From a candidate on, the text is compared with its shifted self, in
both directions.  A grammar answers this without walking word by word: repeated
neighbours are written as one symbol with a count, then chosen pairs of neighbours
as one symbol, again and again until one symbol is left.  Equal stretches get equal
symbols but for their ends, so a comparison climbs while symbols agree and
descends where they part.  (A. Jeż, "Recompression: a simple and powerful
technique for word equations", 2016.)

Texts are handled about a megabyte at a time, all of them in one sequence in which
a symbol of its own stands between two texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.text import whole_text
from cadenza.llm.words import Words, hash_words, scatter, slices, text_bytes

_ODD = np.uint64(0x9E3779B97F4A7C15)
#: One value per byte, so that words are equal only when they are the same.
_EXACT_BYTES = np.random.default_rng(4).integers(1, 1 << 63, 256, dtype=np.uint64)
#: Candidates that are extended at once.
CHUNK = 1 << 18


@dataclass
class Level:
    """One sequence of the grammar.  Symbol ``i`` is written for the symbols
    ``low[i]`` to ``low[i + 1]`` of the sequence below (``counted``: all the same)
    and is part of symbol ``parent[i]`` above."""

    names: np.ndarray
    low: np.ndarray
    counted: bool
    parent: np.ndarray


def recompress(symbols: np.ndarray) -> list[Level]:
    """The sequences of the grammar, from ``symbols`` up to a single symbol.

    A symbol's name is a 64-bit hash of what it stands for."""
    levels = [Level(symbols, np.empty(0, np.int64), False, np.empty(0, np.int64))]
    turn = 0
    while len(levels[-1].names) > 1:
        below = levels[-1]
        for counted in (True, False):
            names = below.names
            joined = np.zeros(len(names), bool)
            if counted:
                joined[1:] = names[1:] == names[:-1]
            else:
                side = (names >> np.uint64(turn % 64)) & np.uint64(1) == turn // 64 % 2
                joined[1:] = side[:-1] & ~side[1:]
                turn += 1
            if not joined.any():
                continue
            low = np.append(np.flatnonzero(~joined), len(names))
            size = np.diff(low)
            new, several = names[low[:-1]], size > 1
            second = size[several].astype(np.uint64) if counted else names[low[:-1][several] + 1]
            new[several] = scatter(scatter(new[several] + np.uint64(1 + counted)) * _ODD + second)
            below.parent = np.cumsum(~joined) - 1
            below = Level(new, low, counted, np.empty(0, np.int64))
            levels.append(below)
    return levels


def common_extension(levels: list[Level], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many symbols agree from each place ``a`` and its ``b`` on, forwards
    (``step`` 1) or backwards (-1).  A symbol that occurs once must stop them
    before the ends of the sequence."""
    length = np.zeros(len(a), np.int64)
    parted = []
    pair, i, j = np.arange(len(a)), a, b

    def rest(above: Level, parent: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of ``parent`` from ``at`` on, and whether these are all."""
        first, end = above.low[parent], above.low[parent + 1]
        left = end - at if step > 0 else at - first + 1
        return left, left == end - first

    for depth, level in enumerate(levels):
        here = []
        for aligned in (False, True):
            differ = level.names[i] != level.names[j]
            here.append((pair[differ], i[differ], j[differ]))
            pair, i, j = pair[~differ], i[~differ], j[~differ]
            if len(pair) and not aligned:
                above = levels[depth + 1]
                (left_i, whole_i), (left_j, whole_j) = rest(above, level.parent[i], i), rest(above, level.parent[j], j)
                move = np.where(whole_i & whole_j, 0, np.minimum(left_i, left_j)) * step
                i, j = i + move, j + move
        parted.append(here)
        if not len(pair):
            break
        i, j = level.parent[i], level.parent[j]

    pair, i, j = (np.empty(0, np.int64) for _ in range(3))
    for depth in range(len(parted) - 1, -1, -1):
        pair, i, j = (np.concatenate(x) for x in zip((pair, i, j), *parted[depth], strict=True))
        if depth:
            level, below = levels[depth], levels[depth - 1].names
            size = np.minimum(level.low[i + 1] - level.low[i], level.low[j + 1] - level.low[j]) if level.counted else 1
            i, j = (level.low[i], level.low[j]) if step > 0 else (level.low[i + 1] - 1, level.low[j + 1] - 1)
            move = np.where(below[i] == below[j], size, 0) * step
            i, j = i + move, j + move
    length[pair] = (i - a[pair]) * step
    return length


def find_runs(words: Words, least: int, times: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and period of every run of the batch, by place; words are
    counted over the whole batch."""
    n_texts = len(words.first) - 1
    text = np.repeat(np.arange(n_texts), np.diff(words.first))
    symbols = np.empty(len(words.hashes) + n_texts + 1, np.uint64)
    symbols[np.arange(len(text)) + text + 1] = words.hashes
    symbols[words.first + np.arange(n_texts + 1)] = scatter(np.arange(1, n_texts + 2).astype(np.uint64) * _ODD)
    levels = recompress(symbols)
    found = [np.empty((3, 0), np.int64)]
    grid, periods, held = [], [], 0

    def extend() -> None:
        a, period = np.concatenate(grid), np.repeat(*map(np.array, zip(*periods, strict=True)))
        start = a - common_extension(levels, a - 1, a - 1 + period, -1)
        end = a + period + common_extension(levels, a, a + period, 1)
        long_enough = end - start >= np.maximum(least, times * period)
        found.append(np.unique(np.stack((start, end, period))[:, long_enough], axis=1))

    for period in range(1, int(np.diff(words.first).max(initial=0)) // times + 1):
        step = (times - 1) * period
        at = np.flatnonzero(symbols[1:-period:step] == symbols[1 + period::step]) * step + 1
        if len(at):
            grid.append(at)
            periods.append((period, len(at)))
            held += len(at)
        if held > CHUNK:
            extend()
            grid, periods, held = [], [], 0
    if held:
        extend()
    start, end, period = np.unique(np.concatenate(found, axis=1), axis=1)  # by start, end and period
    shortest = np.ones(len(start), bool)  # a run of period 2 is also one of period 4
    shortest[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[shortest], end[shortest], period[shortest]
    gaps = np.searchsorted(words.first + np.arange(n_texts + 1), start)
    return start - gaps, end - gaps, period


def _without(words: Words, data: np.ndarray, dropped: np.ndarray) -> pa.Array:
    """Each text's words that are not ``dropped``, joined by one space."""
    kept = np.flatnonzero(~dropped)
    text = np.searchsorted(words.first, kept, side="right") - 1
    followed = np.append(text[1:] == text[:-1], False)[:len(kept)]
    change = np.zeros(len(data) + 2, np.int8)
    change[words.start[kept]] = 1
    change[words.end[kept] + followed] -= 1  # a kept word's place is free of others
    data = np.append(data, np.uint8(0))
    data[words.end[kept][followed]] = 0x20
    inside = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    offsets = np.concatenate((np.zeros(1, np.int64), np.cumsum(inside)))[words.offsets]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64).tobytes()),
                                            pa.py_buffer(data[inside].tobytes())).cast(pa.string())


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 6,
                  times: int = 4) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs``.

    ``runs`` lists every stretch of at least ``least`` words and ``times`` periods
    that equals itself shifted by its shortest period and that no neighbouring word
    continues, as ``start, length, period`` in words counted from 0, by start, then
    period.  Words are what white space separates and equal only when they are the
    same (compared by 64-bit hashes).  ``collapsed`` is the text with only the first
    period of each run, its words joined by one space.

    A null or empty text has no runs and collapses to an empty one.  Repeated rows
    are read each; an empty table gives an empty result; other columns are ignored.
    One task reads a text as a whole, however long.
    """
    if times < 2:
        raise ValueError("a run needs two periods")
    run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = hash_words(part.column("text"), _EXACT_BYTES)
                start, end, period = find_runs(words, least, times)
                order = np.lexsort((period, start))
                start, end, period = start[order], end[order], period[order]
                text = np.searchsorted(words.first, start, side="right") - 1
                repeats = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(repeats, start + period, 1)
                np.add.at(repeats, end, -1)
                runs = pa.StructArray.from_arrays([pa.array(start - words.first[text]), pa.array(end - start), pa.array(period)],
                                                  fields=list(run_type))
                bounds = np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32)
                yield pa.record_batch([part.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds), runs),
                                       _without(words, text_bytes(part.column("text"))[0], np.cumsum(repeats[:-1]) > 0)],
                                      names=["doc_id", "runs", "collapsed"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
            .mapInArrow(read, f"doc_id {id_type}, runs array<struct<start:long,length:long,period:long>>, collapsed string"))


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, the longest one (of equally long
    ones the first, then the one with the shortest period), and digests of all runs
    and of the collapsed text, to compare two versions of a corpus."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return (periodic_runs(docs)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("r"),
                    F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", (-F.col("r.start")).alias("start"), "r.length", (-F.col("r.period")).alias("period"),
                    F.floor(F.lit(1000) * F.col("r.length") / -F.col("r.period")).alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))
