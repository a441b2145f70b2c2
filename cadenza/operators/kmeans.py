"""Euclidean k-means with seeded restarts, many models per pass over the data.

An elbow sweep is 300 fits (k = 1..30, ten restarts).  Fitting them one by
one would scan the data thousands of times, so every (k, restart) model
advances together: each pass is a single Spark job over the
persisted points.  Inside a task, numpy computes
the distances of one partition to every active model's centres and emits
per-model partial sums, which a JVM aggregate adds up per model.  Only
sums (models x k x d numbers, independent of the row count) reach the
driver, and new centres go back to the executors as a broadcast.  With them come some points
near the borders of clusters: as long as centres move little, these alone decide the
next steps, and no pass over all points is needed.

Identical vectors are merged into one weighted point first, which changes
no result and bounds the work for repetitive data.  Vectors are sparse, and a task
works on the features that its rows have.

Vectors are stored in the order of where they lie.  Where a cell of neighbours is far from
every border of a model, its points are assigned at once.

Seeds are chosen on the driver among candidates drawn from all points: in each
round, far points are likelier to be drawn, so a small group far from all others
gets its candidates too (Bahmani et al., "Scalable K-Means++", 2012).  Each fit is
first settled on the weighted candidates, then, for many points, on the weighted means
of small groups of neighbours, so few passes over all points remain.
Draws depend on the points' hashes, not on how Spark deals them out.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import cut_lineage

#: Seeds are chosen among so many candidates, drawn in so many rounds.
SEED_ROUNDS, SEED_DRAWS = 4, 500
#: Candidates of which each seeding step keeps the best.
SEED_CANDIDATES = 5
#: Seedings that a fit of two clusters chooses from; one of ten has a single one.
SEED_TRIES = 5
#: Rows whose distances to all centres are held at once.
BLOCK_ROWS = 1024
#: Points that lie close together and are assigned as one where no border is near.
CELL_ROWS = 64
#: Numbers in the matrix of points that are ordered by where they lie (64 MB).
ORDER_NUMBERS = 1 << 23
#: How far from a border points are looked at one by one: at first as a share of the
#: usual distance to a centre, then as a multiple of how far the last border points lay.
FIRST_REACH, REACH = 0.05, 3.0
#: Numbers in the outline of the points, from so many points on that one is made.
OUTLINE_NUMBERS, OUTLINE_FROM = 1 << 21, 50_000
#: Points near a border between clusters that a pass brings to the driver, for all models.
BORDER_POINTS = 1_000_000
#: Numbers in the centres of all models that advance in one pass (128 MB).
PASS_NUMBERS = 1 << 24


def sparse_points(features: DataFrame, col: str = "features") -> DataFrame:
    """``features`` with vectors as ``at, value`` (see ``features.sparse_vectors``);
    dense arrays in ``col`` are converted."""
    if "at" in features.columns:
        return features
    at = F.filter(F.sequence(F.lit(0), F.size(col) - 1), lambda i: F.get(col, i) != 0)
    return features.withColumn("at", at).withColumn("value", F.filter(col, lambda v: v != 0))


def weighted_points(features: DataFrame) -> DataFrame:
    """Distinct vectors with their multiplicity ``w`` and a hash id ``pid``."""
    return (features.groupBy("at", "value").agg(F.count("*").cast("double").alias("w"))
            .withColumn("pid", F.xxhash64("at", "value")))


def _flat(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, place and value of everything the vectors hold."""
    return (np.repeat(np.arange(len(rows)), rows["at"].map(len)), np.concatenate([*rows["at"], np.empty(0, np.int32)]).astype(np.int64),
            np.concatenate([*rows["value"], np.empty(0)]))


def _matrix(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The places that occur in ``rows``, and the rows as a matrix of only these."""
    row, at, value = _flat(rows)
    places, column = np.unique(at, return_inverse=True)
    x = np.zeros((len(rows), len(places)))
    x[row, column] = value
    return places, x


def _sq_dist(x: np.ndarray, xx: np.ndarray, c: np.ndarray, cc: np.ndarray | None = None) -> np.ndarray:
    """Squared distances; ``cc`` has the centres' squared lengths if ``c`` has only
    some of their places."""
    d2 = xx[:, None] - 2.0 * (x @ c.T) + ((c * c).sum(axis=1) if cc is None else cc)[None, :]
    return np.maximum(d2, 0.0)


@dataclass
class Model:
    model: int
    k: int
    restart: int
    centers: np.ndarray | None = None
    inertia: float | None = None
    iterations: int = 0
    converged: bool = False
    #: Points are looked at one by one where a centre that moves so far could take them over.
    reach: float = 0.0
    history: list = field(default_factory=list)


def _blocks(batches):
    for pdf in batches:
        for start in range(0, len(pdf), BLOCK_ROWS):
            yield pdf.iloc[start:start + BLOCK_ROWS]


def seed_centers(x: np.ndarray, w: np.ndarray, k: int, seed: int, restart: int) -> np.ndarray:
    """``k`` seeds by greedy k-means++: of several draws by weighted squared
    distance, each step keeps the one that lowers the cost most.  The first
    seeds do not depend on ``k``, so one run serves every smaller ``k``."""
    draw = np.random.default_rng([seed, restart])
    xx = (x * x).sum(axis=1)
    chosen, nearest = [], np.ones(len(x))
    for step in range(k):
        weight = w * nearest
        picks = draw.random(SEED_CANDIDATES)
        if weight.sum() <= 0:
            weight = w
        tried = np.minimum(np.searchsorted(np.cumsum(weight), picks * weight.sum()), len(x) - 1)
        distances = _sq_dist(x, xx, x[tried])
        if step:
            distances = np.minimum(distances, nearest[:, None])
        best = int(np.argmin(w @ distances)) if step else 0
        chosen.append(x[tried[best]])
        nearest = distances[:, best]
    return np.array(chosen)


def _near_order(rows: pd.DataFrame) -> np.ndarray:
    """An order of ``rows`` in which each ``CELL_ROWS`` that follow each other lie close
    together: they are halved again and again where they vary most."""
    half = len(rows) // 2
    if half and len(rows) * len(np.unique(_flat(rows)[1])) > ORDER_NUMBERS:
        return np.concatenate([_near_order(rows[:half]), half + _near_order(rows[half:])])
    x, order, parts = _matrix(rows)[1], np.arange(len(rows)), [(0, len(rows))]
    while parts:
        begin, end = parts.pop()
        if end - begin > CELL_ROWS:
            own = order[begin:end]
            held = x[own]
            middle = -(-(end - begin) // (2 * CELL_ROWS)) * CELL_ROWS
            order[begin:end] = own[np.argpartition(held[:, held.var(axis=0).argmax()], middle)]
            parts += [(begin, begin + middle), (begin + middle, end)]
    return order


def _packed(points: DataFrame) -> DataFrame:
    """The points as few rows of many vectors each, ready for numpy: ``places`` that
    occur, ``row``, ``column`` and ``value`` of what the vectors hold there, weights ``w``."""
    def pack(batches):
        for rows in _blocks(pdf.iloc[_near_order(pdf)] for pdf in batches):
            row, at, value = _flat(rows)
            places, column = np.unique(at, return_inverse=True)
            held = {"places": places.astype(np.int32), "row": row.astype(np.int32), "column": column.astype(np.int32),
                    "value": value.astype(np.float64), "w": rows["w"].to_numpy(np.float64), "pid": rows["pid"].to_numpy(np.int64)}
            yield pd.DataFrame({name: [numbers.tobytes()] for name, numbers in held.items()})

    return points.mapInPandas(pack, "places binary, row binary, column binary, value binary, w binary, pid binary")


def _unpacked(batches):
    """``places, row, column, value, w, pid, x`` of each row of :func:`_packed`; ``x``
    has the vectors as a matrix of their places."""
    for pdf in batches:
        for block in pdf.itertuples(index=False):
            places, row, column = (np.frombuffer(b, np.int32) for b in (block.places, block.row, block.column))
            value, w = np.frombuffer(block.value), np.frombuffer(block.w)
            x = np.zeros((len(w), len(places)))
            x[row, column] = value
            yield places, row, column, value, w, np.frombuffer(block.pid, np.int64), x


def _cells(x: np.ndarray, w: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean of each cell of points, the squared distance of each point to it, and the
    largest distance in the cell."""
    mean = np.add.reduceat(x * w[:, None], cells) / np.add.reduceat(w, cells)[:, None]
    off = ((x - np.repeat(mean, CELL_ROWS, axis=0)[:len(x)]) ** 2).sum(axis=1)
    return mean, off, np.sqrt(np.maximum.reduceat(off, cells))


def seed_candidates(points: DataFrame, packed: DataFrame, seed: int) -> pd.DataFrame:
    """``at, value, w``: candidates for seeds, each with the weight of all points that
    are nearer to it than to the others.  ``packed`` has the same points."""
    sc = points.sparkSession.sparkContext
    chosen = points.orderBy("pid", "at").limit(1).select("at", "value").toPandas()

    def nearest(places: np.ndarray, x: np.ndarray, candidates: tuple) -> tuple[np.ndarray, np.ndarray]:
        """The nearest candidate of each point and its squared distance.  A cell's points
        are compared with those candidates that can be nearest to one of them."""
        row, at, value, lengths = candidates
        held = np.isin(at, places)
        c = np.zeros((len(lengths), len(places)))
        c[row[held], np.searchsorted(places, at[held])] = value[held]
        cells, xx = np.arange(0, len(x), CELL_ROWS), (x * x).sum(axis=1)
        mean, _, radius = _cells(x, np.ones(len(x)), cells)
        d2 = _sq_dist(mean, (mean * mean).sum(axis=1), c, lengths)
        first = c[d2.argmin(axis=1)]
        apart = np.sqrt(_sq_dist(first, (first * first).sum(axis=1), c))
        rival = d2 - d2.min(axis=1)[:, None] <= 2.0 * radius[:, None] * apart + 1e-6 * (1 + d2)  # more than rounding errors
        label, cost = np.empty(len(x), np.int64), np.empty(len(x))
        for cell, some in zip(cells, map(np.flatnonzero, rival), strict=True):
            own = slice(cell, cell + CELL_ROWS)
            d2 = _sq_dist(x[own], xx[own], c[some], lengths[some])
            label[own], cost[own] = some[d2.argmin(axis=1)], d2.min(axis=1)
        return label, cost

    def shared(rows: pd.DataFrame):
        row, at, value = _flat(rows)
        return sc.broadcast((row, at, value, np.bincount(row, value * value, len(rows))))

    for step in range(SEED_ROUNDS):
        state = shared(chosen)

        def race(batches, state=state, step=step):
            first = pd.DataFrame({"at": [], "value": [], "pid": np.empty(0, np.int64), "turn": np.empty(0)})
            for places, row, column, value, w, pid, x in _unpacked(batches):
                _, cost = nearest(places, x, state.value)
                draw = pid.view(np.uint64) ^ np.uint64(seed * 1_000_003 + step + 1)
                draw = (draw ^ (draw >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
                draw = ((draw >> np.uint64(11)).astype(float) + 0.5) / 2.0 ** 53
                chosen_already = cost <= 1e-12  # these come first
                turn = np.where(chosen_already, -1.0, -np.log(draw) / np.where(chosen_already, 1.0, cost * w))
                last = first["turn"].iloc[-1] if len(first) == SEED_DRAWS else np.inf
                early = np.flatnonzero(turn <= last)  # only a task's first ones can be among the first of all
                if len(early):
                    begin, end = np.searchsorted(row, early), np.searchsorted(row, early + 1)
                    new = pd.DataFrame({"at": [places[column[a:b]] for a, b in zip(begin, end, strict=True)],
                                        "value": [value[a:b] for a, b in zip(begin, end, strict=True)], "pid": pid[early], "turn": turn[early]})
                    first = pd.concat([first, new] if len(first) else [new]).sort_values(["turn", "pid"])[:SEED_DRAWS]
            if len(first):
                yield first

        drawn = (packed.mapInPandas(race, "at array<int>, value array<double>, pid long, turn double")
                 .orderBy("turn", "pid").limit(SEED_DRAWS).select("at", "value").toPandas())
        if not len(drawn):
            break
        chosen = pd.concat([chosen, drawn], ignore_index=True)
    state = shared(chosen)

    def weigh(batches):
        total = np.zeros(len(chosen))
        for places, *_, w, _, x in _unpacked(batches):
            total += np.bincount(nearest(places, x, state.value)[0], w, len(total))
        yield pd.DataFrame({"candidate": np.flatnonzero(total), "w": total[total > 0]})

    weights = packed.mapInPandas(weigh, "candidate int, w double").groupBy("candidate").agg(F.sum("w").alias("w")).toPandas()
    return chosen.assign(w=weights.set_index("candidate")["w"]).fillna({"w": 0.0})


def _outline(packed: DataFrame, n_points: int, dim: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Means and weights of small groups of points that lie close together, over all
    points; None where these are few, or too many for their number of features."""
    size = CELL_ROWS
    while size < BLOCK_ROWS and n_points // size * dim > OUTLINE_NUMBERS:
        size *= 2
    if n_points < OUTLINE_FROM or n_points // size * dim > OUTLINE_NUMBERS:
        return None

    def means(batches):
        for places, *_, w, _, x in _unpacked(batches):
            groups = np.arange(0, len(w), size)
            weight = np.add.reduceat(w, groups)
            mean = np.add.reduceat(x * w[:, None], groups) / weight[:, None]
            yield pd.DataFrame({"places": [places.tobytes()], "mean": [mean.tobytes()], "w": [weight.tobytes()]})

    parts = [(np.frombuffer(r.places, np.int32), np.frombuffer(r.mean), np.frombuffer(r.w))
             for r in packed.mapInPandas(means, "places binary, mean binary, w binary").toPandas().itertuples(index=False)]
    w, first = np.concatenate([part[2] for part in parts]), 0
    x = np.zeros((len(w), dim))
    for places, mean, weight in parts:
        x[first:first + len(weight), places] = mean.reshape(len(weight), -1)
        first += len(weight)
    return x, w


def _spread(sc, work, jobs: list) -> list:
    """``work`` on each of ``jobs``, in tasks where there are many of them."""
    if len(jobs) <= 10:
        return [work(*job) for job in jobs]
    return sc.parallelize(jobs, min(len(jobs), 4 * sc.defaultParallelism)).map(lambda job: work(*job)).collect()


# Per-partition partials are collected straight to the driver only while
# partitions x (doubles per partition) stays under this many doubles (64 MB);
# above it they are summed by a JVM aggregate first.
DIRECT_REDUCE_DOUBLES = 8 * 1024 * 1024


def _small(points: DataFrame, doubles_per_partition: int) -> bool:
    return points.rdd.getNumPartitions() * doubles_per_partition <= DIRECT_REDUCE_DOUBLES


def _sum_arrays(col: str):
    """Element-wise sum of the arrays of a group (one per partition), in the JVM."""
    parts = F.collect_list(col)
    return F.aggregate(F.slice(parts, 2, F.size(parts) - 1), F.element_at(parts, 1),
                       lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b))


class _Border:
    """Of the points of a task, those that are nearest to changing their cluster, for
    each model: all others have a margin of ``safe`` at least."""

    def __init__(self, reach: np.ndarray, quota: int):
        self.safe, self.quota, self.count = reach.copy(), quota, 0
        self.kept = [(np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64), np.empty(0, np.int64))]

    def add(self, model: np.ndarray, margin: np.ndarray, point: np.ndarray, label: np.ndarray) -> None:
        self.kept.append((model, margin, point, label))
        self.count += len(model)
        if self.count > 4 * self.quota * len(self.safe):
            self.cut()

    def cut(self) -> tuple[np.ndarray, ...]:
        """Model, margin, point and cluster of what is kept, by model."""
        model, margin, point, label = (np.concatenate(part) for part in zip(*self.kept, strict=True))
        order = np.lexsort((margin, model))
        turn = np.arange(len(order)) - np.searchsorted(model[order], model[order])
        beyond = order[turn == self.quota]
        self.safe[model[beyond]] = margin[beyond]
        order = order[turn < self.quota]
        self.kept = [(model[order], margin[order], point[order], label[order])]
        self.count = len(order)
        return self.kept[0]


def _lloyd_step(packed: DataFrame, models: list[Model]):
    """Assign every point to each active model's nearest centre.

    Points that lie close together form a cell.  Where no other centre comes within a
    model's ``reach`` of being as near as the nearest one, for any point that the cell
    may hold, all its points are assigned at once; elsewhere each is compared with the
    centres in question.

    Each task emits one row per model: the counts and sums of its k clusters, its
    cost, and the points near a border between clusters.  Sums are
    added up in the JVM where they are large.  Returns
    ``{model: (n, cost, sums, safe, border)}``: points that are not in
    ``border`` are nearer to their centre than to any other by ``safe`` at least.
    """
    sc = packed.sparkSession.sparkContext
    order = [m.model for m in models]
    offsets = np.cumsum([0] + [m.k for m in models])
    between = np.zeros((offsets[-1], max(m.k for m in models)))
    for m, first in zip(models, offsets[:-1], strict=True):
        apart = np.sqrt(_sq_dist(m.centers, (m.centers ** 2).sum(axis=1), m.centers))
        np.fill_diagonal(apart, 0)
        between[first:first + m.k, :m.k] = apart
    state = sc.broadcast((order, offsets, np.vstack([m.centers for m in models]), between, np.array([m.reach for m in models])))
    dim = models[0].centers.shape[1]
    direct = _small(packed, sum(m.k for m in models) * (dim + 1))
    quota = max(1, BORDER_POINTS // (len(models) * packed.rdd.getNumPartitions()))

    def partial(batches):
        ids, offs, c_all, between, reach = state.value
        reach = reach + 1e-6 * (1 + np.sqrt((c_all * c_all).sum(axis=1).max()))  # more than rounding errors
        begin, every = offs[:-1], np.arange(len(c_all))
        of = np.repeat(np.arange(len(ids)), np.diff(offs))
        number = (every - begin[of])[:, None]
        cc = (c_all * c_all).sum(axis=1)[:, None]
        n, sums, cost = np.zeros(len(c_all)), np.zeros(c_all.shape), np.zeros(len(ids))
        border, held, first = _Border(reach, quota), [], 0
        for places, row, column, value, w, _, x in _unpacked(batches):
            c, xx, cells = c_all[:, places], (x * x).sum(axis=1), np.arange(0, len(w), CELL_ROWS)
            mean, off, radius = _cells(x, w, cells)
            weight = np.add.reduceat(w, cells)
            d2 = np.maximum(cc - 2.0 * (c @ mean.T) + (mean * mean).sum(axis=1), 0.0)
            least = np.minimum.reduceat(d2, begin)
            nearest = np.minimum.reduceat(np.where(d2 == least[of], number, len(every)), begin)[of]
            gap = d2 - least[of] - 2.0 * radius * between[every[:, None], nearest]
            rival = gap <= border.safe[of][:, None] * (np.sqrt(d2) + np.sqrt(least)[of] + 2.0 * radius)
            whole = np.add.reduceat(rival, begin, dtype=np.int64) == 1
            members = ((number == nearest) & whole[of]).astype(float)
            n += members @ weight
            moved = (members * weight) @ mean
            cost += whole @ np.add.reduceat(off * w, cells) + (whole * least) @ weight
            rival &= ~whole[of]
            close = []
            for cell in np.flatnonzero(rival.any(axis=0)):
                own, some = slice(cells[cell], cells[cell] + CELL_ROWS), np.flatnonzero(rival[:, cell])
                model, start, size = np.unique(of[some], return_index=True, return_counts=True)
                to = np.repeat(np.arange(len(model)), size)
                d2 = np.maximum(cc[some] - 2.0 * (c[some] @ x[own].T) + xx[own], 0.0)
                best = np.minimum.reduceat(d2, start)
                chosen = np.minimum.reduceat(np.where(d2 == best[to], np.arange(len(some))[:, None], len(some)), start)
                members = np.zeros(d2.shape)
                points = np.arange(d2.shape[1])
                members[chosen, points] = w[own]
                n[some] += members.sum(axis=1)
                moved[some] += members @ x[own]
                cost[model] += best @ w[own]
                d2[chosen, points] = np.inf
                margin = np.sqrt(np.minimum.reduceat(d2, start)) - np.sqrt(best)
                i, j = np.nonzero(margin < border.safe[model][:, None])
                close.append((model[i], margin[i, j], cells[cell] + j, number[some[chosen[i, j]], 0]))
            sums[:, places] += moved
            if close:
                model, margin, point, label = (np.concatenate(part) for part in zip(*close, strict=True))
                used, point = np.unique(point, return_inverse=True)
                inside = np.isin(row, used)
                held.append((np.searchsorted(used, row[inside]) + first, places[column[inside]], value[inside], w[used]))
                border.add(model, margin, point + first, label)
                first += len(used)
        if not n.any():
            return
        of_model, margins, points, labels = border.cut()
        row, at, value, w = (np.concatenate(part) for part in zip(*held, strict=True)) if held else [np.empty(0, np.int64)] * 4
        starts = np.searchsorted(row, np.arange(first + 1))
        for i, model in enumerate(ids):
            own, near = slice(offs[i], offs[i + 1]), slice(*np.searchsorted(of_model, [i, i + 1]))
            point = points[near]
            size = starts[point + 1] - starts[point]
            inside = np.arange(size.sum()) + np.repeat(starts[point] - np.cumsum(size) + size, size)
            blob = np.concatenate([[len(point)], margins[near], labels[near], w[point], size, at[inside], value[inside]]).tobytes()
            numbers = {"n": n[own], "s": sums[own].ravel()}
            if direct:  # one blob needs no conversion of its elements
                numbers = {"blob": np.concatenate([*numbers.values()]).tobytes()}
            yield pd.DataFrame({"model": [model], "cost": [cost[i]], "safe": [border.safe[i]], "border": [blob],
                                **{name: [a] for name, a in numbers.items()}})

    common = "model int, cost double, safe double, border binary, "
    out = {}
    if direct:
        ks = {m.model: m.k for m in models}
        for r in packed.mapInPandas(partial, common + "blob binary").toPandas().itertuples(index=False):
            n, sums = np.split(np.frombuffer(r.blob), [ks[r.model]])
            if r.model in out:
                a = out[r.model]
                out[r.model] = (a[0] + n, a[1] + r.cost, a[2] + sums, min(a[3], r.safe), [*a[4], r.border])
            else:
                out[r.model] = (n, r.cost, sums, r.safe, [r.border])
    else:
        parts = packed.mapInPandas(partial, common + "n array<double>, s array<double>")
        reduced = parts.groupBy("model").agg(
            *[_sum_arrays(c).alias(c) for c in ("n", "s")], F.sum("cost").alias("cost"),
            F.min("safe").alias("safe"), F.collect_list("border").alias("border"))
        for r in reduced.collect():
            out[r.model] = (np.array(r.n), r.cost, np.array(r.s), r.safe, r.border)
    state.unpersist()
    return out


def _farthest(packed: DataFrame, centers: np.ndarray) -> np.ndarray:
    """The point that is farthest from its nearest centre."""
    state = packed.sparkSession.sparkContext.broadcast(centers)

    def farthest(batches):
        for places, row, column, value, _, _, x in _unpacked(batches):
            best = _sq_dist(x, (x * x).sum(axis=1), state.value[:, places], (state.value ** 2).sum(axis=1)).min(axis=1)
            own = row == best.argmax()
            yield pd.DataFrame({"far": [best.max()], "at": [places[column[own]]], "value": [value[own]]})

    point = packed.mapInPandas(farthest, "far double, at array<int>, value array<double>").orderBy(F.desc("far"), "at", "value").first()
    x = np.zeros(centers.shape[1])
    x[point.at] = point.value
    return x


def _border_points(blobs: list[bytes], dim: int) -> tuple[np.ndarray, ...]:
    """Margin, cluster, weight, places and matrix of the points in ``blobs``, those
    with the smallest margin first."""
    parts = []
    for numbers in map(np.frombuffer, blobs):
        margin, label, w, size, rest = np.split(numbers[1:], np.arange(1, 5) * int(numbers[0]))
        parts.append((margin, label.astype(np.int64), w, size.astype(np.int64), *np.split(rest, 2)))
    margin, label, w, size, at, value = (np.concatenate(part) for part in zip(*parts, strict=True))
    order, at, held = np.argsort(margin), at.astype(np.int64), np.zeros(dim, bool)
    held[at] = True
    row = np.empty(len(order), np.int64)
    row[order] = np.arange(len(order))
    x = np.zeros((len(w), np.count_nonzero(held)))
    x[np.repeat(row, size), np.cumsum(held)[at] - 1] = value
    return margin[order], label[order], w[order], np.flatnonzero(held), x


def _run_ahead(start: np.ndarray, centers: np.ndarray, n: np.ndarray, sums: np.ndarray, safe: float, blobs: list[bytes],
               max_steps: int, tol: float) -> tuple[np.ndarray, int]:
    """The steps of Lloyd's algorithm that need no pass over all points: ``centers``
    moved on, and the number of steps.

    ``n`` and ``sums`` are those of the points nearest to each centre of ``start``.
    While two centres together have moved less than ``safe`` from there, only the
    points of the border can have changed their cluster.
    """
    margin, label, w, places, x = _border_points(blobs, centers.shape[1])
    xx = (x * x).sum(axis=1)
    for step in range(max_steps):
        moved = np.sort(np.sqrt(((centers - start) ** 2).sum(axis=1)))[-2:].sum() + 1e-6  # more than rounding errors
        if moved >= safe:
            return centers, step
        near = np.searchsorted(margin, moved, side="right")
        now = _sq_dist(x[:near], xx[:near], centers[:, places], (centers * centers).sum(axis=1)).argmin(axis=1)
        other = np.flatnonzero(now != label[:near])
        change = np.zeros((len(centers), len(other)))
        change[now[other], np.arange(len(other))] = w[other]
        change[label[other], np.arange(len(other))] = -w[other]
        count, total = n + change.sum(axis=1), sums.copy()
        if (count < 0.5).any():
            return centers, step
        total[:, places] += change @ x[other]
        new = total / count[:, None]
        shift, centers = ((new - centers) ** 2).sum(axis=1).max(), new
        if shift <= tol:
            return centers, step + 1
    return centers, max_steps


def _passes(models: list[Model], dim: int):
    """``models`` in lists whose centres fit in memory together."""
    size = np.cumsum([m.k * dim for m in models]) // PASS_NUMBERS
    for part in np.unique(size):
        yield [m for m, own in zip(models, size, strict=True) if own == part]


def fit_many(features: DataFrame, ks: list[int], restarts: int = 10, seed: int = 42,
             max_iter: int = 2000, tol: float = 1e-12, col: str = "features", dim: int | None = None) -> list[Model]:
    """Fit every (k, restart) model; each runs Lloyd's algorithm to a fixed
    point (no centre moves by more than ``tol``, squared).  Vectors are dense arrays
    in ``col``, or sparse ones of length ``dim``.

    With fewer than k distinct vectors, k is their number; without any vector
    there is no model.  Each model's ``inertia`` is the cost of its reported
    centres.  An empty cluster is moved to the point farthest from its centre.
    A fit that is still moving after ``max_iter`` steps raises an error.
    """
    sc = features.sparkSession.sparkContext
    points = cut_lineage(weighted_points(sparse_points(features, col)).repartitionByRange(
        max(1, sc.defaultParallelism), "at", "value").sortWithinPartitions("at", "value"))
    n_distinct = points.count()
    # Borders run through some regions only, so every task gets blocks from everywhere.
    packed = cut_lineage(_packed(points).repartition(max(1, sc.defaultParallelism))).persist()
    if dim is None:
        dim = features.agg(F.max(F.size(col))).first()[0] or 0
    ks = sorted({min(k, n_distinct) for k in ks if min(k, n_distinct) > 0})
    models = [Model(model=i, k=k, restart=r) for i, (k, r) in
              enumerate((k, r) for k in ks for r in range(restarts if k > 1 else 1))]
    if models:
        candidates = seed_candidates(points, packed, seed)
        places, x = _matrix(candidates)
        w = candidates["w"].to_numpy()
        seeds = [seed_centers(x, w, ks[-1], seed, r) for r in range(restarts * SEED_TRIES)]
        outline = _outline(packed, n_distinct, dim)
        known = sc.broadcast((x, w, places, seeds, outline))

        def start(k: int, restart: int) -> tuple[np.ndarray, float]:
            x, w, places, seeds, outline = known.value
            # Fits of few clusters end in poor places more often, and are cheap to repeat.
            tries = [_settle(x, w, seeds[restart + restarts * i][:k], 50, 1e-4) for i in range(max(1, SEED_TRIES * 2 // k))
                     if i < SEED_TRIES]
            settled = min(tries, key=lambda t: t[2])
            centers = np.zeros((k, dim))
            centers[:, places] = settled[0]
            if outline:
                centers = _settle(*outline, centers, 60, 1e-7)[0]
            return centers, FIRST_REACH * np.sqrt(settled[2] / w.sum())

        for m, found in zip(models, _spread(sc, start, [(m.k, m.restart) for m in models]), strict=True):
            m.centers, m.reach = found
    active = list(models)
    while active:
        reduced = {}
        for models_of_pass in _passes(active, dim):
            reduced |= _lloyd_step(packed, models_of_pass)
        still, ahead = [], []
        for m in active:
            n, cost, sums, safe, border = reduced[m.model]
            sums = sums.reshape(m.k, -1)
            new = m.centers.copy()
            filled = n > 0
            new[filled] = sums[filled] / n[filled][:, None]
            empty = np.flatnonzero(~filled)
            if len(empty):
                new[empty[0]] = _farthest(packed, m.centers)
            m.inertia = float(cost)
            m.iterations += 1
            shift = float(((new - m.centers) ** 2).sum(axis=1).max())
            if shift <= tol and not len(empty):
                m.converged = True
            elif m.iterations >= max_iter:
                packed.unpersist()
                raise RuntimeError(f"k-means with k = {m.k} still moves after {max_iter} steps")
            else:
                m.reach = REACH * safe
                if not len(empty):
                    ahead.append((m, (m.centers, new, n, sums, safe, border, max_iter - m.iterations, tol)))
                m.centers = new
                still.append(m)
        for (m, _), (centers, steps) in zip(ahead, _spread(sc, _run_ahead, [job for _, job in ahead]), strict=True):
            m.centers = centers
            m.iterations += steps
        active = still
    packed.unpersist()
    return models


def _settle(x: np.ndarray, w: np.ndarray, centers: np.ndarray, max_iter: int, tol: float):
    """Lloyd's algorithm on points that are at hand: ``centers, labels, cost`` and
    whether the centres came to rest."""
    k, xx, rows = len(centers), (x * x).sum(axis=1), np.arange(len(x))
    for _ in range(max_iter):
        d2 = _sq_dist(x, xx, centers)
        labels = d2.argmin(axis=1)
        members = np.zeros((k, len(x)))
        members[labels, rows] = w
        n = members.sum(axis=1)
        new = np.where(n[:, None] > 0, members @ x / np.maximum(n, 1)[:, None], centers)
        if (n == 0).any():
            new[np.argmin(n)] = x[d2[rows, labels].argmax()]
        moved, centers = ((new - centers) ** 2).sum(axis=1).max(), new
        if moved <= tol and (n > 0).all():
            break
    return centers, labels, (w * d2[rows, labels]).sum(), moved <= tol and (n > 0).all()


def fit_in_memory(x: np.ndarray, w: np.ndarray, k: int, restarts: int = 10, seed: int = 42,
                  max_iter: int = 2000, tol: float = 1e-12) -> np.ndarray:
    """The cluster of each distinct point ``x`` of weight ``w``, for data that one
    task holds: the best of ``restarts`` fits, each as in :func:`fit_many`."""
    k, least, chosen = min(k, len(x)), np.inf, np.zeros(len(x), np.int64)
    for restart in range(restarts if k > 1 else 1):
        _, labels, cost, settled = _settle(x, w, seed_centers(x, w, k, seed, restart), max_iter, tol)
        if not settled:
            raise RuntimeError(f"k-means with k = {k} still moves after {max_iter} steps")
        if cost < least:
            least, chosen = cost, labels
    return chosen


def best_models(models: list[Model]) -> dict[int, Model]:
    """The restart with the lowest inertia for each k."""
    best = {}
    for m in models:
        if m.inertia is None:
            continue
        if m.k not in best or m.inertia < best[m.k].inertia:
            best[m.k] = m
    return best


def centers_frame(spark, model: Model | None) -> DataFrame:
    rows = [(j, [float(v) for v in model.centers[j]]) for j in range(model.k)] if model else []
    return spark.createDataFrame(rows, "cluster int, center array<double>")


def assign_clusters(features: DataFrame, centers: np.ndarray, key: str = "ranking",
                    col: str = "features") -> DataFrame:
    """``(key, cluster, distance)`` to the nearest centre; ties go to the lowest index."""
    state = features.sparkSession.sparkContext.broadcast(np.asarray(centers, float))

    def nearest(batches):
        for rows in _blocks(batches):
            places, x = _matrix(rows)
            elsewhere = state.value.copy()
            elsewhere[:, places] = 0
            d2 = np.stack([((x - c) ** 2).sum(axis=1) for c in state.value[:, places]], axis=1) + (elsewhere ** 2).sum(axis=1)
            least = d2.min(axis=1)
            cluster = (d2 <= least[:, None] * (1 + 1e-12)).argmax(axis=1)  # equal but for rounding
            yield rows[[key]].assign(cluster=cluster, distance=np.sqrt(least))

    return (sparse_points(features, col).select(key, "at", "value")
            .mapInPandas(nearest, f"{key} {features.schema[key].dataType.simpleString()}, cluster int, distance double"))
