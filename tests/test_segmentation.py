"""Features, k-means and cluster profiles against pandas and numpy."""

import ast

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cadenza.operators import kmeans as km
from cadenza.plans import segmentation as jobs
from cadenza.sources.tables import read_table
from conftest import tables


@pytest.fixture(scope="module")
def seg(spark):
    return jobs.Segmentation(spark, tables("sf0.01"))


def as_list(tags):
    return [] if tags is None else list(tags)


def numpy_kmeans(x, k, restarts=10, seed=0, iters=300):
    """Greedy k-means++ seeding and Lloyd iterations; lowest inertia of the restarts."""
    rng = np.random.default_rng(seed)
    best = np.inf
    for _ in range(restarts):
        centers = [x[rng.integers(len(x))]]
        trials = 2 + int(np.log(k))
        for _ in range(1, k):
            d2 = ((x[:, None, :] - np.array(centers)[None]) ** 2).sum(-1).min(1)
            cand = rng.choice(len(x), size=trials, p=d2 / d2.sum())
            costs = [np.minimum(d2, ((x - x[c]) ** 2).sum(1)).sum() for c in cand]
            centers.append(x[cand[int(np.argmin(costs))]])
        c = np.array(centers)
        for _ in range(iters):
            lab = ((x[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
            new = np.array([x[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(k)])
            if np.allclose(new, c):
                break
            c = new
        best = min(best, ((x - c[lab]) ** 2).sum())
    return best


def test_profiles_decode_like_python_literals(spark, odd):
    for base in (tables("sf0.01"), odd):
        raw = read_table(spark, base, "artist_profiles").select("ranking", "genres").toPandas()
        got = {r.ranking: r.tags for r in jobs.read_profiles(spark, base).select("ranking", "tags").collect()}
        for r in raw.itertuples():
            exp = None if r.genres is None else ast.literal_eval(r.genres)
            assert got[r.ranking] == exp


def test_standardize_laws(seg):
    z = seg.zscores.toPandas()
    ent = seg.entities.toPandas()
    for m in ("ranking", "popularity", "followers"):
        col = z[f"z_{m}"].dropna()
        assert abs(col.mean()) < 1e-9
        assert col.std(ddof=1) == pytest.approx(1.0)
        assert z[f"z_{m}"].isna().sum() == ent[m].isna().sum()


def test_standardize_constant_column(spark):
    df = spark.createDataFrame([(1, 5, None), (2, 5, 3)], "ranking long, popularity int, followers long")
    from cadenza.operators.features import standardize
    rows = {r.ranking: r for r in standardize(df).collect()}
    assert rows[1].z_popularity == 0.0 and rows[2].z_popularity == 0.0
    assert rows[1].z_followers is None and rows[2].z_followers == 0.0


def test_multi_hot_matches_pandas(seg):
    got = jobs.multi_hot(seg.spark, seg.tables_dir).toPandas()
    ent = seg.entities.toPandas()
    vocab = sorted({t for ts in ent.tags.dropna() for t in ts})
    assert seg.vocabulary == vocab
    exp = {(r.ranking, vocab.index(t)) for r in ent.itertuples() if r.tags is not None for t in set(r.tags)}
    assert set(zip(got.ranking, got.tag_index)) == exp
    assert (got.value == 1).all()


def test_features_layout(seg):
    f = seg.features.toPandas().set_index("ranking")
    z = seg.zscores.toPandas().set_index("ranking")
    ent = seg.entities.toPandas().set_index("ranking")
    for r, row in f.head(50).iterrows():
        v = np.array(row.features)
        assert v[:3] == pytest.approx(z.loc[r, ["z_ranking", "z_popularity", "z_followers"]].to_numpy(float))
        tags = set(as_list(ent.loc[r, "tags"]))
        assert list(v[3:]) == [1.0 if t in tags else 0.0 for t in seg.vocabulary]
    assert len(f) + seg.rejected.count() == len(ent)


def test_fit_centres_are_member_means_and_near_reference(seg):
    model = seg.model
    assert model.converged
    x = np.stack(seg.features.toPandas().features.to_numpy())
    lab = ((x[:, None, :] - model.centers[None]) ** 2).sum(-1).argmin(1)
    assert len(set(lab)) == seg.k
    for j in range(seg.k):
        assert x[lab == j].mean(0) == pytest.approx(model.centers[j], abs=1e-9)
    inertia = ((x - model.centers[lab]) ** 2).sum()
    assert inertia == pytest.approx(model.inertia, rel=1e-9)
    assert inertia <= 1.05 * numpy_kmeans(x, seg.k)


def test_assignments_inertia_and_centres_agree(seg):
    spark, base = seg.spark, seg.tables_dir
    lab = seg.labels.toPandas()
    inertia = jobs.inertia(spark, base).first().inertia
    assert inertia == pytest.approx((lab.distance ** 2).sum())
    assert inertia == pytest.approx(seg.model.inertia, rel=1e-9)
    centres = jobs.cluster_centers(spark, base).toPandas()
    names = ["ranking", "popularity", "followers"] + seg.vocabulary
    for r in centres.itertuples():
        assert r.value == pytest.approx(seg.model.centers[r.cluster][names.index(r.feature)], abs=1e-9)


def test_elbow_curve(seg):
    x = np.stack(seg.features.toPandas().features.to_numpy())
    curve = seg.elbow(ks=[1, 2, 5, 10]).toPandas().set_index("k")
    assert curve.loc[1, "inertia"] == pytest.approx(((x - x.mean(0)) ** 2).sum(), rel=1e-12)
    for k in (2, 5, 10):
        assert curve.loc[k, "inertia"] <= curve.loc[1, "inertia"]
        assert curve.loc[k, "inertia"] <= 1.05 * numpy_kmeans(x, k)
    assert curve.loc[10, "inertia"] == pytest.approx(seg.model.inertia)
    assert (curve.rounded == curve.inertia.round(4)).all()


def test_partitioning_does_not_change_the_fit(seg):
    a = km.best_models(km.fit_many(seg.features.repartition(3), [4], 2, 7))[4].inertia
    b = km.best_models(km.fit_many(seg.features.repartition(11), [4], 2, 7))[4].inertia
    assert a == pytest.approx(b, rel=1e-9)


def test_profiles_against_pandas(seg):
    lab = seg.labels.toPandas()[["ranking", "cluster"]]
    ent = seg.entities.toPandas()
    z = seg.zscores.toPandas()
    m = lab.merge(ent, on="ranking").merge(z, on="ranking")
    counts = jobs.cluster_tag_counts(seg.spark, seg.tables_dir).toPandas()
    exp = {}
    for r in m.itertuples():
        for t in set(as_list(r.tags)):
            exp[(r.cluster, t)] = exp.get((r.cluster, t), 0) + 1
    assert dict(zip(zip(counts.cluster, counts.tag), counts.n)) == exp
    summary = seg.summary.toPandas().set_index("cluster")
    assert summary.n_members.sum() == len(lab)
    for c, g in m.groupby("cluster"):
        assert summary.loc[c, "avg_popularity"] == pytest.approx(g.z_popularity.mean())
        assert summary.loc[c, "avg_followers"] == pytest.approx(g.z_followers.mean())
        ranked = sorted(((-n, t) for (cc, t), n in exp.items() if cc == c))[:5]
        assert list(summary.loc[c, "top_tags"]) == [t for _, t in ranked]


def test_top_tags_ties_and_short_lists(spark):
    from cadenza.operators.profiles import top_tags
    counts = spark.createDataFrame(
        [(0, "a", 1), (0, "b", 2), (0, "c", 1), (0, "d", 2), (0, "e", 1), (0, "f", 1), (1, "z", 1)],
        "cluster int, tag string, n long")
    got = {r.cluster: r.top_tags for r in top_tags(counts).collect()}
    assert got == {0: ["b", "d", "a", "c", "e"], 1: ["z"]}


def test_members_positions(seg):
    got = jobs.cluster_members(seg.spark, seg.tables_dir).toPandas()
    lab = seg.labels.toPandas()
    assert len(got) == len(lab)
    for c, g in got.groupby("cluster"):
        g = g.sort_values("ranking")
        assert list(g.position) == list(range(len(g)))


def test_profile_long_keeps_nulls(spark):
    from cadenza.operators.profiles import cluster_profile_long
    means = spark.createDataFrame([(0, 3, 0.5, None, 1.0)],
                                  "cluster int, n_members long, avg_ranking double, avg_popularity double, "
                                  "avg_followers double")
    rows = {r.feature: r.value for r in cluster_profile_long(means).collect()}
    assert rows == {"ranking": 0.5, "popularity": None, "followers": 1.0}


def test_explode_and_vocabulary(spark, odd):
    ent = jobs.read_profiles(spark, odd)
    ex = jobs.explode_entity_tags(spark, odd).toPandas()
    pdf = ent.toPandas()
    untagged = pdf.tags.map(lambda t: t is None or len(t) == 0).sum()
    assert ex.tag.isna().sum() == untagged
    assert len(ex) == untagged + pdf.tags.map(lambda t: len(t) if t is not None else 0).sum()
    voc = jobs.entity_tag_vocabulary(spark, odd).toPandas().set_index("tag")
    for t, n in voc.n_entities.items():
        assert n == pdf.tags.map(lambda ts: ts is not None and t in ts).sum()


def test_graph_vertices_keep_everyone(seg):
    v = jobs.graph_vertices(seg.spark, seg.tables_dir)
    assert v.count() == seg.entities.count()
    assert v.where(F.col("cluster").isNull()).count() == seg.rejected.count()


def test_export_csv_round_trip(spark, odd):
    from cadenza.functions.text import parse_list_literal
    back = jobs.export_entity_csv(spark, odd)
    dec = back.select(F.col("ranking").cast("long").alias("ranking"),
                      parse_list_literal(F.col("genres")).alias("tags"), "name", "popularity")
    orig = {r.ranking: r for r in jobs.read_profiles(spark, odd).collect()}
    for r in dec.collect():
        o = orig[r.ranking]
        assert r.tags == o.tags and r.name == o.name
        assert (r.popularity is None and o.popularity is None) or int(r.popularity) == o.popularity


def test_jvm_reduce_path_equals_driver_reduce(spark, monkeypatch):
    import numpy as np

    from cadenza.operators import kmeans as km

    rng = np.random.default_rng(7)
    pts = np.vstack([rng.normal(c, 0.3, size=(40, 3)) for c in (0.0, 3.0, 6.0)])
    rows = [(i, [float(v) for v in p]) for i, p in enumerate(pts)] + [(999, [0.0, 0.0, 0.0])] * 3
    features = spark.createDataFrame(rows, "ranking long, features array<double>").repartition(3)
    direct = km.best_models(km.fit_many(features, [2, 3, 4], restarts=3, seed=5))
    monkeypatch.setattr(km, "DIRECT_REDUCE_DOUBLES", 0)
    reduced = km.best_models(km.fit_many(features, [2, 3, 4], restarts=3, seed=5))
    for k in (2, 3, 4):
        assert np.allclose(direct[k].centers, reduced[k].centers)
        assert abs(direct[k].inertia - reduced[k].inertia) < 1e-6 * max(1.0, direct[k].inertia)


def test_plane_equals_numpy(seg):
    rows = jobs.project_entities_2d(seg.spark, seg.tables_dir).toPandas().sort_values("ranking")
    features = seg.features.toPandas().sort_values("ranking")
    assert rows.ranking.tolist() == features.ranking.tolist()
    x = np.stack(features.features)
    x = x - x.mean(0)
    _, directions = np.linalg.eigh(x.T @ x)
    for name, direction in (("pc1", directions[:, -1]), ("pc2", directions[:, -2])):
        want, got = x @ direction, rows[name].to_numpy()
        assert np.abs(got * np.sign(got @ want) - want).max() < 1e-6 * want.std()


def test_feature_file_keeps_every_tag_in_a_column_of_its_own(spark, odd):
    rows = jobs.export_feature_table(spark, odd).collect()
    want = {r.ranking: (r.z_ranking, r.z_popularity, r.z_followers) for r in jobs.standardize(spark, odd).collect()}
    tags = {r.ranking: sorted(set(as_list(r.tags))) for r in jobs.read_profiles(spark, odd).collect()}
    assert {r.entity: tuple(r)[1:4] for r in rows} == want and {r.entity: r.tags for r in rows} == tags
    assert {r.n_columns for r in rows} == {4 + len(set().union(*tags.values()))}


def test_feature_file_with_tags_that_equal_headers(spark):
    from cadenza.session import run_dir
    from cadenza.sources.feature_file import read_feature_csv, write_feature_csv
    tags = ["", " pop", "1", "Pop", "a,b", "entity", 'it\'s "x"', "pop", "ranking"]
    rows = [(1, 0.5, None, -1e-7, tags), (2, 0.0, 1.0, 2.0, ["pop"]), (3, None, None, None, None), (4, 0.0, 0.0, 0.0, [])]
    table = spark.createDataFrame(rows, "entity long, z_ranking double, z_popularity double, z_followers double, tags array<string>")
    path = write_feature_csv(table, tags, f"{run_dir(spark, 'test')}/features")
    back = read_feature_csv(spark, path, 4 + len(tags)).orderBy("entity").collect()
    assert [tuple(r)[:5] for r in back] == [(*r[:4], r[4] or []) for r in rows]


def test_published_csv_is_replaced(spark, odd):
    from cadenza.sources.profiles import read_entity_csv
    from cadenza.sources.snapshots import published_path
    jobs.export_entity_csv(spark, tables("sf0.01"))
    second = jobs.export_entity_csv(spark, odd)
    published = read_entity_csv(spark, published_path(spark, "entity_csv"))
    assert sorted(published.collect(), key=repr) == sorted(second.collect(), key=repr)


def test_sixty_thousand_tags_cluster(spark):
    """Three groups of entities that share a tag; every other tag occurs once."""
    entities = spark.range(20_000).selectExpr(
        "id AS ranking", "CAST(id AS STRING) AS id", "5 AS popularity", "id % 3 * 1000 AS followers",
        "array(concat('a', id), concat('b', id), concat('c', id), concat('group ', id % 3)) AS tags")
    seg = jobs.Segmentation(spark, "", k=3, restarts=2, entities=entities.withColumn("ranking", F.col("ranking").cast("long")))
    assert seg.n_tags == 60_003 and seg.model.centers.shape == (3, 60_006)
    assert seg.labels.groupBy("cluster").count().count() == 3


def test_a_small_far_group_gets_its_own_centre(spark):
    near = spark.range(30_000).selectExpr("id AS ranking", "array(sin(id), cos(id * 7)) AS features")
    far = spark.createDataFrame([(-i, [500.0 + i, 500.0]) for i in (1, 2, 3)], near.schema)
    model = km.best_models(km.fit_many(near.union(far), [2], restarts=1))[2]
    assert sorted(map(tuple, model.centers.round().tolist()))[1] == (502.0, 500.0)


def test_few_passes_over_all_points_lead_to_the_same_centres(spark, monkeypatch):
    x = np.random.default_rng(5).random((4000, 3))
    points = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "ranking long, features array<double>")
    step, passes = km._lloyd_step, []
    monkeypatch.setattr(km, "_lloyd_step", lambda *args: passes.append(1) or step(*args))
    monkeypatch.setattr(km, "BORDER_POINTS", 2000)
    (model,) = km.fit_many(points, [8], restarts=1)
    assert len(passes) < model.iterations / 2
    labels = ((x[:, None] - model.centers) ** 2).sum(axis=2).argmin(axis=1)
    assert np.allclose(model.centers, [x[labels == i].mean(axis=0) for i in range(8)])
    assert np.isclose(model.inertia, ((x - model.centers[labels]) ** 2).sum())


def test_fits_of_many_points_start_close_to_their_end(spark, monkeypatch):
    x = np.random.default_rng(6).random((20_000, 3))
    points = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "ranking long, features array<double>")
    step, passes = km._lloyd_step, []
    monkeypatch.setattr(km, "_lloyd_step", lambda *args: passes.append(1) or step(*args))
    monkeypatch.setattr(km, "BORDER_POINTS", 2000)
    monkeypatch.setattr(km, "OUTLINE_FROM", 10_000, raising=False)
    (model,) = km.fit_many(points, [6], restarts=1)
    labels = ((x[:, None] - model.centers) ** 2).sum(axis=2).argmin(axis=1)
    assert np.allclose(model.centers, [x[labels == i].mean(axis=0) for i in range(6)])
    assert np.isclose(model.inertia, ((x - model.centers[labels]) ** 2).sum())
    assert len(passes) < model.iterations / 2


def test_packed_neighbours_lie_close_together(spark):
    x = np.random.default_rng(8).random((4096, 2))
    points = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "ranking long, features array<double>")
    packed = km._packed(km.weighted_points(km.sparse_points(points)).coalesce(1)).toPandas()
    spreads = [np.ptp(block[-1][i:i + 64], axis=0).max() for block in km._unpacked([packed]) for i in range(0, len(block[-1]), 64)]
    assert len(spreads) == 64 and max(spreads) < 0.4


def test_an_empty_cluster_moves_to_the_farthest_point(spark):
    x = np.array([[0.0, 1.0, 0.0], [0.0, 2.0, 0.0], [7.0, 0.0, 5.0]])
    points = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "ranking long, features array<double>")
    packed = km._packed(km.weighted_points(km.sparse_points(points)))
    assert km._farthest(packed, x[:1]).tolist() == [7.0, 0.0, 5.0]
