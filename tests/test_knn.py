"""Exact neighbour search and kNN regression against hand-checked cases and a brute force."""

import numpy as np
import pytest

from cyclelife.operators import knn, knn_tiles
from cyclelife.operators.knn import nearest_neighbours, predict_from_neighbours, top_k_indices
from cyclelife.operators.knn_blocks import without

TRAIN = [(1, 0.0, 0.0, 10.0), (2, 3.0, 0.0, 20.0), (3, 2.0, 2.0, 40.0), (4, 0.0, 5.0, 80.0), (5, 0.0, 0.0, 30.0)]
QUERIES = [(100, 0.0, 0.0), (200, 2.0, 0.0), (300, 4.0, 4.0)]
# query id: metric -> (neighbour ids, uniform prediction, distance-weighted prediction)
EXPECTED = {
    (100, "manhattan"): ([1, 5, 2], 20.0, 20.0),
    (100, "euclidean"): ([1, 5, 3], 80 / 3, 20.0),
    (200, "manhattan"): ([2, 1, 3], 70 / 3, 22.5),
    (200, "euclidean"): ([2, 1, 3], 70 / 3, 22.5),
    (300, "manhattan"): ([3, 2, 4], 140 / 3, 46.153846153846),
    (300, "euclidean"): ([3, 2, 4], 140 / 3, 45.784128),
}


@pytest.mark.parametrize("blocks", [(1, 1), (2, 3)])
def test_fixed_neighbours(spark, blocks):
    train = spark.createDataFrame(TRAIN, "id long, x1 double, x2 double, y double")
    queries = spark.createDataFrame(QUERIES, "qid long, x1 double, x2 double")
    nb = nearest_neighbours(
        queries, train, ["x1", "x2"], 3, ["qid"], ["id"], "y", metrics=["manhattan", "euclidean"], blocks=blocks
    ).cache()
    got = {}
    for r in nb.orderBy("qid", "metric", "Neighbour_Rank").collect():
        got.setdefault((r["qid"], r["metric"]), []).append(r["Neighbour_id"])
    assert {k: v[0] for k, v in EXPECTED.items()} == got
    for weights, pos in (("uniform", 1), ("distance", 2)):
        for metric in ("manhattan", "euclidean"):
            pred = predict_from_neighbours(nb.where(f"metric = '{metric}'"), ["qid"], weights).collect()
            for r in pred:
                assert r["Predicted_RUL"] == pytest.approx(EXPECTED[(r["qid"], metric)][pos], rel=1e-6)


def test_top_k_breaks_ties_by_column():
    d = np.array([[2.0, 1.0, 2.0, 2.0, 0.5]])
    assert top_k_indices(d, 3).tolist() == [[4, 1, 0]]
    assert top_k_indices(d, 10).tolist() == [[4, 1, 0, 2, 3]]


def _brute(q, t, k, metric):
    diff = q[:, None, :] - t[None, :, :]
    d = np.abs(diff).sum(-1) if metric == "manhattan" else np.sqrt((diff * diff).sum(-1))
    order = np.argsort(d, axis=1, kind="stable")[:, :k]
    return order, np.take_along_axis(d, order, 1)


@pytest.mark.parametrize("metric", ["manhattan", "euclidean"])
def test_blocked_search_equals_brute_force(spark, metric):
    rng = np.random.default_rng(5)
    t = np.round(rng.normal(size=(300, 4)), 1)
    t[10] = t[20]  # exact duplicate training rows
    q = np.round(rng.normal(size=(120, 4)), 1)
    q[0] = t[10]  # a query at distance 0 from two training rows
    train = spark.createDataFrame(
        [(i, *map(float, row), float(i % 17)) for i, row in enumerate(t)], "id long, a double, b double, c double, d double, y double"
    )
    queries = spark.createDataFrame([(i, *map(float, row)) for i, row in enumerate(q)], "qid long, a double, b double, c double, d double")
    nb = nearest_neighbours(queries, train, list("abcd"), 7, ["qid"], ["id"], "y", metrics=[metric], blocks=(3, 4))
    got = {}
    for r in nb.collect():
        got.setdefault(r["qid"], []).append((r["Neighbour_Rank"], r["Neighbour_id"], r["Distance"]))
    order, dist = _brute(q, t, 7, metric)
    for i in range(len(q)):
        ranked = sorted(got[i])
        assert [x[1] for x in ranked] == order[i].tolist()
        assert np.allclose([x[2] for x in ranked], dist[i], rtol=1e-12, atol=1e-12)
    pred = {r["qid"]: r["Predicted_RUL"] for r in predict_from_neighbours(nb, ["qid"], "distance").collect()}
    zero_ids = order[0][dist[0] == 0]
    assert pred[0] == pytest.approx(np.mean([i % 17 for i in zero_ids]))


def test_partition_columns_keep_pairs_apart(spark):
    train = spark.createDataFrame([(1, 1, 0.0, 1.0), (1, 2, 5.0, 2.0), (2, 3, 0.1, 3.0)], "part int, id long, x double, y double")
    queries = spark.createDataFrame([(1, 10, 0.1), (2, 20, 0.0)], "part int, qid long, x double")
    nb = nearest_neighbours(queries, train, ["x"], 5, ["qid"], ["id"], "y", part_cols=["part"], blocks=(2, 2))
    got = sorted((r["qid"], r["Neighbour_id"]) for r in nb.collect())
    assert got == [(10, 1), (10, 2), (20, 3)]


def test_distant_blocks_are_skipped(spark, monkeypatch):
    rng = np.random.default_rng(9)
    middles = rng.normal(0, 50, size=(12, 4))
    points = np.concatenate([m + rng.normal(0, 1, size=(60, 4)) for m in middles])
    train = spark.createDataFrame([(i, *map(float, p), i % 7) for i, p in enumerate(points)], "id long, a double, b double, c double, d double, y long")
    asked = points[::9] + rng.normal(0, 0.5, size=points[::9].shape)
    queries = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(asked)], "qid long, a double, b double, c double, d double")
    visits = []
    search = knn.search_in_balls

    def counted(*args):
        *rest, compare = args

        def seen(asked_rows, rows, cell):
            visits.append((asked_rows.count(), rows.select("_ball").distinct().count()))
            return compare(asked_rows, rows, cell)

        return search(*rest, seen)

    monkeypatch.setattr(knn, "search_in_balls", counted)
    found = nearest_neighbours(queries, train, list("abcd"), 5, ["qid"], ["id"], "y", ["manhattan", "euclidean"], blocks=(1, 4)).collect()
    balls = visits[0][1]
    assert balls > 8 and sum(v for v, _ in visits) < 0.4 * balls * len(asked)
    near = {}
    for r in sorted(found, key=lambda r: r["Neighbour_Rank"]):
        near.setdefault((r["qid"], r["metric"]), []).append(r["Neighbour_id"])
    for i, q in enumerate(asked):
        for metric, d in (("manhattan", np.abs(points - q).sum(1)), ("euclidean", np.sqrt(((points - q) ** 2).sum(1)))):
            assert near[i, metric] == np.argsort(d, kind="stable")[:5].tolist()


def test_large_cells_measure_few_pairs(monkeypatch):
    rng = np.random.default_rng(4)
    line = np.sort(rng.normal(0, 20, size=(6000, 1)), axis=0)
    points = np.round(line * [1.0, -0.5, 2.0] + rng.normal(0, 0.3, size=(6000, 3)), 1)
    points[100:140] = points[100]  # more equal rows than neighbours wanted
    asked = np.concatenate([points[::40], points[100:101], [[500.0, 0.0, 0.0]]])
    pairs = []
    measure = knn_tiles.all_distances

    def counted(q, t, *rest):
        pairs.append(len(q) * len(t))
        return measure(q, t, *rest)

    monkeypatch.setattr(knn_tiles, "all_distances", counted)
    metrics = ["manhattan", "euclidean", *[without("manhattan", f) for f in "abc"]]
    found = {m: np.full((len(asked), 7), -1) for m in metrics}
    for metric, rows, near, _, rank in knn._nearest(asked, points, 7, metrics, list("abc"), None):
        found[metric][rows, rank - 1] = near
    assert 0 < sum(pairs) < 0.6 * len(asked) * len(points)
    for metric in metrics:
        for i in range(len(asked)):
            d = dict(measure(asked[i : i + 1], points, metrics, list("abc")))[metric][0]
            assert found[metric][i].tolist() == np.argsort(d, kind="stable")[:7].tolist()


def test_cells_without_any_row_in_reach(spark, monkeypatch):
    monkeypatch.setattr(knn, "SKIPPING_ROWS", 16)
    rng = np.random.default_rng(3)
    points, asked = rng.normal(size=(2000, 5)), rng.normal(size=(12, 5))
    names = [f"x{i}" for i in range(5)]
    columns = ", ".join(f"{n} double" for n in names)
    train = spark.createDataFrame([(i, *map(float, p), i % 7) for i, p in enumerate(points)], f"id long, {columns}, y long")
    queries = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(asked)], f"qid long, {columns}")
    found = nearest_neighbours(queries, train, names, 3, ["qid"], ["id"], "y", ["manhattan"], blocks=(1, 4)).collect()
    got = [[r["Neighbour_id"] for r in sorted(found, key=lambda r: r["Neighbour_Rank"]) if r["qid"] == i] for i in range(12)]
    assert got == _brute(asked, points, 3, "manhattan")[0].tolist()


def test_training_rows_are_sent_to_few_cells(spark, monkeypatch):
    """Queries all over the place share the cells of a block, so no training row is sent for each region of them."""
    rng = np.random.default_rng(4)
    points = rng.normal(size=(1500, 3))
    train = spark.createDataFrame([(i, *map(float, p), 1) for i, p in enumerate(points)], "id long, a double, b double, c double, y long")
    queries = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points[::2])], "qid long, a double, b double, c double")
    sent = []
    search = knn.search_in_balls

    def counted(*args):
        *rest, compare = args

        def seen(asked, rows, cell):
            sent.append(rows.count())
            return compare(asked, rows, cell)

        return search(*rest, seen)

    monkeypatch.setattr(knn, "search_in_balls", counted)
    nearest_neighbours(queries, train, list("abc"), 5, ["qid"], ["id"], "y", blocks=(1, 4)).count()
    assert sum(sent) <= 2 * len(points)
