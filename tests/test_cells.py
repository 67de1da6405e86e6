"""The stored index of similar vectors against exact neighbours."""

import numpy as np

from recspark.operators.cells import build_cell_index, recall_of, search_cells
from recspark.plans import refresh


def table(spark, rows):
    return spark.createDataFrame([(k, [float(x) for x in row]) for k, row in enumerate(rows)], "id int, vector array<double>")


def test_index_finds_neighbours_in_few_cells(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(30, 16))
    rows = np.concatenate([centres[draw.integers(0, 30, 1500)] + 0.2 * draw.normal(size=(1500, 16)), np.zeros((3, 16))])
    vectors = table(spark, rows)
    cells, codes = build_cell_index(vectors)
    assert codes.count() == 1500 and cells.first().probes < cells.count() / 3
    queries = vectors.where("id % 10 = 0")
    found = search_cells(cells, codes, vectors, queries)
    assert recall_of(found, queries, vectors) >= 0.9
    unit = rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
    got = found.collect()
    assert all(r.qid != r.iid and abs(r.score - unit[r.qid] @ unit[r.iid]) < 1e-9 for r in got)
    assert len(got) == 10 * queries.where("id < 1500").count()


def test_index_of_few_or_no_vectors(spark):
    for n in (0, 1, 3):
        vectors = table(spark, np.eye(3)[:n])
        assert search_cells(*build_cell_index(vectors), vectors, vectors).count() == n * (n - 1)
    vectors = table(spark, np.eye(2)[[0, 1] * 20])
    found = search_cells(*build_cell_index(vectors), vectors, vectors).collect()
    assert len(found) == 400 and all(abs(r.score - 1) < 1e-9 and r.qid % 2 == r.iid % 2 for r in found)


def test_similar_games_come_from_the_stored_index(spark, tiny, monkeypatch):
    first = sorted(map(tuple, refresh.approx_similar_items(spark, tiny).collect()))
    monkeypatch.setattr(refresh, "build_cell_index", None)  # building it again would fail
    assert sorted(map(tuple, refresh.approx_similar_items(spark, tiny).collect())) == first
    games = refresh.game_embeddings(spark, tiny).selectExpr("game_idx AS id", "embedding AS vector")
    found = spark.createDataFrame([(a, b) for a, _, b, _ in first], "qid bigint, iid bigint")
    assert recall_of(found, games, games) >= 0.9
