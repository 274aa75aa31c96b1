import numpy as np
from pyspark.sql import functions as F

from catalog_history.llm import hard_negatives

COLUMNS = "vec_id long, embedding array<double>, label int, score string"


def brute_force(ids, labels, x):
    """All scores of every anchor, in order."""
    expected = set()
    for a in np.flatnonzero(ids % 50 == 0):
        score = x @ x[a]
        order = np.lexsort((ids, -score))
        order = order[order != a]
        for p in order[labels[order] == labels[a]][:5]:
            others = order[labels[order] != labels[a]]
            fits = others[(50 * score[p] <= 100 * score[others]) & (100 * score[others] <= 95 * score[p])][:3]
            expected |= {(ids[a], ids[p], rank, ids[n], score[p], score[n]) for rank, n in enumerate(fits, 1)}
    return expected


def test_mined_rows_equal_all_scores(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 300)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 5)
    pick = np.random.default_rng(8)
    x = pick.normal(size=(900, 9)) * 0.3 + pick.normal(size=(12, 9))[pick.integers(0, 12, 900)]
    x[300:600] = x[0]  # a third of the vectors are equal
    labels = pick.integers(0, 4, 900)
    rows = [(i, v.tolist(), int(label), "x") for i, (v, label) in enumerate(zip(x, labels))]
    odd = [(1000, None, 1, "x"), (1050, [float("nan")] * 9, 1, "x"), (1100, [None] * 9, 1, "x"), (1150, [1.0], 1, "x"),
           (1200, x[1].tolist(), None, "x"), (None, x[1].tolist(), 1, "x"), (1250, [1e300] * 9, 1, "x")]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows + odd, COLUMNS), F.col("vec_id") % 50 == 0)
    assert {tuple(r) for r in found.collect()} == brute_force(np.arange(900), labels, np.floor(256 * x).astype(int))


def test_cells_come_by_bound_and_hold_every_row():
    pick = np.random.default_rng(9)
    x = np.floor(pick.normal(size=(5000, 6)) * 100)
    index = hard_negatives.MultiIndex(x, np.arange(5000), np.zeros(5000, int))
    visits = list(index.cells(x[3]))
    assert [b for b, _ in visits] == sorted((b for b, _ in visits), reverse=True)
    assert sorted(c for _, c in visits) == list(range(len(index.starts) - 1)) and index.starts[-1] == 5000
    for bound, cell in visits:
        inside = index.vectors[index.starts[cell] : index.starts[cell + 1]] @ x[3]
        assert not len(inside) or inside.max() <= bound + 1e-6


def test_no_anchor_and_no_rows(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert hard_negatives.mine_hard_negatives(empty, F.col("vec_id") % 50 == 0).count() == 0
    one = spark.createDataFrame([(50, [1.0, 2.0], 1, "x")], COLUMNS)
    assert hard_negatives.mine_hard_negatives(one, F.col("vec_id") % 50 == 0).count() == 0
