"""Random forests grown together."""

import numpy as np

from quarry.operators.forests import Forests, bin_edges, grow_forests, held_out_accuracy, pack


def test_forests_of_all_folds_grow_in_one_pass_per_level(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 4))
    label = ((x[:, 0] > 0) != (x[:, 1] > 0.5)).astype(int)  # needs two splits in a row
    rows = spark.createDataFrame([(i, i % 3, int(y), v.tolist()) for i, (v, y) in enumerate(zip(x, label))],
                                 "id long, fold int, label int, x array<double>")
    edges = bin_edges(rows)
    blocks = pack(rows, edges).persist()
    columns = [np.arange(4), np.arange(4), np.arange(4), np.array([2, 3])]
    spark.sparkContext.setJobGroup("forests", "forests grown together")
    forests = grow_forests(blocks, Forests(edges, columns, [0, 1, 2, 0], trees=10, seed=1), depth=6)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("forests")
    assert len(jobs) <= 3 * 6
    *useful, noise = held_out_accuracy(blocks, forests)
    assert min(useful) > 0.9 and noise < 0.65
    assert forests.gains[0][:2].sum() > 5 * forests.gains[0][2:].sum()


def test_class_weights_shift_the_forest(spark):
    rng = np.random.default_rng(4)
    rows = spark.createDataFrame([(i, 0, int(rng.random() < 0.4), [float(i % 7)]) for i in range(2000)],
                                 "id long, fold int, label int, x array<double>")
    edges = bin_edges(rows)
    blocks = pack(rows, edges)
    codes = np.arange(0, 14, 2, dtype=np.uint8)
    plain, heavy = (grow_forests(blocks, Forests(edges, [np.arange(1)], [-1], trees=5, seed=1), 2, (1.0, w))
                    .chance(0, codes, np.arange(7)) for w in (1.0, 3.0))
    assert abs(plain.mean() - 0.4) < 0.05 and abs(heavy.mean() - 2 / 3) < 0.05
