"""Robust estimates: a tight group of outliers must not pull the centre, and small groups lean on all documents."""

import numpy as np

from planar.llm import outliers

POINTS = "group string, doc_id long, " + ", ".join(f"x{i} double" for i in range(6))


def test_the_core_of_least_determinant_leaves_outliers_out(spark):
    rng = np.random.default_rng(14)
    normal, planted = rng.normal(0, 1, (800, 6)), rng.normal(9, 0.1, (180, 6))
    rows = [("g", i, *map(float, p)) for i, p in enumerate(np.concatenate([normal, planted]))]
    found = outliers.robust_estimates(spark, spark.createDataFrame(rows, POINTS)).collect()
    assert len(found) == 1
    centre, inverse = np.array(found[0]["centre"]), np.array(found[0]["inverse"]).reshape(6, 6)
    assert np.abs(centre).max() < 0.25
    distance = lambda at: np.einsum("ni,ij,nj->n", at - centre, inverse, at - centre)
    assert distance(planted).min() > outliers.MAX_DISTANCE
    assert (distance(normal) < outliers.MAX_DISTANCE).all()


def test_odd_texts_are_found_in_large_and_small_groups(spark):
    rng = np.random.default_rng(15)
    words = [f"word{i}" for i in range(3000)]
    text = lambda: " ".join(rng.choice(words, rng.integers(60, 300)))
    # Invented markup debris: hardly anything but symbols.
    debris = " ".join(f"<{i}|$$$$$$$$$$$$&&&&&&&&&&%%%%%%%%%%%#########>" for i in range(100))
    rows = [(i, text(), "en", "a" if i % 50 else "b") for i in range(600)] + [(1000, debris, "en", "a"), (1001, debris, "en", "b"), (1002, debris, None, "only")]
    found = outliers.judge(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert len(found) == len(rows)
    assert sorted(r["doc_id"] for r in found if not r["kept"]) == [1000, 1001, 1002]
