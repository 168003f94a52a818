"""Hard negatives against scoring every pair."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.llm import negatives


def every_pair(rows, is_anchor):
    """The expected result for rows of (key, vector, label)."""
    sound = [(k, label, [math.floor(256 * x) for x in v]) for k, v, label in rows
             if k is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, (key, label, vector) in enumerate(sound):
        if not is_anchor(key):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), k, own) for j, (k, own, v) in enumerate(sound)
                        if j != i and len(v) == len(vector))
        for positive, positive_key, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 80 * -positive <= 100 * -s[0] <= 100 * -positive][:5]
            out += [(key, positive_key, rank, k, -positive, -score) for rank, (score, k, _) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("dimensions", [3, 20, 64])
def test_result_equals_scoring_every_pair(spark, dimensions):
    rng = random.Random(dimensions)
    centres = [[rng.gauss(0, 1) for _ in range(dimensions)] for _ in range(6)]
    rows = [(i, [c + rng.gauss(0, 0.4) for c in centres[i % 6]], rng.choice([0, 1, 1, 2])) for i in range(400)]
    rows += [(i, rows[4][1], 1 + i % 2) for i in range(400, 520)]  # copies of one vector
    rows += [(600, None, 1), (610, [None] * dimensions, 1), (620, [float("nan")] * dimensions, 1), (630, [0.0] * dimensions, 1), (640, rows[0][1], None),
             (None, rows[0][1], 1), (650, [1.0, 2.0], 1), (660, [1.0, 2.0], 1), (670, [1.0, 1.5], 2), (680, [], 1), (690, [], 2), (700, [], 1)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").withColumns({"row": F.lit("x"), "block": F.lit(1), "key": F.lit(2)})
    got = negatives.hard_negatives(frame.repartition(7), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == every_pair(rows, lambda k: k % 10 == 0)
    assert negatives.hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_summaries_bound_every_score():
    rng = np.random.default_rng(0)
    a, b = (negatives.Vectors(rng.normal(rng.normal(), 50, (40, 50)).round()) for _ in range(2))
    exact = negatives.scores(a.rows, b.rows)
    spreads = []
    for segments in a.summaries:
        low, high = negatives.bounds(a, b, segments)
        assert (low <= exact).all() and (exact <= high).all()
        spreads.append((high - low).mean())
    assert spreads == sorted(spreads, reverse=True) and len(spreads) == 3


def test_scores_stay_exact_or_stop():
    large = np.array([[2.0 ** 28 + 1]])
    assert negatives.scores(large, large).tolist() == [[(2 ** 28 + 1) ** 2]]
    with pytest.raises(ValueError):
        negatives.scores(large * 16, large * 16)
