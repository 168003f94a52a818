import math
import os

import pytest

from churnlens.operators.running_medians import RunningMedians
from churnlens.plans import training
from churnlens.schema import HISTORY_SCHEMA, NUMERIC_FEATURES
from churnlens.sources.tables import label_history

from shared_helpers import tables


def within_allowed_ranks(values: list[float], median: float) -> bool:
    """Whether ``median`` is a value at most 1 % of the ranks, or one rank, from the exact lower median."""
    ordered = sorted(values)
    first = ordered.index(median) + 1
    last = first + ordered.count(median) - 1
    wanted = (len(ordered) + 1) // 2
    return max(first - wanted, wanted - last, 0) <= max(1, 0.01 * len(ordered))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_medians_after_every_batch(spark, scale):
    got = {(r.batch_id, r.feature): r for r in training.running_medians(spark, tables(scale)).collect()}
    history = [r.asDict() for r in label_history(spark, tables(scale)).collect()]
    batches = {r["batch_id"] for r in history}
    assert set(got) == {(b, f) for b in batches for f in NUMERIC_FEATURES}
    for (batch, feature), row in got.items():
        values = [float(r[feature]) for r in history
                  if r["batch_id"] <= batch and r[feature] is not None and not math.isnan(r[feature])]
        assert row.n_used == len(values)
        assert within_allowed_ranks(values, row.median)


def made_up(batch_id: int, *ages):
    return [tuple({"age": a, "batch_id": batch_id}.get(name) for name in HISTORY_SCHEMA.names) for a in ages]


def test_batches_are_added_alone_late_and_again(spark, scratch_dir):
    medians = RunningMedians(spark, os.path.join(scratch_dir, "sketches"), ["age"])
    for rows in [made_up(-1, None), made_up(9, 50, 60), made_up(4, 20, 30, None, 20), made_up(9, 50, 60, 70)]:
        medians.add(spark.createDataFrame(rows, HISTORY_SCHEMA))
    assert sorted(map(tuple, medians.history().collect())) == [
        (-1, "age", 0, None), (4, "age", 3, 20.0), (9, "age", 6, 30.0)]
    assert [tuple(r) for r in medians.medians().collect()] == [("age", 6, 30.0)]


def test_many_batches_equal_a_plain_running_median(spark, scratch_dir):
    ages = [(batch * 37) % 61 for batch in range(77)]
    medians = RunningMedians(spark, os.path.join(scratch_dir, "sketches"), ["age"])
    medians.add(spark.createDataFrame([row for batch, age in enumerate(ages) for row in made_up(batch, age)], HISTORY_SCHEMA))
    got = {r.batch_id: r.median for r in medians.history().collect()}
    assert got == {batch: float(sorted(ages[:batch + 1])[batch // 2]) for batch in range(77)}


def test_an_empty_history_has_no_medians(spark, scratch_dir):
    medians = RunningMedians(spark, os.path.join(scratch_dir, "sketches"))
    medians.add(spark.createDataFrame([], HISTORY_SCHEMA))
    assert medians.history().collect() == []
