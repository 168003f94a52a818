import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from churnlens.operators import features, model as M, ordering
from churnlens.operators.cohorts import labelled
from churnlens.plans import scoring, training
from churnlens.schema import HISTORY_SCHEMA
from churnlens.sources.tables import label_history

from shared_helpers import tables


def history_rows(spark, rows):
    """rows: (gender, subscription_type, contract_length, tenure, churn)."""
    full = [(str(i), 30, g, t, 3, 1, 2, s, c, 100.0 + i, 5, ch, "note", 0) for i, (g, s, c, t, ch) in enumerate(rows)]
    return spark.createDataFrame(full, HISTORY_SCHEMA)


def test_index_and_one_hot_example(spark):
    df = history_rows(spark, [(v, "Basic", "Monthly", 1, 0) for v in ["b", "a", "c", "c", None]])
    idx = {(r.feature, r.value): (r.n, r.idx) for r in features.category_index(df).collect()}
    assert idx[("gender", "c")] == (2, 0) and idx[("gender", "a")] == (1, 1) and idx[("gender", "b")] == (1, 2)
    assert idx[("gender", None)] == (1, 3)
    vecs = {(r.feature, r.value): r.vec for r in features.one_hot_blocks(features.category_index(df)).collect()}
    assert vecs[("gender", "c")] == [1.0, 0.0, 0.0] and vecs[("gender", None)] == [0.0, 0.0, 0.0]
    # The fitted MLlib pipeline agrees, with the unknown index encoded as all zeros.
    pre = features.fit_preprocessor(df)
    assert pre.labels["gender"] == ["c", "a", "b"]
    unseen = history_rows(spark, [("z", "Basic", "Monthly", 1, 0), (None, "Basic", "Monthly", 1, 0)])
    arrays = [r.features for r in features.assemble_features(unseen, pre, ["customer_id"]).collect()]
    assert all(a[7:10] == [0.0, 0.0, 0.0] for a in arrays)


def test_lower_median_and_empty_text_category(spark):
    df = history_rows(spark, [("", "Basic", "Monthly", t, 0) for t in [1, 2, 3, 4]] +
                      [("", "Basic", "Monthly", None, 1)])
    med = {r.feature: r for r in features.median_table(df).collect()}
    assert med["tenure"].median == 2.0 and med["tenure"].n_used == 4 and med["tenure"].n_filled == 1
    pre = features.fit_preprocessor(df)
    assert pre.labels["gender"] == [""]
    imputed = features.impute(df, pre.medians).filter(F.col("churn") == 1).first()
    assert imputed.tenure == 2


def test_all_null_feature_refuses_to_fit(spark):
    df = history_rows(spark, [("a", "Basic", "Monthly", None, 0)])
    with pytest.raises(ValueError):
        features.fit_medians(df)


def test_approx_median_within_rank_error(spark):
    root = tables("sf0.01")
    exact = {r.feature: r for r in training.impute_median(spark, root).collect()}
    approx = {r.feature: r for r in training.approx_median_impute(spark, root).collect()}
    hist = label_history(spark, root)
    for f, e in exact.items():
        a = approx[f]
        assert (a.n_used, a.n_filled) == (e.n_used, e.n_filled)
        usable = hist.select(features.usable(f).alias("x")).filter(F.col("x").isNotNull())
        below = usable.filter(F.col("x") < a.median).count()
        at_or_below = usable.filter(F.col("x") <= a.median).count()
        target = (e.n_used + 1) // 2
        slack = 0.001 * e.n_used + 1
        assert below - slack <= target <= at_or_below + slack


def test_forest_quality_and_save_load(spark, scratch_dir):
    root = tables("sf0.01")
    trained = M.train_forest(labelled(label_history(spark, root)))
    assert trained.auc is not None and trained.auc >= 0.70
    assert abs(trained.n_test / (trained.n_train + trained.n_test) - 0.2) < 0.03
    hist = label_history(spark, root)
    first = M.score(hist, trained.model).select("customer_id", "batch_id", "churn_probability")
    path = os.path.join(scratch_dir, "model")
    trained.model.write().overwrite().save(path)
    again = M.score(hist, PipelineModel.load(path)).select("customer_id", "batch_id", "churn_probability")
    a = sorted((r.customer_id, r.batch_id, round(r.churn_probability, 12)) for r in first.collect())
    b = sorted((r.customer_id, r.batch_id, round(r.churn_probability, 12)) for r in again.collect())
    assert a == b
    assert all(0.0 <= p <= 1.0 for _, _, p in a)


def test_no_labels_means_no_model(spark):
    df = history_rows(spark, [("a", "Basic", "Monthly", 1, None)])
    assert M.train_forest(df).model is None


def test_auc_matches_rank_formula(spark):
    rows = [(1.0, 1), (2.0, 0), (2.0, 1), (3.0, 0), (3.0, 1), (5.0, 1), (0.5, 0), (2.0, 0)]
    df = spark.createDataFrame(rows, "s double, churn int")
    got = M.auc_table(df, "s").first()
    ranked = sorted(rows)
    ranks = {}
    for s in set(x for x, _ in rows):
        pos = [i + 1 for i, (x, _) in enumerate(ranked) if x == s]
        ranks[s] = sum(pos) / len(pos)
    p = sum(1 for _, y in rows if y == 1)
    n = len(rows) - p
    expected = (sum(ranks[s] for s, y in rows if y == 1) - p * (p + 1) / 2) / (p * n)
    assert (got.n_pos, got.n_neg) == (p, n) and got.auc == pytest.approx(expected)
    one_class = spark.createDataFrame([(1.0, 1)], "s double, churn int")
    assert M.auc_table(one_class, "s").first().auc is None


def test_score_records_quality(spark):
    root = tables("sf0.01")
    scored = scoring.score_records(spark, root)
    valid = scoring.prediction_record(spark, root).select("source_file", "file_row")
    assert scored.count() == valid.count()
    from churnlens.sources.landed import split_landed
    from churnlens.sources.tables import customer_records

    labels = split_landed(customer_records(spark, root))[0].select("source_file", "file_row", "churn")
    joined = scored.join(labels, ["source_file", "file_row"]).filter(F.col("churn").isin(0, 1))
    assert M.auc_of(joined, "probability") >= 0.70


def test_medians_take_one_pass(spark):
    passes = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            passes.add(batch.num_rows)
            yield batch

    rows = spark.createDataFrame([(3, 0.5), (1, None), (2, 7.5), (9, float("nan"))], "age int, total_spend double")
    assert features.fit_medians(rows.mapInArrow(counted, rows.schema), ["age", "total_spend"]) == {"age": 2.0, "total_spend": 0.5}
    assert passes.value == 4


def test_medians_of_few_rows_are_the_same(spark):
    rows = spark.createDataFrame([(3, 0.5), (1, None), (2, 7.5), (9, float("nan")), (9, -1.0), (None, -1.0)], "age int, total_spend double")
    wanted = {"age": 3.0, "total_spend": -1.0}
    assert features.fit_medians(rows, ["age", "total_spend"]) == features.fit_medians(rows, ["age", "total_spend"], rows=6) == wanted
    with pytest.raises(ValueError, match="total_spend"):
        features.fit_medians(rows.where("age = 1"), ["age", "total_spend"], rows=1)


def test_many_counts_are_added_up_across_the_cluster(spark, monkeypatch):
    counts = spark.range(50).selectExpr("id AS key", "id % 7 AS n")
    alone = sorted(ordering.with_running_count(counts, "key", "n").collect())
    monkeypatch.setattr(ordering, "ONE_TASK", 10)
    assert sorted(tuple(r[c] for c in ("key", "n", "_before")) for r in ordering.with_running_count(counts, "key", "n").collect()) == alone
