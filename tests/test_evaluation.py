import pytest
from pyspark.sql import functions as F

from churnlens.operators import model
from churnlens.plans import evaluation
from churnlens.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES

from shared_helpers import duck, tables


def labelled_lines(scale: str):
    from churnlens.plans.ingest_sql import LANDED_FILE_INGEST_SQL

    valid = LANDED_FILE_INGEST_SQL.replace("file_row FROM", "file_row, file_modified_at FROM")
    return duck(scale), f"(SELECT * FROM ({valid}) WHERE churn IN (0, 1))"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rules_against_the_model(spark, scale):
    rows = {r.rule_id: r for r in evaluation.rules_versus_model(spark, tables(scale)).collect()}
    con, lines = labelled_lines(scale)
    total = con.execute(f"SELECT count(*), sum(churn) FROM {lines}").fetchall()[0]
    assert (sum(r.n for r in rows.values()), sum(r.n_churn for r in rows.values())) == total
    assert rows[None].rule_right is None
    # The first rule predicts churn, the second that the customer stays.
    assert rows[1].rule_right == rows[1].n_churn and rows[2].rule_right == rows[2].n - rows[2].n_churn
    assert sum(r.model_right for r in rows.values()) >= 0.65 * total[0]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_riskiest_customers_first(spark, scale):
    rows = evaluation.outreach_lift(spark, tables(scale)).orderBy("tenth").collect()
    con, lines = labelled_lines(scale)
    latest = f"SELECT arg_max(churn, (file_modified_at, source_file, file_row)) AS churn FROM {lines} GROUP BY customer_id"
    n, n_churn = con.execute(f"SELECT count(*), sum(churn) FROM ({latest})").fetchall()[0]
    assert [r.tenth for r in rows] == list(range(1, 11))
    assert (sum(r.n for r in rows), sum(r.n_churn for r in rows)) == (n, n_churn)
    assert max(r.n for r in rows) - min(r.n for r in rows) <= 1
    means = [r.mean_probability for r in rows]
    assert means == sorted(means, reverse=True) and rows[-1].reached == 1
    assert rows[0].churn_rate >= 1.2 * n_churn / n


def test_scrambled_fields(spark):
    rows = evaluation.churn_drivers(spark, tables("sf0.01")).collect()
    assert {r.feature for r in rows} == set(NUMERIC_FEATURES + CATEGORICAL_FEATURES)
    assert [r.place for r in rows] == list(range(1, 11))
    assert len({r.auc for r in rows}) == 1 and rows[0].auc >= 0.7 and rows[0].auc_drop > 0.01
    assert [r.auc_drop for r in rows] == sorted((r.auc_drop for r in rows), reverse=True)
    again = {r.feature: r.auc_drop for r in evaluation.churn_drivers(spark, tables("sf0.01"), seed=7).collect()}
    assert all(abs(r.auc_drop - again[r.feature]) < 0.03 for r in rows)


def test_areas_of_several_scores_from_one_pass(spark):
    rows = [("a", 0.1, 0), ("a", 0.4, 1), ("a", 0.4, 0), ("a", 0.9, 1), ("b", 0.5, 1), ("b", 0.5, 0), ("c", 0.5, 1), ("a", None, 1), ("b", 0.7, None)]
    passes = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            passes.add(batch.num_rows)
            yield batch

    scored = spark.createDataFrame(rows, "name string, score double, churn int").mapInArrow(counted, "name string, score double, churn int")
    assert model.aucs(scored, "score", by=F.col("name")) == {"a": 0.875, "b": 0.5}
    assert passes.value == len(rows)


def test_each_month_is_tested_by_what_was_known_before(spark):
    rows = evaluation.monthly_backtest(spark, tables("sf0.01")).orderBy("month").collect()
    con, lines = labelled_lines("sf0.01")
    months = con.execute(f"SELECT strftime(file_modified_at, '%Y-%m') AS m, count(*), sum(churn) FROM {lines} GROUP BY m ORDER BY m").fetchall()
    assert [(r.month, r.n_test, r.n_churn) for r in rows] == months[1:]
    assert [r.n_train for r in rows] == [sum(n for _, n, _ in months[:i]) for i in range(1, len(months))]
    assert all(r.auc >= 0.7 for r in rows if r.n_train >= 1000 and r.n_test >= 1000)
