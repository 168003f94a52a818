"""How good the churn model is: against the rules, for a campaign, by field and over time.

Each job takes ``(spark, root)``, trains the service's forest without a cap on the
real labels of the history (or of earlier months) and judges it on the labels of
landed records.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions import rules as R
from ..functions.formatting import utc_date
from ..operators import model as M
from ..operators.features import fit_medians, impute
from ..operators.ordering import with_group_position
from ..operators.sampling import uniform
from ..schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES, RECORD_COLUMNS, RECORD_SCHEMA
from ..sources.tables import decision_rules, label_history
from ..workspace import new_run_dir
from .customers import latest_known, valid_lines
from .upkeep import real_labels

FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES


def landed_labels(spark: SparkSession, root: str) -> DataFrame:
    """Valid landed lines that tell whether the customer left."""
    return valid_lines(spark, root).filter(F.col("churn").isin(0, 1))


def _fitted(spark: SparkSession, root: str) -> PipelineModel:
    """The forest trained on all real labels of the history."""
    train = real_labels(label_history(spark, root))
    if train.isEmpty():
        raise ValueError("the history has no real labels to train on")
    return M.fit_model(train)[0]


def rules_versus_model(spark: SparkSession, root: str) -> DataFrame:
    """Per business rule, how often it and the model it overrides are right.

    The row without a rule is about records that no rule decides.
    """
    rules = R.load_rules(decision_rules(spark, root))
    records = impute(landed_labels(spark, root), fit_medians(label_history(spark, root)))
    rule_id, outcome = F.lit(None).cast("int"), F.lit(None).cast("int")
    for rule in reversed(rules):
        fires = rule.condition()
        rule_id = F.when(fires, rule.rule_id).otherwise(rule_id)
        outcome = F.when(fires, rule.outcome).otherwise(outcome)
    judged = M.score(records.withColumn("rule_id", rule_id).withColumn("outcome", outcome), _fitted(spark, root))
    counts = judged.groupBy("rule_id").agg(
        F.count("*").alias("n"), F.sum("churn").alias("n_churn"), F.count_if(F.col("outcome") == F.col("churn")).alias("rule_right"),
        F.count_if(F.col("model_prediction") == F.col("churn")).alias("model_right"))
    every = spark.createDataFrame([(rule.rule_id,) for rule in rules] + [(None,)], "id int")
    rows = every.join(counts, F.col("id").eqNullSafe(F.col("rule_id")), "left")
    n, n_churn, rule_right, model_right = [F.coalesce(c, F.lit(0)) for c in ["n", "n_churn", "rule_right", "model_right"]]
    return rows.select(F.col("id").alias("rule_id"), n.alias("n"), n_churn.alias("n_churn"),
                       F.when(F.col("id").isNotNull(), rule_right).alias("rule_right"), model_right.alias("model_right"))


def outreach_lift(spark: SparkSession, root: str) -> DataFrame:
    """Customers in ten groups from the riskiest down: how many leave, and how many of all leavers are reached so far."""
    latest = latest_known(landed_labels(spark, root), *RECORD_COLUMNS[1:])
    scored = M.score(latest, _fitted(spark, root)).select("customer_id", "churn", "churn_probability")
    ranked = with_group_position(scored, [], [F.desc("churn_probability"), F.asc("customer_id")], "rank")
    tenth = F.floor((F.col("rank") - 1) * 10 / F.lit(ranked.count())) + 1
    # Averaged as decimals, so that groups of one probability have just that mean.
    mean = F.avg(F.col("churn_probability").cast("decimal(20,18)")).cast("double")
    groups = ranked.groupBy(tenth.cast("int").alias("tenth")).agg(
        F.count("*").alias("n"), F.sum("churn").alias("n_churn"), mean.alias("mean_probability"))
    so_far = F.sum("n_churn").over(Window.orderBy("tenth"))
    return groups.select("*", (F.col("n_churn") / F.col("n")).alias("churn_rate"),
                         F.try_divide(so_far, F.sum("n_churn").over(Window.partitionBy())).alias("reached"))


def churn_drivers(spark: SparkSession, root: str, seed: int = M.SEED) -> DataFrame:
    """How much worse the model gets at unseen labels when one field's values are dealt out anew.

    The records are put in a random order once, and each takes the field from its
    successor, so one join serves all fields.  Fields are encoded once, before that.
    """
    model = _fitted(spark, root)
    lines = landed_labels(spark, root).withColumn("draw", uniform(seed, ["source_file", "file_row"], "scramble"))
    placed = with_group_position(lines, [], [F.col(c) for c in ["draw", "source_file", "file_row"]], "place")
    n = placed.count()
    encoded = M.encode(placed.select("place", "churn", *FEATURES), model).select(
        "place", "churn", *[F.col(column).alias(field) for field, column in M.ENCODED.items()])
    donors = encoded.select((F.pmod(F.col("place"), F.lit(max(n, 1))) + 1).alias("place"), F.struct(*FEATURES).alias("other"))
    path = f"{new_run_dir(spark, 'churn_drivers')}/records"
    encoded.join(donors, "place").write.parquet(path)
    # Each record once as it is and once per field with that field from the other record, all scored together.
    versions = [F.struct(F.lit(changed).alias("scrambled"), *[
        (F.col("other")[field] if field == changed else F.col(field)).alias(column) for field, column in M.ENCODED.items()])
        for changed in ["", *FEATURES]]
    rows = spark.read.parquet(path).select("churn", F.inline(F.array(*versions)))
    aucs = M.aucs(M.score_encoded(rows, model), "churn_probability", by=F.col("scrambled"))
    whole = aucs.get("")
    found = [(field, n, whole, aucs.get(field), None if whole is None else whole - aucs[field]) for field in FEATURES]
    found.sort(key=lambda row: (-(row[4] or 0.0), row[0]))
    return spark.createDataFrame([(*row, place) for place, row in enumerate(found, 1)],
                                 "feature string, n_test bigint, auc double, auc_scrambled double, auc_drop double, place int")


def monthly_backtest(spark: SparkSession, root: str) -> DataFrame:
    """For each month but the first, the quality of a model that knows the labels of earlier months only."""
    path = f"{new_run_dir(spark, 'monthly_backtest')}/labels"
    month = F.substring(utc_date("file_modified_at").cast("string"), 1, 7)
    landed_labels(spark, root).select(*RECORD_COLUMNS, month.alias("month")).hint("rebalance", "month").write.partitionBy(
        "month").parquet(path)
    labels = spark.read.schema(StructType([*RECORD_SCHEMA, StructField("month", StringType())])).parquet(path)
    months = labels.groupBy("month").agg(F.count("*").alias("n"), F.sum("churn").alias("n_churn")).orderBy("month").collect()
    found, n_train, n_left = [], 0, 0
    for tested in months:
        if n_train:
            auc = None
            if 0 < n_left < n_train and 0 < tested.n_churn < tested.n:
                model = M.fit_model(labels.filter(F.col("month") < tested.month).drop("month"))[0]
                auc = M.auc_of(M.score(labels.filter(F.col("month") == tested.month), model), "churn_probability")
            found.append((tested.month, n_train, tested.n, tested.n_churn, auc))
        n_train, n_left = n_train + tested.n, n_left + tested.n_churn
    return spark.createDataFrame(found, "month string, n_train bigint, n_test bigint, n_churn bigint, auc double")
