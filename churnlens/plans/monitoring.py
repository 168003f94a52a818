"""Monitoring jobs: what ingest rejects, which predictions are out of date or
turned out wrong, what churning customers write, and how far newly landed
records have drifted from the training history.

Each job takes ``(spark, root)`` and reads the tables under ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.formatting import utc_date
from ..operators.features import usable
from ..operators.partitioning import spread
from ..operators.quality import latest_record_per_customer
from ..schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES, RECORD_COLUMNS
from ..sources import landed, messages
from ..sources.tables import customer_records, label_history, record_messages, stored_predictions


def rejects_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected inputs per source, reason and UTC day.

    Topic messages that cannot become a record ('malformed', 'no_key', dated
    by their producer time) and lines of eligible landed files without a
    usable customer id ('null_id', 'blank_id', dated by the file's landing
    time).  Each row also gives the share of that day's inputs of the source.
    """
    status = messages.decode_with_status(spread(record_messages(spark, root)), keep=["msg_offset", "msg_timestamp"])
    topic = status.select(F.lit("topic").alias("source"), F.col("reason"),
                          utc_date("msg_timestamp").alias("day"))
    lines = landed.landed_lines(customer_records(spark, root))
    reason = F.when(F.col("customer_id").isNull(), F.lit("null_id")).when(~landed.has_key(), F.lit("blank_id"))
    files = lines.select(F.lit("landed").alias("source"), reason.alias("reason"),
                         utc_date("file_modified_at").alias("day"))
    both = topic.unionByName(files)
    per_day = both.groupBy("source", "day").agg(F.count(F.lit(1)).alias("n_inputs"))
    rejected = both.filter(F.col("reason").isNotNull()).groupBy("source", "reason", "day").agg(
        F.count(F.lit(1)).alias("n_rejected"))
    return rejected.join(per_day, ["source", "day"]).select(
        "source", "reason", "day", "n_rejected", "n_inputs",
        (F.col("n_rejected") / F.col("n_inputs")).alias("share"))


def stale_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Stored customers whose latest landed record arrived after their prediction.

    The landed side is first reduced to one latest line per customer (a
    partially merged ``max_by``), so the join with the prediction table is
    one-to-one on the key and a customer with many landings adds no skew.
    """
    lines = landed.landed_lines(customer_records(spark, root)).filter(landed.has_key()).select(
        landed.trimmed_id().alias("customer_id"), *RECORD_COLUMNS[1:], "source_file", "file_row",
        "file_modified_at")
    latest = latest_record_per_customer(lines).select(
        "customer_id", F.col("file_modified_at").alias("landed_at"), "source_file", "n_versions")
    preds = stored_predictions(spark, root).select("customer_id", "prediction_time")
    joined = preds.join(latest, "customer_id")
    return joined.filter(F.col("landed_at") > F.col("prediction_time")).select(
        "customer_id", "prediction_time", "landed_at", "source_file", "n_versions",
        ((F.unix_micros("landed_at") - F.unix_micros("prediction_time")) / F.lit(86_400_000_000.0)).alias(
            "days_behind"))


def prediction_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How stored decisions compare with the first label that landed after them, per month of scoring.

    Labels are first reduced to one per customer and landing time, on each task
    already, so a customer with many lines does not weigh on the join.
    """
    lines = landed.landed_lines(customer_records(spark, root)).filter(landed.has_key() & F.col("churn").isin(0, 1))
    labels = lines.groupBy(landed.trimmed_id().alias("customer_id"), F.col("file_modified_at").alias("landed_at")).agg(
        F.min_by("churn", F.struct("source_file", "file_row")).alias("churn"))
    preds = stored_predictions(spark, root).select(
        "customer_id", "prediction_time", (F.col("churn_prediction") == 1).alias("predicted"))
    outcomes = preds.join(labels, "customer_id").filter(F.col("landed_at") > F.col("prediction_time")).groupBy(
        "customer_id").agg((F.min_by("churn", "landed_at") == 1).alias("churned"))
    month = F.substring(utc_date("prediction_time").cast("string"), 1, 7)
    predicted, churned = F.col("predicted"), F.col("churned")
    counts = preds.join(outcomes, "customer_id", "left").groupBy(month.alias("month")).agg(
        F.count("*").alias("n_predictions"), F.count("churned").alias("n_known"),
        F.count_if(predicted & churned).alias("true_churn"), F.count_if(predicted & ~churned).alias("false_churn"),
        F.count_if(~predicted & churned).alias("missed_churn"), F.count_if(~predicted & ~churned).alias("true_stay"))
    return counts.select("*", F.try_divide("true_churn", F.col("true_churn") + F.col("false_churn")).alias("precision"),
                         F.try_divide("true_churn", F.col("true_churn") + F.col("missed_churn")).alias("recall"))


def feedback_churn_terms(spark: SparkSession, root: str) -> DataFrame:
    """How much likelier than average customers are to leave when their feedback has a word.

    A word is a run of letters, marks and digits with at least one letter, in
    lower case, and counts once per record.
    """
    records = landed.split_landed(customer_records(spark, root))[0].filter(
        F.col("churn").isin(0, 1) & F.col("customer_feedback").isNotNull()).select("customer_feedback", "churn")
    share = records.agg(F.avg("churn")).first()[0]
    runs = F.regexp_extract_all("customer_feedback", F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))
    words = F.array_distinct(F.transform(F.filter(runs, lambda run: run.rlike(r"\p{L}")), F.lower))
    terms = records.select("churn", F.explode(words).alias("term")).groupBy("term").agg(
        F.count("*").alias("n_records"), F.sum("churn").cast("bigint").alias("n_churn"))
    rate = F.col("n_churn") / F.col("n_records")
    return terms.select("*", rate.alias("churn_rate"), F.try_divide(rate, F.lit(share).cast("double")).alias("lift"))


# Population stability thresholds used by the drift report.
PSI_MODERATE = 0.1
PSI_MAJOR = 0.25
_EPSILON = 1e-4


def _binned(df: DataFrame, edges: DataFrame) -> DataFrame:
    """(feature, bin) of every feature value of every row.

    Numerics fall into the reference's decile bins ('q0'..'q9'); categories
    are their exact text; NULL, NaN and blank values form the 'missing' bin.
    """
    numeric = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), usable(c).alias("v")) for c in NUMERIC_FEATURES
    ])).alias("p")).select("p.*").join(F.broadcast(edges), "feature")
    bin_of = F.when(F.col("v").isNull(), F.lit("missing")).otherwise(
        F.concat(F.lit("q"), F.size(F.filter("edges", lambda e: e <= F.col("v"))).cast("string")))
    numeric = numeric.select("feature", bin_of.alias("bin"))
    text = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("v")) for c in CATEGORICAL_FEATURES
    ])).alias("p")).select("p.*")
    text = text.select("feature", F.when(F.col("v").isNull() | F.col("v").rlike(r"^\s*$"), F.lit("missing"))
                       .otherwise(F.concat(F.lit("="), F.col("v"))).alias("bin"))
    return numeric.unionByName(text)


def feature_drift(reference: DataFrame, current: DataFrame) -> DataFrame:
    """Population stability index per feature of ``current`` against ``reference``.

    Decile edges of each numeric feature come from one approximate-quantile
    aggregate over the reference (seven small arrays, broadcast); both sides
    are then counted per (feature, bin) with partial aggregation and joined
    on the bin.  psi = sum over bins of (c - r) x ln(c / r) with shares
    floored at 1e-4.
    """
    probs = [i / 10 for i in range(1, 10)]
    one = reference.agg(*[F.percentile_approx(usable(c), probs, 10_000).alias(c) for c in NUMERIC_FEATURES])
    edges = one.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.array_distinct(F.col(c)).alias("edges")) for c in NUMERIC_FEATURES
    ])).alias("p")).select("p.*")
    ref = _binned(reference, edges).groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("n_ref"))
    cur = _binned(current, edges).groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("n_cur"))
    joined = ref.join(cur, ["feature", "bin"], "full").fillna(0, ["n_ref", "n_cur"])
    w = Window.partitionBy("feature")
    r = F.greatest(F.col("n_ref") / F.sum("n_ref").over(w), F.lit(_EPSILON))
    c = F.greatest(F.col("n_cur") / F.sum("n_cur").over(w), F.lit(_EPSILON))
    parts = joined.select("feature", "n_ref", "n_cur", ((c - r) * F.log(c / r)).alias("part"))
    psi = parts.groupBy("feature").agg(F.sum("part").alias("psi"), F.sum("n_ref").alias("n_reference"),
                                        F.sum("n_cur").alias("n_current"), F.count(F.lit(1)).alias("n_bins"))
    return psi.select("feature", "psi", "n_reference", "n_current", "n_bins",
                      F.when(F.col("psi") >= PSI_MAJOR, F.lit("major"))
                      .when(F.col("psi") >= PSI_MODERATE, F.lit("moderate"))
                      .otherwise(F.lit("none")).alias("drift"))


def prediction_drift(spark: SparkSession, root: str) -> DataFrame:
    """Feature drift of the valid landed records against the labelled training history."""
    reference = label_history(spark, root).filter(F.col("churn").isNotNull())
    current = landed.split_landed(customer_records(spark, root))[0]
    return feature_drift(reference, current)
