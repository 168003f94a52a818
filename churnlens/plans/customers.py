"""What landed records tell about customers over time: their plans, how long they stay, who falls silent.

Each job takes ``(spark, root)`` and reads the tables under ``root``.  A customer's
lines are first reduced to one per file, day or customer on every task, so one with
very many lines does not weigh on the windows that follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.formatting import utc_date
from ..sources import landed
from ..sources.tables import customer_records
from ..workspace import new_run_dir

# Days for which a landed record counts its customer as active, its own included.
ACTIVE_DAYS = 30


def valid_lines(spark: SparkSession, root: str) -> DataFrame:
    """Valid landed lines with the file they came from and its modification time."""
    lines = landed.landed_lines(customer_records(spark, root)).filter(landed.has_key())
    return lines.withColumn("customer_id", landed.trimmed_id())


def latest_known(lines: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each customer's last landed line."""
    landed_at = F.struct("file_modified_at", "source_file", "file_row")
    return lines.groupBy("customer_id").agg(F.max_by(F.struct(*columns), landed_at).alias("last")).select("customer_id", "last.*")


def plan_history(spark: SparkSession, root: str) -> DataFrame:
    """The periods in which customers had one subscription and contract, stored as a table.

    Periods of a customer follow each other without a gap; the last has no end.
    """
    plan = ["subscription_type", "contract_length"]
    records = valid_lines(spark, root).groupBy("customer_id", "file_modified_at").agg(
        F.max_by(F.struct(*plan, "churn"), F.struct("source_file", "file_row")).alias("said")).select(
        "customer_id", "file_modified_at", "said.*")
    by_time = Window.partitionBy("customer_id").orderBy("file_modified_at")
    now, before = F.struct(*plan), F.lag(F.struct(*plan)).over(by_time)
    periods = records.withColumn("changed", (~now.eqNullSafe(before)).cast("int")).withColumn(
        "period", F.sum("changed").over(by_time)).groupBy("customer_id", "period").agg(
        F.min("file_modified_at").alias("valid_from"), *[F.first(c).alias(c) for c in plan], F.count("*").alias("n_records"),
        F.max(F.when(F.col("churn").isNotNull(), F.struct("file_modified_at", "churn")))["churn"].alias("churn"))
    path = f"{new_run_dir(spark, 'plan_history')}/periods"
    next_from = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("period"))
    periods.select("customer_id", "valid_from", next_from.alias("valid_to"), *plan, "n_records", "churn").write.parquet(path)
    return spark.read.parquet(path)


def customer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Active, new, returning and newly silent customers per day, days without records included.

    Each customer's days with records become the starts and ends of active spans;
    the counts per day are running totals over these.
    """
    days = valid_lines(spark, root).select("customer_id", utc_date("file_modified_at").alias("day")).distinct()
    by_day = Window.partitionBy("customer_id").orderBy("day")
    previous, following = F.lag("day").over(by_day), F.lead("day").over(by_day)

    def change(day: Column, new: Column, returned: Column, silent: Column, landed_then: bool) -> Column:
        return F.struct(day.alias("day"), new.cast("int").alias("new"), returned.cast("int").alias("returned"),
                        silent.cast("int").alias("silent"), F.lit(landed_then).alias("landed"))

    no = F.lit(False)
    start = change(F.col("day"), previous.isNull(), F.coalesce(F.datediff("day", previous) > ACTIVE_DAYS, no), no, True)
    end = change(F.date_add("day", ACTIVE_DAYS), no, no, F.coalesce(F.datediff(following, "day") > ACTIVE_DAYS, F.lit(True)), False)
    per_day = days.select(F.array(start, end).alias("changes")).select(F.inline("changes")).groupBy("day").agg(
        F.sum("new").alias("n_new"), F.sum("returned").alias("n_returned"), F.sum("silent").alias("n_silent"),
        F.max("landed").alias("landed"))
    # From here on there is one row per day.
    in_order = Window.orderBy("day")
    counted = per_day.select(
        "*", F.sum(F.col("n_new") + F.col("n_returned") - F.col("n_silent")).over(in_order).alias("n_active"),
        F.lead("day").over(in_order).alias("next"), F.max(F.when(F.col("landed"), F.col("day"))).over(Window.partitionBy()).alias("last"))
    counted = counted.filter(F.col("day") <= F.col("last"))
    same = F.sequence("day", F.least(F.date_sub("next", 1), "last"))
    filled = counted.withColumn("changed_on", F.col("day")).withColumn("day", F.explode(same))
    return filled.select("day", "n_active", *[
        F.when(F.col("day") == F.col("changed_on"), F.col(c)).otherwise(0).alias(c) for c in ["n_new", "n_returned", "n_silent"]])


def retention_curve(spark: SparkSession, root: str) -> DataFrame:
    """The share of customers expected to stay beyond each month, per contract length (Kaplan-Meier).

    Customers who are still there count as at risk up to their present tenure and
    say nothing about later months.
    """
    known = valid_lines(spark, root).filter(F.col("churn").isin(0, 1) & (F.col("tenure") >= 0))
    months = latest_known(known, "contract_length", "tenure", "churn").groupBy("contract_length", "tenure").agg(
        F.count("*").alias("n"), F.sum("churn").alias("n_left"))
    by_tenure = Window.partitionBy("contract_length").orderBy("tenure")
    at_risk = F.sum("n").over(by_tenure.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = months.select("contract_length", "tenure", at_risk.alias("n_at_risk"), "n_left")
    stay = F.product(1 - F.col("n_left") / F.col("n_at_risk")).over(by_tenure.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.withColumn("retained", stay)
