"""Mix sources to target weights by replicating documents at random.

A source that should make up more of the corpus than it does is repeated, one
that should make up less is thinned out.  Each document's number of copies is
drawn from a Poisson distribution whose mean is the repetition rate of its
source: a hash of the document gives a uniform number, and the distribution
function turns it into a count.  The draw depends on the document and the seed
alone, so a retried task draws the same.  The copies are then spread over all
partitions in random order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

#: A share of sources' sizes to this power flattens the mix: 1 keeps it, 0 makes all sources equal.
FLATTENING = 0.5
#: Means above this are drawn as a sum of several counts, as exp(-mean) would lose precision.
MEAN_PER_DRAW = 32
#: Up to this many sources their rates go to all executors (below 2 KB each); more are joined by shuffling.
BROADCAST_SOURCES = 5_000


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, source: str = "source",
                     size: float = 1.0) -> DataFrame:
    """(source, documents, rate): how often each source's documents should appear on average.

    ``weights`` has columns ``source`` and ``weight``; weights need not add up
    to 1, and sources without one are left out.  Without ``weights`` a source
    weighs the power ``FLATTENING`` of its size.  ``size`` is the mixture's
    size relative to the input, in documents.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("documents"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("documents", F.lit(FLATTENING)))
    else:
        given = weights.groupBy(F.col("source").alias("_source")).agg(F.sum("weight").alias("weight"))
        sizes = sizes.join(given, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").where("weight > 0")
    whole = sizes.agg(F.sum("weight").alias("weights"), F.sum("documents").alias("all")).first()
    share = F.col("weight") / F.lit(float(whole["weights"] or 1))
    return sizes.select("source", "documents", (share * F.lit(float(whole["all"] or 0) * size) / F.col("documents")).alias("rate"))


def _distribution(mean: str) -> F.Column:
    """P(count <= k) for k = 0, 1, ... until the rest is below double precision."""
    last = F.ceil(F.col(mean) + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct(F.exp(-F.col(mean)).alias("p"), F.array(F.exp(-F.col(mean))).alias("sums"))
    return F.aggregate(
        F.sequence(F.lit(1), last), start,
        lambda acc, k: F.struct((acc.p * F.col(mean) / k).alias("p"), F.concat(
            acc.sums, F.array(F.element_at(acc.sums, -1) + acc.p * F.col(mean) / k)).alias("sums")),
        lambda acc: acc.sums)


def mix(docs: DataFrame, weights: DataFrame | None = None, key: str = "doc_id", text: str = "text",
        source: str = "source", size: float = 1.0, seed: int = 0) -> DataFrame:
    """The rows of ``docs``, each as often as drawn for it, in random order and with the same columns.

    Rows without a source are a source of their own.  Repeated rows draw the
    same count.  An empty table stays empty.
    """
    rates = repetition_rates(docs, weights, source, size).withColumn("draws", F.ceil(F.col("rate") / MEAN_PER_DRAW).cast("int"))
    rates = rates.withColumn("mean", F.col("rate") / F.col("draws"))
    rates = rates.select(F.struct("source", "draws", _distribution("mean").alias("sums")).alias("_rate"))
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    known = docs.select(F.struct("*").alias("_doc"))
    doc = F.col("_doc")
    joined = known.join(rates, doc[source].eqNullSafe(F.col("_rate.source")))

    def copies(draw: F.Column) -> F.Column:
        uniform = F.shiftrightunsigned(F.xxhash64(doc[key], doc[text], draw, F.lit(seed)), 11) / F.lit(float(2 ** 53))
        return F.size(F.filter("_rate.sums", lambda below: below <= uniform))

    count = F.aggregate(F.sequence(F.lit(1), F.col("_rate.draws")), F.lit(0), lambda n, draw: n + copies(draw))
    drawn = joined.select("_doc", count.alias("_copies")).where("_copies > 0")
    each = drawn.select("_doc", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    placed = each.withColumn("_place", F.xxhash64(doc[key], doc[text], "_copy", F.lit(seed + 1)))
    return placed.repartition("_place").sortWithinPartitions("_place").select("_doc.*")


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, mixed so that large sources weigh less than their size."""
    return mix(read_table(spark, tables, "documents"))
