"""Mix sources to target weights along a training run whose weights change over time.

Each source has a weight and a ramp: the rate at which it is drawn at training
time t, from 0 to 1, rising or falling in a straight line around its weight. The
integral of that rate is the source's cumulative demand for words. Laying the
source's documents end to end and inverting the demand gives each copy of a
document its training time; sorting by it gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.llm.running import running_total
from lakeload.session import read_table, shared_dir

#: Weights dealt to the sources in code-point order, again and again; a null source comes last.
WEIGHTS = (5.0, 2.0, 1.0)
#: For each weight the relative rate at the start and at the end; the two add up to 2.
RAMPS = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))
#: No source, and no document, is repeated more often than this.
MOST_REPEATS = 3


def word_count(text: Column) -> Column:
    """How many runs of characters other than ASCII white space ``text`` has; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], ramps: Sequence[tuple[float, float]]) -> DataFrame:
    """``(source, source_size, target, ramp_from, ramp_to)`` from ``(source, size)`` totals per source.

    The sources share the size of the whole corpus by weight. A target above
    ``MOST_REPEATS`` times its source is cut to that, and the others share the
    excess by weight. Works on one row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)

    def pick(values) -> Column:
        return F.element_at(F.array(*[F.lit(float(v)) for v in values]), F.col("turn") + 1)

    sources = (
        sizes.withColumn("turn", turn)
        .withColumns({"weight": pick(weights), "ramp_from": pick([a for a, _ in ramps]), "ramp_to": pick([b for _, b in ramps])})
        .withColumn("most", F.col("size").cast("double") * MOST_REPEATS)
    )
    # In order of size per weight, a source is cut if even the share of those not yet cut exceeds its limit.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cut_before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    share = (F.sum("size").over(everything) - cut_before) / F.sum("weight").over(
        order.rowsBetween(0, Window.unboundedFollowing)
    )
    cut = sources.withColumn("cut", F.col("most") <= share * F.col("weight"))
    left = F.sum("size").over(everything) - F.sum(F.when(F.col("cut"), F.col("most")).otherwise(0.0)).over(everything)
    heft = F.sum(F.when(~F.col("cut"), F.col("weight")).otherwise(0.0)).over(everything)
    target = F.when(F.col("cut"), F.col("most")).otherwise(left * F.col("weight") / heft)
    return cut.select("source", F.col("size").alias("source_size"), target.alias("target"), "ramp_from", "ramp_to")


def _time_of(share: Column) -> Column:
    """The training time at which a source has given ``share`` (0 to 1) of its words: the inverse of its demand."""
    a, slope = F.col("ramp_from"), F.col("ramp_to") - F.col("ramp_from")
    # The demand a*t + slope*t^2/2 solved for t, in the form that also holds for slope 0.
    return F.least(F.lit(1.0), 2 * share / (a + F.sqrt(F.greatest(a * a + 2 * slope * share, F.lit(0.0)))))


def mix(
    documents: DataFrame,
    size: Column | None = None,
    weights: Sequence[float] = WEIGHTS,
    ramps: Sequence[tuple[float, float]] = RAMPS,
) -> DataFrame:
    """``(row, size, source_size, target, copies, taken, times)``: what the mix takes of each document, and when.

    ``documents`` needs ``doc_id`` and ``source``; ``size`` is the number of words,
    counted in ``text`` when not given. ``row`` holds all columns as they were, so
    none can clash. ``documents`` is read three times: pass a stored table. ``copies`` (0 to 3) whole copies are taken, ``taken``
    words in all, at the training ``times``. Each source's words end within half
    a document of its target. Reruns agree whatever the partitioning, and equal
    rows are told apart only by position. Null and empty texts have size 0.
    """
    if len(weights) != len(ramps) or any(w <= 0 for w in weights) or any(a < 0 or b < 0 or a + b != 2 for a, b in ramps):
        raise ValueError("each weight must be positive and have a ramp of two rates from 0 that add up to 2")
    rows = documents.select(
        F.struct("*").alias("row"),
        F.col("source").alias("source"),
        F.col("doc_id").alias("doc_id"),
        (word_count(F.col("text")) if size is None else size).alias("size"),
        F.xxhash64("doc_id", F.lit("mix")).alias("hash"),
    )
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("size")), weights, ramps).withColumnRenamed(
        "source", "of"
    )
    laid = running_total(rows, "source", ["hash", "doc_id", "size"], "size", "before")
    joined = laid.join(targets, F.col("source").eqNullSafe(F.col("of")))
    starts = F.transform(
        F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)), lambda n: n * F.col("source_size") + F.col("before")
    )
    inside = F.filter(starts, lambda start: start + F.col("size") / 2 < F.col("target"))
    return joined.withColumn("starts", inside).select(
        "row",
        "size",
        "source_size",
        "target",
        F.size("starts").alias("copies"),
        (F.size("starts") * F.col("size")).cast("long").alias("taken"),
        F.transform("starts", lambda start: _time_of(start / F.col("target"))).alias("times"),
    )


def training_order(documents: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the columns of ``documents``, a row for each copy taken, sorted by training time."""
    copies = mix(documents, **options).select("row", F.explode("times").alias("time"))
    return copies.orderBy("time", "row.doc_id").select("row.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """What the mix takes of every document, in order of its first training time; documents left out come last."""
    shared_dir(spark)
    documents = read_table(spark, root, "documents")
    slim = documents.select("doc_id", "source", word_count(F.col("text")).alias("words")).checkpoint()
    return (
        mix(slim, F.col("words"))
        .select("row.doc_id", "size", "source_size", "target", "taken", "times")
        .orderBy(F.get("times", F.lit(0)).asc_nulls_last(), "doc_id")
    )
