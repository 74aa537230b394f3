"""Running totals inside groups of any size, without one task per group.

A group's rows are ordered by a uniform hash. The hash range is cut into a fixed
number of slices, so a running total is the total of the earlier slices (a small
table) plus the running total inside the row's own slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_BITS = 12


def running_total(rows: DataFrame, group: str, order: list[str], value: str, into: str) -> DataFrame:
    """``rows`` with column ``into``: the total of ``value`` over the rows before this one in its group.

    ``order[0]`` must be a uniformly distributed 64-bit hash; the further columns
    break its ties. Rows equal in all of ``order`` follow each other in an
    arbitrary order. A null group is a group. ``rows`` is evaluated twice, so
    pass a checkpointed table when it is dear to compute.
    """
    cut: Column = F.shiftright(F.col(order[0]), 64 - SLICE_BITS)
    sliced = rows.withColumn("__slice", cut)
    totals = sliced.groupBy(F.col(group).alias("__group"), F.col("__slice").alias("__of")).agg(
        F.sum(value).alias("__total")
    )
    earlier = Window.partitionBy("__group").orderBy("__of").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "__group", "__of", F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__offset")
    )
    inside = Window.partitionBy(group, "__slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = sliced.join(offsets, F.col(group).eqNullSafe(F.col("__group")) & (F.col("__slice") == F.col("__of")))
    total = F.col("__offset") + F.coalesce(F.sum(value).over(inside), F.lit(0))
    return joined.withColumn(into, total).drop("__slice", "__group", "__of", "__offset")
