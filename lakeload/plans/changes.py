"""Change data: the order change feed, merges, histories and incremental extracts.

Changes are ordered by their commit sequence ``change_lsn``; a change delivered
twice (same ``change_lsn``) counts once.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload import retail
from lakeload.functions.time import seconds_between
from lakeload.session import read_table, run_dir
from lakeload.sources import files

ORDER_COLUMNS = retail.columns("retail_orders")

# Target number of change_lsn ranges for the distributed running maximum.
PREFIX_RANGES = 4096


def distinct_changes(updates: DataFrame, columns=None) -> DataFrame:
    """One row per ``change_lsn``.

    A change delivered twice arrives as an identical copy, so the distinct
    projected rows are the distinct changes; ``distinct`` over the few
    columns needed runs as a hash aggregate on just those columns.
    """
    if columns is None:
        return updates.dropDuplicates(["change_lsn"])
    return updates.select(*columns).distinct()


def with_prior_maximum(changes: DataFrame, ranges: int = PREFIX_RANGES) -> DataFrame:
    """``changes`` with ``prior_max_updated_at``: the latest ``updated_at`` among those of smaller ``change_lsn``.

    The running maximum is computed in two levels so that no single task sees
    the whole feed: the sequence is cut into at most ``ranges`` contiguous
    ranges, each range's maximum is prefix-maximised over the (small, bounded)
    list of ranges, and the running maximum inside a range comes from a window
    partitioned by that range.
    """
    bounds = changes.agg(F.min("change_lsn").alias("lo"), F.max("change_lsn").alias("hi")).first()
    lo, hi = int(bounds["lo"] or 0), int(bounds["hi"] or 0)
    width = max(1, (hi - lo) // ranges + 1)
    ranged = changes.withColumn("__range", ((F.col("change_lsn") - F.lit(lo)) / F.lit(width)).cast("bigint"))

    # Maximum of each range, then the maximum of all earlier ranges (at most `ranges` rows).
    per_range = ranged.groupBy("__range").agg(F.max("updated_at").alias("__range_max"))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_range.select("__range", F.max("__range_max").over(before).alias("__carry"))

    inside = Window.partitionBy("__range").orderBy("change_lsn").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("__local", F.max("updated_at").over(inside))
    joined = local.join(F.broadcast(carried), "__range", "left")
    return joined.select(*changes.columns, F.greatest(F.col("__local"), F.col("__carry")).alias("prior_max_updated_at"))


def late_changes(updates: DataFrame, ranges: int = PREFIX_RANGES) -> DataFrame:
    """Changes whose ``updated_at`` is older than that of some earlier-committed change."""
    changes = distinct_changes(updates, ["change_lsn", "order_id", "updated_at"])
    return (
        with_prior_maximum(changes, ranges)
        .where(F.col("prior_max_updated_at") > F.col("updated_at"))
        .select(
            "change_lsn",
            "order_id",
            "updated_at",
            "prior_max_updated_at",
            seconds_between(F.col("updated_at"), F.col("prior_max_updated_at")).alias("lag_seconds"),
        )
    )


def late_change_report(spark: SparkSession, root: str) -> DataFrame:
    """Order changes an updated_at high-water mark would skip."""
    return late_changes(read_table(spark, root, "order_updates"))


APPLIED_LSN = "_change_lsn"


def merged_orders(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Per order: its latest committed version, with the ``_change_lsn`` it came from.

    ``base`` is the orders snapshot; when it was produced by an earlier merge
    it carries ``_change_lsn`` (null for rows never changed), so a later merge
    of older changes cannot override newer ones. A max over a struct led by
    the change sequence (null, the base row, sorts lowest) picks the version
    in a partial aggregate: merging the same changes again, or batches in any
    order, gives the same rows.
    """
    base_lsn = F.col(APPLIED_LSN) if APPLIED_LSN in base.columns else F.lit(None).cast("bigint")
    base_v = base.select(base_lsn.alias("__lsn"), *ORDER_COLUMNS)
    change_v = updates.select(F.col("change_lsn").alias("__lsn"), *ORDER_COLUMNS)
    versions = base_v.unionByName(change_v)
    others = [c for c in ORDER_COLUMNS if c != "order_id"]
    latest = versions.groupBy("order_id").agg(F.max(F.struct("__lsn", *others)).alias("__v"))
    return latest.select("order_id", *[F.col("__v")[c].alias(c) for c in others], F.col("__v")["__lsn"].alias(APPLIED_LSN))


def merge_into(spark: SparkSession, target: str, updates: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """Upsert ``updates`` into the orders snapshot at ``target`` and record the last change applied.

    The snapshot is initialised from ``base`` when absent. The merged rows
    (with the ``_change_lsn`` each came from) are written beside it and
    swapped in atomically; ``<target>_merge_state`` records the highest
    ``change_lsn`` applied so far, observed while writing. Returns the orders
    with their declared columns.
    """
    current = base
    if files.current_path(spark, target):
        current = files.read_snapshot(spark, target)
    elif files.path_exists(spark, f"{target}_merge_state"):
        raise ValueError(f"changes were merged into {target} before, but its snapshot is gone")
    if current is None:
        raise ValueError("no orders snapshot to merge into and no base given")
    merged = merged_orders(current, updates)
    top = files.snapshot_write(merged, target, metrics={"last_change_lsn": F.max(APPLIED_LSN)})["last_change_lsn"]
    state = spark.createDataFrame(
        [(None if top is None else int(top), _dt.datetime.now(_dt.timezone.utc).isoformat())],
        "last_change_lsn bigint, merged_at_utc string",
    )
    state.coalesce(1).write.mode("errorifexists").json(f"{target}_merge_state/{uuid.uuid4().hex[:12]}")
    return files.read_snapshot(spark, target).select(*ORDER_COLUMNS)


def merge_order_updates(spark: SparkSession, root: str) -> DataFrame:
    """The orders snapshot with the change feed upserted, latest committed version per order."""
    target = f"{run_dir(spark, 'merge_order_updates')}/orders"
    return merge_into(spark, target, read_table(spark, root, "order_updates"), read_table(spark, root, "retail_orders"))


def change_history(base: DataFrame, updates: DataFrame, ranges: int = PREFIX_RANGES) -> DataFrame:
    """Each order's versions: base row first, then distinct changes by change_lsn.

    ``valid_to`` is the next version's ``updated_at``; only the last version is
    current. A window per order would put one very busy order in one task, so
    each order's versions are cut into segments by change_lsn range (at most
    ``ranges`` fixed-width ranges over the feed; the base row is its own
    segment). Versions are numbered inside each (order, segment), offset by
    the sizes of the order's earlier segments, and the last version of a
    segment takes the first time of the order's next segment. Only
    per-segment summaries are windowed by order.
    """
    base_v = base.select("order_id", F.lit(None).cast("bigint").alias("change_lsn"), "status", "total_amount", "updated_at")
    change_v = distinct_changes(updates, ["order_id", "change_lsn", "status", "total_amount", "updated_at"])
    bounds = change_v.agg(F.min("change_lsn").alias("lo"), F.max("change_lsn").alias("hi")).first()
    lo = int(bounds["lo"]) if bounds["lo"] is not None else 0
    hi = int(bounds["hi"]) if bounds["hi"] is not None else 0
    width = max(1, (hi - lo) // ranges + 1)
    segment = F.when(F.col("change_lsn").isNull(), F.lit(-1)).otherwise(((F.col("change_lsn") - F.lit(lo)) / F.lit(width)).cast("bigint"))
    versions = base_v.unionByName(change_v).withColumn("__seg", segment)

    local = Window.partitionBy("order_id", "__seg").orderBy(F.col("change_lsn").asc_nulls_first())
    numbered = versions.select(
        "*",
        F.row_number().over(local).alias("__rn"),
        F.lead("updated_at").over(local).alias("__next_local"),
        F.lead(F.lit(1)).over(local).isNull().alias("__last_local"),
    )
    segments = versions.groupBy("order_id", "__seg").agg(
        F.count(F.lit(1)).alias("__n"),
        F.min_by("updated_at", F.coalesce("change_lsn", F.lit(-(2**63)))).alias("__first_ts"),
    )
    by_order = Window.partitionBy("order_id").orderBy("__seg")
    offsets = segments.select(
        "order_id",
        "__seg",
        F.coalesce(F.sum("__n").over(by_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"),
        F.lead("__first_ts").over(by_order).alias("__next_segment_ts"),
        F.lead(F.lit(1)).over(by_order).isNotNull().alias("__more"),
    )
    joined = numbered.join(offsets, ["order_id", "__seg"])
    return joined.select(
        "order_id",
        (F.col("__rn") + F.col("__offset")).cast("int").alias("version"),
        "change_lsn",
        "status",
        "total_amount",
        F.col("updated_at").alias("valid_from"),
        F.when(F.col("__last_local"), F.col("__next_segment_ts")).otherwise(F.col("__next_local")).alias("valid_to"),
        (F.col("__last_local") & ~F.col("__more")).alias("is_current"),
    )


def order_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Version history of every order with validity intervals and a current flag."""
    return change_history(read_table(spark, root, "retail_orders"), read_table(spark, root, "order_updates"))


def _read_mark(spark: SparkSession, state: str, default: str) -> str:
    path = f"{state}/mark"
    if not files.path_exists(spark, path):
        return default
    saved = spark.read.schema("mark string, previous string, saved_at_utc string").option("recursiveFileLookup", True).json(path)
    rows = saved.orderBy(F.col("saved_at_utc").desc()).limit(1).collect()
    return rows[0]["mark"] if rows else default


def extract_after_mark(spark: SparkSession, updates: DataFrame, state: str, default_mark: str = retail.DEFAULT_ORDER_MARK) -> DataFrame:
    """Extract changes with ``updated_at`` after the saved mark, then advance the mark.

    The extract is written to ``<state>/changes/from=<mark>``: a restart before
    the new mark is saved rewrites the same extract (same folder), never a
    second copy. The new mark is saved only after the extract is written.
    """
    mark = _read_mark(spark, state, default_mark)
    mark_ts = F.to_timestamp_ntz(F.lit(mark))
    extract = updates.where(F.col("updated_at") > mark_ts)
    key = mark.replace(" ", "T").replace(":", "")
    target = f"{state}/changes/from={key}"
    files.snapshot_write(extract, target)
    written = files.read_snapshot(spark, target)
    top = written.agg(F.max("updated_at").alias("m")).first()["m"]
    new_mark = mark if top is None else top.strftime("%Y-%m-%d %H:%M:%S.%f")
    record = {"mark": new_mark, "previous": mark, "saved_at_utc": _dt.datetime.now(_dt.timezone.utc).isoformat()}
    spark.createDataFrame([record]).coalesce(1).write.mode("errorifexists").json(f"{state}/mark/{uuid.uuid4().hex[:12]}")
    return written


def incremental_orders_extract(spark: SparkSession, root: str) -> DataFrame:
    """Order changes newer than the saved high-water mark (a fresh state starts at the default mark)."""
    state = run_dir(spark, "incremental_orders")
    return extract_after_mark(spark, read_table(spark, root, "order_updates"), state)


def payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: total, paid amount, payment rows and balance.

    Payments are aggregated per order first (partial aggregate), then meet
    the orders on the unique order key: one row per key on each side.
    """
    per_order = payments.groupBy("order_id").agg(
        F.sum(F.when(F.col("payment_status") == F.lit("paid"), F.col("amount"))).alias("__paid"),
        F.count(F.lit(1)).alias("__rows"),
    )
    joined = orders.select("order_id", "total_amount").join(per_order, "order_id", "left")
    paid = F.coalesce(F.col("__paid"), F.lit(0)).cast("decimal(24,2)")
    return joined.select(
        "order_id",
        "total_amount",
        paid.alias("paid_amount"),
        F.coalesce(F.col("__rows"), F.lit(0)).cast("bigint").alias("payment_rows"),
        (F.col("total_amount") - paid).cast("decimal(25,2)").alias("balance"),
    )


def order_payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each order's total against the payments recorded as paid."""
    return payment_reconciliation(read_table(spark, root, "retail_orders"), read_table(spark, root, "payments"))


def snapshot_changes(earlier: DataFrame, later: DataFrame, key: str = "order_id") -> DataFrame:
    """What turns one full snapshot of a table into another, for sources that deliver no change feed.

    ``(key, change_type, changed_columns)``, then the later values (null where the
    row is gone). Both snapshots have the same columns and each key once. Nulls
    equal each other.
    """
    values = [c for c in earlier.columns if c != key]
    old, new = F.col("__old"), F.col("__new")
    both = earlier.select(key, F.struct(*values).alias("__old")).join(later.select(key, F.struct(*values).alias("__new")), key, "full")
    differing = F.array_compact(F.array(*[F.when(~old[c].eqNullSafe(new[c]), F.lit(c)) for c in sorted(values)]))
    kind = F.when(old.isNull(), "inserted").when(new.isNull(), "deleted").when(F.size(differing) > 0, "updated")
    changed = F.when(F.col("change_type") == "updated", differing).otherwise(F.array().cast("array<string>"))
    found = both.withColumn("change_type", kind).where(F.col("change_type").isNotNull())
    return found.select(key, "change_type", changed.alias("changed_columns"), *[new[c].alias(c) for c in values])


def apply_snapshot_changes(earlier: DataFrame, changes: DataFrame, key: str = "order_id") -> DataFrame:
    """The later snapshot, from the earlier one and the changes between them."""
    kept = earlier.join(changes.select(key), key, "left_anti").select(earlier.columns)
    return kept.unionByName(changes.where(F.col("change_type") != "deleted").select(earlier.columns))
