"""Carry order changes through the tables that depend on orders, without building these anew.

A night's changes touch few orders. Only those are merged and checked against the
order rules, and daily store sales change by what their new versions add and their
old versions took: counts and sums of exact decimals, so nothing is lost.

Every night writes its tables to a folder of its own, from those of the night
before, and its report last. A night without a report did not finish: it starts
again from the same tables, and comes to the same result.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload import retail
from lakeload.operators import quality
from lakeload.operators.keys import counted
from lakeload.plans.changes import APPLIED_LSN, distinct_changes, with_prior_maximum
from lakeload.plans.checks import operational_rules
from lakeload.plans.gold import MONEY_TOTAL, daily_store_sales
from lakeload.session import read_table, run_dir
from lakeload.sources import files

ORDER_COLUMNS = retail.columns("retail_orders")
FIGURES = {"orders": "bigint", "completed_orders": "bigint", "gross_sales": MONEY_TOTAL, "discounts": MONEY_TOTAL}
REPORT = (
    "run_date date, changes bigint, inserted_orders bigint, updated_orders bigint, "
    "clean_orders bigint, rejected_orders bigint, gross_sales decimal(34,2)"
)


def latest_versions(changes: DataFrame) -> DataFrame:
    """Per order its change of the highest ``change_lsn``, as an order with the ``_change_lsn`` it came from."""
    others = [c for c in ORDER_COLUMNS if c != "order_id"]
    latest = changes.groupBy("order_id").agg(F.max(F.struct("change_lsn", *others)).alias("v"))
    return latest.select("order_id", *[F.col(f"v.{c}") for c in others], F.col("v.change_lsn").alias(APPLIED_LSN))


def sales_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per store and day, what replacing the orders ``old`` by ``new`` adds to each figure of the daily sales.

    Store-days whose figures all stay as they are do not appear.
    """
    taken = daily_store_sales(old).select("store_id", "order_date", *[(-F.col(f)).alias(f) for f in FIGURES])
    both = daily_store_sales(new).unionByName(taken)
    summed = both.groupBy("store_id", "order_date").agg(*[F.sum(f).cast(kind).alias(f) for f, kind in FIGURES.items()])
    return summed.where(" or ".join(f"{f} != 0" for f in FIGURES))


def restated(sales: DataFrame, differences: DataFrame) -> DataFrame:
    """Every store-day of either table, with each figure ``_before`` and ``_after``; a missing store-day counts as zeros."""

    def told(c: str) -> Column:
        return F.coalesce(F.col(f"d.{c}"), F.lit(0))

    same_day = F.col("s.store_id").eqNullSafe(F.col("d.store_id")) & F.col("s.order_date").eqNullSafe(F.col("d.order_date"))
    joined = sales.alias("s").join(differences.alias("d"), same_day, "full")
    is_new = F.col("s.orders").isNull()
    figures = []
    for f, kind in FIGURES.items():
        before = F.coalesce(F.col(f"s.{f}"), F.lit(0))
        figures += [before.cast(kind).alias(f"{f}_before"), (before + told(f)).cast(kind).alias(f"{f}_after")]
    keys = [F.when(is_new, F.col(f"d.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in ("store_id", "order_date")]
    return joined.select(*keys, *figures, F.col("d.orders").isNotNull().alias("is_restated"))


def sales_after(restatement: DataFrame) -> DataFrame:
    """The daily store sales that a restatement leads to; store-days that lost all their orders are gone."""
    return restatement.where(F.col("orders_after") > 0).select("store_id", "order_date", *[F.col(f"{f}_after").alias(f) for f in FIGURES])


def restate_sales(spark: SparkSession, target: str, orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Bring the stored daily store sales of ``orders`` at ``target`` up to date with ``changes``; return what was restated.

    ``orders`` are those that the stored sales were made from. They are read for the
    changed orders only. The restatement is kept beside the sales, as ``<target>_restated``.
    """
    latest = latest_versions(changes)
    changed = latest.select("order_id", F.col(APPLIED_LSN).alias("__lsn"))
    held = orders.join(changed, "order_id", "left_semi")
    if APPLIED_LSN in orders.columns:
        # A change that was merged before, or after a newer one, replaces nothing.
        ahead = held.where(F.col(APPLIED_LSN).isNotNull()).select("order_id", F.col(APPLIED_LSN).alias("__held"))
        latest = latest.join(ahead, "order_id", "left").where(F.col("__held").isNull() | (F.col("__held") < F.col(APPLIED_LSN)))
        held = held.join(latest.select("order_id"), "order_id", "left_semi")
    everything = restated(files.read_snapshot(spark, target), sales_differences(held, latest))
    files.snapshot_write(everything, f"{target}_restated")
    kept = files.read_snapshot(spark, f"{target}_restated")
    files.snapshot_write(sales_after(kept), target)
    return kept.where("is_restated").drop("is_restated")


def gold_sales_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Every store-day whose reported sales change when the order changes are merged, with its figures before and after."""
    orders = read_table(spark, root, "retail_orders")
    target = f"{run_dir(spark, 'sales_restatement')}/daily_store_sales"
    files.snapshot_write(daily_store_sales(orders), target)
    return restate_sales(spark, target, orders, read_table(spark, root, "order_updates"))


def checked_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``orders`` with the ``failed_rules`` of each and whether it is clean."""
    flagged, rules = operational_rules("retail_orders", orders, {"customers": customers}, key_rule=False)
    checked = quality.with_failed_rules(flagged, rules).select(*orders.columns, "failed_rules")
    return checked.withColumn("is_clean", F.size("failed_rules") == 0)


class OrderRefresh:
    """The merged orders, their clean part and quarantine, and daily store sales, kept up to date night by night in ``store``."""

    def __init__(self, spark: SparkSession, store: str, customers: DataFrame):
        self.spark = spark
        self.store = store.rstrip("/")
        self.customers = customers

    def nights(self) -> list[str]:
        """The nights that finished, in order; the first entry is the start."""
        names = files.file_names(self.spark, self.store)
        return [n for n in names if n.startswith("night=") and files.path_exists(self.spark, f"{self.store}/{n}/report")]

    def _read(self, table: str) -> DataFrame:
        return files.read_snapshot(self.spark, f"{self.store}/{self.nights()[-1]}/{table}")

    def _orders(self) -> DataFrame:
        # A folder's name gives text.
        return self._read("orders").withColumn("is_clean", F.col("is_clean").cast("boolean"))

    def merged_orders(self) -> DataFrame:
        """The latest version of every order."""
        return self._orders().select(*ORDER_COLUMNS)

    def clean_orders(self) -> DataFrame:
        """Merged orders that keep every rule."""
        return self._orders().where("is_clean").select(*ORDER_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Merged orders that break a rule, with ``failed_rules``."""
        return self._orders().where("not is_clean").select(*ORDER_COLUMNS, "failed_rules")

    def daily_sales(self) -> DataFrame:
        """Daily store sales over the merged orders."""
        return self._read("sales")

    def _finish(self, night: str, orders: DataFrame, sales: DataFrame, report: tuple) -> None:
        # Clean and rejected orders lie in folders of their own, so that readers of one skip the other.
        counts = files.snapshot_write(orders, f"{night}/orders", partition_by=["is_clean"], metrics={"clean": F.count_if("is_clean")})
        total = files.snapshot_write(sales, f"{night}/sales", metrics={"gross": F.sum("gross_sales")})["gross"]
        row = self.spark.createDataFrame([(*report, counts["clean"], counts["rows"] - counts["clean"], str(total or 0))], REPORT.replace("decimal(34,2)", "string"))
        files.snapshot_write(row.withColumn("gross_sales", F.col("gross_sales").cast("decimal(34,2)")).coalesce(1), f"{night}/report")

    def start(self, orders: DataFrame) -> None:
        """Check all of ``orders`` and sum their sales, unless that was done before."""
        if not self.nights():
            first = checked_orders(orders.withColumn(APPLIED_LSN, F.lit(None).cast("bigint")), self.customers)
            self._finish(f"{self.store}/night=0000-00-00", first, daily_store_sales(orders), (None, 0, 0, 0))

    def refresh(self, run_date: _dt.date, changes: DataFrame) -> None:
        """Apply one night's ``changes``. A night up to the last finished one changes nothing."""
        name = f"night={run_date.isoformat()}"
        if name <= self.nights()[-1]:
            return
        night = f"{self.store}/{name}"
        before = self._orders()
        latest = latest_versions(changes)
        files.snapshot_write(checked_orders(latest, self.customers), f"{night}/changed")
        changed = files.read_snapshot(self.spark, f"{night}/changed")
        # A night changes few of the orders, so the others are not shuffled.
        ids = counted(changed.select("order_id"))
        files.snapshot_write(before.join(ids, "order_id", "left_semi"), f"{night}/replaced")
        replaced = files.read_snapshot(self.spark, f"{night}/replaced")
        orders = before.join(ids, "order_id", "left_anti").unionByName(changed)
        sales = sales_after(restated(self._read("sales"), sales_differences(replaced, changed)))
        updated = replaced.count()
        self._finish(night, orders, sales, (run_date, changes.select("change_lsn").distinct().count(), changed.count() - updated, updated))

    def report(self) -> DataFrame:
        """What each finished night did."""
        paths = [f"{self.store}/{n}/report" for n in self.nights()[1:]]
        return self.spark.read.schema(REPORT).parquet(*paths) if paths else self.spark.createDataFrame([], REPORT)


def by_night(updates: DataFrame) -> DataFrame:
    """Distinct changes with their ``run_date``: the date of the latest ``updated_at`` up to each, so late times do not move it back."""
    dated = with_prior_maximum(distinct_changes(updates))
    return dated.withColumn("run_date", F.to_date(F.greatest("updated_at", "prior_max_updated_at"))).drop("prior_max_updated_at")


def refresh_nights(spark: SparkSession, store: str, orders: DataFrame, updates: DataFrame, customers: DataFrame) -> OrderRefresh:
    """Bring the tables in ``store`` up to date with every night of ``updates`` that they lack."""
    refresh = OrderRefresh(spark, store, customers)
    refresh.start(orders)
    files.snapshot_write(by_night(updates), f"{store}/changes", partition_by=["run_date"])
    changes = files.read_snapshot(spark, f"{store}/changes")
    for (run_date,) in changes.select("run_date").distinct().orderBy("run_date").collect():
        refresh.refresh(run_date, changes.where(F.col("run_date") == run_date))
    return refresh


def nightly_order_refresh(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """What each night of order changes did to the merged, clean and daily sales tables.

    ``store`` keeps the tables between calls; nights that are done there are not done again.
    """
    tables = [read_table(spark, root, name) for name in ("retail_orders", "order_updates", "customers")]
    return refresh_nights(spark, store or run_dir(spark, "nightly_order_refresh"), *tables).report()
