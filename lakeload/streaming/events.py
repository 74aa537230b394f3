"""The order event stream: raw ingestion, first-delivery deduplication, item windows and baskets.

One Structured Streaming query reads the event source in micro-batches and,
in ``foreachBatch``, feeds every enabled output table. Exactly-once output
rests on two facts:

* the streaming checkpoint replays a failed micro-batch with the same
  ``batch_id`` and the same input rows, and
* every output of a batch is written to a staging folder and renamed to
  ``<table>/batch_id=<n>`` only when complete; a replayed batch whose output
  already exists leaves it as it is.

So a restart resumes after the last committed batch, and no batch is ever
written twice or skipped.

Deduplication keeps, per ``event_id``, the delivery with the smallest
``stream_offset``. Inside a batch this is a grouped minimum; across batches
a first delivery is looked up among earlier batches' first deliveries that
arrived within the redelivery horizon (a redelivery follows its first delivery
by at most the horizon). Files may be read out of order: a delivery with a
smaller offset than the one stored before is stored too and takes its place when
the table is read.

Windows, baskets and daily activity are totals by UTC day of the event. A batch
adds nothing to earlier totals: it makes the days that it touches anew, from the
first deliveries of those days, and the newest version of a day counts. So events
may be days late, and a delivery that is replaced leaves no trace, neither on its
own day nor on the one that it had.

Work per batch stays bounded as the stream grows: every batch leaves an empty
marker file named after its latest arrival time, so the redelivery lookup reads
only the batches inside the horizon, and first deliveries are stored by day.
"""

from __future__ import annotations

import datetime as _dt
import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload import retail
from lakeload.functions import rules as R
from lakeload.functions.time import instant_seconds_between, utc_date
from lakeload.operators.lineage import add_lineage
from lakeload.sources import files

EVENT_COLUMNS = retail.columns("stream_events")
EVENT_SCHEMA = retail.ddl("stream_events")
REDELIVERY_HORIZON = _dt.timedelta(minutes=10)
BATCH = "batch_id"
DAY = "event_day"
#: Of a first delivery that replaces one from an earlier batch: that one's offset and day.
REPLACED = ("replaced_offset", "replaced_day")
FIRSTS_SCHEMA = f"{EVENT_SCHEMA}, replaced_offset bigint, replaced_day date, event_day date, batch_id int"

ADDED = "order_item_added"
REMOVED = "order_item_removed"
CHECKOUT = "checkout_completed"


def read_event_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The event source as a stream; every file is read, however old it is.

    ``source`` is a folder of Parquet files or a single Parquet file.
    """
    # By default, files over a week older than the newest one would be skipped.
    reader = spark.readStream.schema(EVENT_SCHEMA).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(source)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        parent, name = posixpath.split(source.rstrip("/"))
        stream = reader.option("pathGlobFilter", name).parquet(parent)
    else:
        stream = reader.parquet(source)
    # Folder names such as part=0 would add partition columns; keep the event columns only.
    return stream.select(*EVENT_COLUMNS)


def _batch_path(table: str, batch_id: int) -> str:
    return f"{table}/{BATCH}={batch_id}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def _batch_ids(spark: SparkSession, table: str) -> list[int]:
    prefix = f"{BATCH}="
    return sorted(int(n[len(prefix):]) for n in _list_names(spark, table) if n.startswith(prefix) and n[len(prefix):].isdigit())


def _mark(spark: SparkSession, path: str) -> None:
    """Leave an empty file, unless it is there."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        fs.create(p, True).close()


def _mark_arrivals(spark: SparkSession, table: str, batch_id: int, latest) -> None:
    """Leave an empty marker ``<batch>_<latest arrival in microseconds>`` for the horizon lookup."""
    micros = -1 if latest is None else int(latest.timestamp() * 1_000_000)
    _mark(spark, f"{table}/_arrivals/{batch_id}_{micros}")


def _batches_since(spark: SparkSession, table: str, before: int, threshold) -> list[int]:
    """Earlier batches whose latest arrival is at or after ``threshold``.

    Deliveries arrive in batch order, so these are the newest batches; a batch
    without a marker (written before markers existed) is always included.
    """
    latest = {}
    for name in _list_names(spark, f"{table}/_arrivals"):
        b, _, micros = name.partition("_")
        if b.isdigit() and micros.lstrip("-").isdigit():
            latest[int(b)] = int(micros)
    cut = int(threshold.timestamp() * 1_000_000)
    return [b for b in _batch_ids(spark, table) if b < before and (b not in latest or latest[b] >= cut)]


def _write_batch(df: DataFrame, table: str, batch_id: int, by_day: str | None = None) -> DataFrame:
    """Write one batch's rows to ``table`` once; a replay finds them there and keeps them."""
    spark = df.sparkSession
    target = _batch_path(table, batch_id)
    if not files.path_exists(spark, target):
        staging = f"{table}/_staging/{batch_id}-{os.urandom(6).hex()}"
        files.write_table(df, staging, partition_by=[by_day] if by_day else None)
        files.replace_atomically(spark, staging, target)
    # Folders of days hold no file if there are no rows.
    return spark.read.schema(df.schema).parquet(target)


def first_deliveries(batch: DataFrame, earlier_firsts, horizon: _dt.timedelta = REDELIVERY_HORIZON, low=None) -> DataFrame:
    """The batch's first deliveries: smallest offset per event, and smaller than in earlier batches.

    Those of events that an earlier batch had already tell which delivery they replace.

    ``earlier_firsts`` is a frame of earlier first deliveries, or a function
    of the horizon's lower bound that returns one. ``low`` is the batch's
    earliest arrival when already known.
    """
    firsts = first_delivery_rows(batch)
    if low is None:
        low = batch.agg(F.min("arrival_ts")).first()[0]
    if low is None:
        return firsts.select("*", F.lit(None).cast("bigint").alias(REPLACED[0]), F.lit(None).cast("date").alias(REPLACED[1])).limit(0)
    threshold = low - horizon
    earlier = earlier_firsts(threshold) if callable(earlier_firsts) else earlier_firsts
    recent = earlier.where(F.col("arrival_ts") >= F.lit(threshold)).groupBy("event_id").agg(
        F.min(F.struct("stream_offset", utc_date(F.col("event_ts")).alias("day"))).alias("__seen")
    )
    fresh = firsts.join(recent, "event_id", "left").where(F.col("__seen").isNull() | (F.col("stream_offset") < F.col("__seen.stream_offset")))
    return fresh.select(*EVENT_COLUMNS, F.col("__seen.stream_offset").alias(REPLACED[0]), F.col("__seen.day").alias(REPLACED[1]))


def first_delivery_rows(events: DataFrame) -> DataFrame:
    """Per event_id, its delivery with the smallest stream_offset (a partial aggregate)."""
    best = events.groupBy("event_id").agg(F.min_by(F.struct(*EVENT_COLUMNS), F.col("stream_offset")).alias("__e"))
    return best.select("__e.*")


def window_deltas(firsts: DataFrame) -> DataFrame:
    """Per store and hourly event-time window: added and removed events and net quantity."""
    items = firsts.where(F.col("event_type").isin(ADDED, REMOVED))
    added = F.col("event_type") == F.lit(ADDED)
    removed = F.col("event_type") == F.lit(REMOVED)
    signed = F.when(added, F.col("quantity")).when(removed, -F.col("quantity"))
    return items.groupBy("store_id", F.window("event_ts", "1 hour").alias("__w")).agg(
        F.count_if(added).alias("added_events"),
        F.count_if(removed).alias("removed_events"),
        F.coalesce(F.sum(signed.cast("bigint")), F.lit(0)).cast("bigint").alias("net_quantity"),
    ).select(
        "store_id",
        F.col("__w.start").alias("window_start"),
        F.col("__w.end").alias("window_end"),
        "added_events",
        "removed_events",
        "net_quantity",
    )


def basket_deltas(firsts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per order, and the columns ``by``: item events added and removed, net quantity and value, checkout, last event time."""
    added = F.col("event_type") == F.lit(ADDED)
    removed = F.col("event_type") == F.lit(REMOVED)
    sign = F.when(added, F.lit(1)).when(removed, F.lit(-1))
    value = (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")) * sign
    return firsts.groupBy("order_id", *by).agg(
        F.count_if(added).alias("items_added"),
        F.count_if(removed).alias("items_removed"),
        F.coalesce(F.sum((F.col("quantity") * sign).cast("bigint")), F.lit(0)).cast("bigint").alias("net_quantity"),
        F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,2)").alias("net_value"),
        F.bool_or(F.col("event_type") == F.lit(CHECKOUT)).alias("checked_out"),
        F.max("event_ts").alias("last_event_ts"),
    )


def basket_totals(parts: DataFrame) -> DataFrame:
    """Whole baskets from parts of them, such as those of single days."""
    sums = {"items_added": "bigint", "items_removed": "bigint", "net_quantity": "bigint", "net_value": "decimal(38,2)"}
    return parts.groupBy("order_id").agg(
        *[F.sum(c).cast(kind).alias(c) for c, kind in sums.items()],
        F.bool_or("checked_out").alias("checked_out"),
        F.max("last_event_ts").alias("last_event_ts"),
    )


def daily_activity(firsts: DataFrame) -> DataFrame:
    """Per store and UTC day: item events, net units and value, and how many events came over 10 minutes, an hour and a day late."""
    sign = F.when(F.col("event_type") == ADDED, 1).otherwise(-1)
    delay = instant_seconds_between(F.col("event_ts"), F.col("arrival_ts"))
    value = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price") * sign
    items = firsts.where(F.col("event_type").isin(ADDED, REMOVED))
    return items.groupBy("store_id", utc_date(F.col("event_ts")).alias(DAY)).agg(
        F.count(F.lit(1)).alias("item_events"),
        F.coalesce(F.sum((F.col("quantity") * sign).cast("bigint")), F.lit(0)).cast("bigint").alias("net_units"),
        F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,2)").alias("net_value"),
        *[F.count_if(delay > seconds).alias(name) for name, seconds in (("late_10m", 600), ("late_1h", 3600), ("late_1d", 86400))],
    )


def _item_rule(name: str, holds: str) -> R.Rule:
    """A rule for item events only; a missing value breaks it."""
    return R.Rule(name, f"event_type IN ('{ADDED}', '{REMOVED}') AND NOT coalesce({holds}, false)")


#: What a clean event must keep. Ids are not looked up, and late events are as good as others.
EVENT_RULES = [
    *[R.not_null(c) for c in ("order_id", "customer_id", "store_id", "currency_code")],
    R.fixed_text("currency_code", retail.HOME_CURRENCY, "currency_code_home"),
    R.allowed("event_type", (ADDED, REMOVED, CHECKOUT)),
    _item_rule("product_id_of_item", "product_id IS NOT NULL"),
    _item_rule("quantity_of_item", "quantity > 0"),
    _item_rule("unit_price_of_item", "unit_price >= 0"),
]

#: Tables of totals by day: what makes them from first deliveries, and the day that each row belongs to.
DAY_TOTALS = {
    "windows": (window_deltas, lambda: utc_date(F.col("window_start"))),
    "baskets": (lambda firsts: basket_deltas(firsts.withColumn(DAY, utc_date(F.col("event_ts"))), (DAY,)), lambda: F.col(DAY)),
    "activity": (daily_activity, lambda: F.col(DAY)),
}
#: Names the folders of single days.
OF_DAY = "of_day"


class EventStreamJob:
    """Tables fed by the event stream under ``out``: ``bronze``, ``firsts``, ``clean`` and ``quarantine``, and totals by day.

    The totals are ``windows``, ``baskets`` and ``activity``. Each table is kept only if it is asked for.
    """

    def __init__(self, out: str, bronze: bool = False, dedup: bool = False, windows: bool = False, baskets: bool = False,
                 activity: bool = False, clean: bool = False, horizon: _dt.timedelta = REDELIVERY_HORIZON):
        self.out = out.rstrip("/")
        self.bronze = bronze
        self.clean = clean
        self.totals = [name for name, kept in (("windows", windows), ("baskets", baskets), ("activity", activity)) if kept]
        self.dedup = dedup or clean or bool(self.totals)
        self.horizon = horizon

    def table(self, name: str) -> str:
        return f"{self.out}/{name}"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Feed one micro-batch to every enabled table (the batch is read from the source once)."""
        batch = batch.persist()
        try:
            self._process(batch, batch_id)
        finally:
            batch.unpersist()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.bronze:
            stamped = add_lineage(batch, retail.STREAM_SYSTEM, retail.STREAM_OBJECT)
            _write_batch(stamped, self.table("bronze"), batch_id)
        if not self.dedup:
            return
        firsts_table = self.table("firsts")
        if files.path_exists(spark, _batch_path(firsts_table, batch_id)):
            firsts = spark.read.schema(FIRSTS_SCHEMA).parquet(_batch_path(firsts_table, batch_id))
        else:

            def earlier(threshold):
                return self._firsts(spark, _batches_since(spark, firsts_table, batch_id, threshold)).select(*EVENT_COLUMNS)

            span = batch.agg(F.min("arrival_ts").alias("lo"), F.max("arrival_ts").alias("hi")).first()
            new = first_deliveries(batch, earlier, self.horizon, span["lo"])
            firsts = _write_batch(new.withColumn(DAY, utc_date(F.col("event_ts"))), firsts_table, batch_id, by_day=DAY)
            _mark_arrivals(spark, firsts_table, batch_id, span["hi"])
        if self.clean:
            checked = firsts.select(*EVENT_COLUMNS, R.failed_rule_names(EVENT_RULES).alias("failed_rules"))
            _write_batch(checked.where(F.size("failed_rules") == 0).select(*EVENT_COLUMNS), self.table("clean"), batch_id)
            _write_batch(checked.where(F.size("failed_rules") > 0), self.table("quarantine"), batch_id)
        if self.totals:
            # A day or so in a steady stream; one value per day that the batch touches.
            days = firsts.select(F.explode(F.array(DAY, REPLACED[1])).alias("day")).where("day is not null").distinct()
            touched = sorted(r["day"] for r in days.collect())
            for name in self.totals:
                self._restate(spark, name, touched, batch_id)

    def _firsts(self, spark: SparkSession, batch_ids: list[int] | None = None) -> DataFrame:
        """First deliveries of some batches, or of all."""
        table = self.table("firsts")
        paths = [_batch_path(table, b) for b in (_batch_ids(spark, table) if batch_ids is None else batch_ids)]
        if not paths:
            return spark.createDataFrame([], FIRSTS_SCHEMA)
        return spark.read.schema(FIRSTS_SCHEMA).option("basePath", table).parquet(*paths)

    def _without_replaced(self, events: DataFrame, firsts: DataFrame) -> DataFrame:
        """``events`` but for those deliveries that a later batch replaced."""
        replaced = firsts.where(F.col(REPLACED[0]).isNotNull()).select("event_id", F.col(REPLACED[0]).alias("stream_offset"))
        return events.join(replaced, ["event_id", "stream_offset"], "left_anti").select(*events.columns)

    def _restate(self, spark: SparkSession, name: str, days: list[_dt.date], batch_id: int) -> None:
        """Make the totals of some days anew, as of this batch."""
        make, day = DAY_TOTALS[name]
        firsts = self._firsts(spark, [b for b in _batch_ids(spark, self.table("firsts")) if b <= batch_id])
        of_days = self._without_replaced(firsts.where(F.col(DAY).isin(days)), firsts)
        _write_batch(make(of_days.select(*EVENT_COLUMNS)).withColumn(OF_DAY, day()), self.table(name), batch_id, by_day=OF_DAY)
        # A day can lose all its events, so its folder alone does not tell that it was made anew.
        for each in days:
            _mark(spark, f"{self.table(name)}/_days/{each}_{batch_id}")

    def run(self, stream: DataFrame, checkpoint: str | None = None) -> None:
        """Drain everything available now, then stop; a later run resumes from the checkpoint."""
        query = (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint or self.table("_checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def read(self, name: str) -> DataFrame:
        spark = SparkSession.getActiveSession()
        path = self.table(name)
        if not files.path_exists(spark, path):
            return None
        return spark.read.option("basePath", path).parquet(path)

    def _totals(self, name: str) -> DataFrame:
        """The newest version of every day."""
        spark = SparkSession.getActiveSession()
        table = self.table(name)
        newest: dict[str, int] = {}
        for mark in _list_names(spark, f"{table}/_days"):
            day, _, batch_id = mark.partition("_")
            newest[day] = max(int(batch_id), newest.get(day, 0))
        held = {b: set(_list_names(spark, _batch_path(table, b))) for b in set(newest.values())}
        paths = [f"{_batch_path(table, b)}/{OF_DAY}={day}" for day, b in sorted(newest.items()) if f"{OF_DAY}={day}" in held[b]]
        if not paths:
            return DAY_TOTALS[name][0](spark.createDataFrame([], EVENT_SCHEMA))
        return spark.read.parquet(*paths)

    def bronze_table(self) -> DataFrame:
        return self.read("bronze").drop(BATCH)

    def dedup_table(self) -> DataFrame:
        return first_delivery_rows(self._firsts(SparkSession.getActiveSession()))

    def clean_table(self) -> DataFrame:
        """Valid first deliveries."""
        return self._without_replaced(self.read("clean").select(*EVENT_COLUMNS), self._firsts(SparkSession.getActiveSession()))

    def quarantine_table(self) -> DataFrame:
        """First deliveries that break a rule, with the names of ``failed_rules``."""
        kept = self.read("quarantine").select(*EVENT_COLUMNS, "failed_rules")
        return self._without_replaced(kept, self._firsts(SparkSession.getActiveSession()))

    def window_table(self) -> DataFrame:
        return self._totals("windows")

    def basket_table(self) -> DataFrame:
        return basket_totals(self._totals("baskets"))

    def activity_table(self) -> DataFrame:
        return self._totals("activity")
