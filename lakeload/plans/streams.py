"""Jobs over the order event stream: streamed tables and batch profiles of deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.time import instant_seconds_between, utc_date
from lakeload.operators.typing import convert
from lakeload.session import read_table, run_dir, table_path
from lakeload.streaming.events import EVENT_COLUMNS, EventStreamJob, first_delivery_rows, read_event_stream

#: Files of the event source that one micro-batch reads at most.
FILES_PER_BATCH = 200


def _run(spark: SparkSession, root: str, job_name: str, **tables) -> EventStreamJob:
    job = EventStreamJob(run_dir(spark, job_name), **tables)
    job.run(read_event_stream(spark, table_path(root, "stream_events"), FILES_PER_BATCH))
    return job


def stream_events_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the event stream exactly once into a raw table with lineage columns."""
    return _run(spark, root, "stream_events_bronze", bronze=True).bronze_table()


def stream_events_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The event stream without redeliveries: each event's first delivery."""
    return _run(spark, root, "stream_events_dedup", dedup=True).dedup_table()


def stream_item_activity_windows(spark: SparkSession, root: str) -> DataFrame:
    """Item additions, removals and net quantity per store and hourly event-time window."""
    return _run(spark, root, "stream_item_activity_windows", windows=True).window_table()


def stream_basket_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running basket totals and checkout state per streamed order."""
    return _run(spark, root, "stream_basket_totals", baskets=True).basket_table()


def silver_stream_events(spark: SparkSession, root: str) -> DataFrame:
    """Clean order events: first deliveries that keep the order-line rules, with the rest quarantined."""
    return _run(spark, root, "silver_stream_events", clean=True).clean_table()


def stream_store_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Item events, net units, net value and late arrivals per store and UTC day, restated when late events arrive."""
    return _run(spark, root, "stream_store_daily_activity", activity=True).activity_table()


def lateness_profile(events: DataFrame) -> DataFrame:
    """Per UTC event day: events and how many arrived over 10 minutes, 1 hour and 1 day late."""
    firsts = first_delivery_rows(events)
    delay = instant_seconds_between(F.col("event_ts"), F.col("arrival_ts"))
    return firsts.select(utc_date(F.col("event_ts")).alias("event_day"), delay.alias("__d")).groupBy("event_day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("__d") > 600).alias("late_10m"),
        F.count_if(F.col("__d") > 3600).alias("late_1h"),
        F.count_if(F.col("__d") > 86400).alias("late_1d"),
        F.max("__d").alias("max_delay_seconds"),
    )


def stream_lateness_profile(spark: SparkSession, root: str) -> DataFrame:
    """How late events arrive, per event day, to choose watermark delays."""
    return lateness_profile(read_table(spark, root, "stream_events"))


def duplicate_deliveries(events: DataFrame) -> DataFrame:
    """Events delivered more than once: deliveries, offset and arrival span, same content.

    Content is every column but stream_offset and arrival_ts; it is the same
    when the smallest and largest content struct per event are equal (nulls
    compare equal), which keeps this a partial aggregate.
    """
    content = F.struct(*[c for c in EVENT_COLUMNS if c not in ("stream_offset", "arrival_ts")])
    per_event = events.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("stream_offset").alias("first_offset"),
        F.max("stream_offset").alias("last_offset"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
        F.min(content).alias("__lo"),
        F.max(content).alias("__hi"),
    )
    return per_event.where(F.col("deliveries") >= 2).select(
        "event_id",
        "deliveries",
        "first_offset",
        "last_offset",
        "first_arrival",
        "last_arrival",
        F.col("__lo").eqNullSafe(F.col("__hi")).alias("same_content"),
    )


def stream_duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Events delivered more than once, with their delivery span and content check."""
    return duplicate_deliveries(read_table(spark, root, "stream_events"))


def enriched_events(events: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Each event's first delivery with its product's category and supplier and its store's city and region.

    Reference attributes are trimmed text; ``known_product`` and
    ``known_store`` say whether the ids matched exactly. ``line_value`` is
    quantity times unit price for item events (null for checkouts or missing
    values); ``event_day`` is the UTC date. The joins are left to adaptive
    execution: a small product table is broadcast once measured, and a hot
    store's partition is split.
    """
    firsts = first_delivery_rows(events)
    prod = products.where(F.col("product_id").isNotNull()).select(
        "product_id",
        convert(F.col("category"), "text")[0].alias("product_category"),
        convert(F.col("supplier_id"), "text")[0].alias("supplier_id"),
        F.lit(True).alias("__known_product"),
    )
    store = stores.where(F.col("store_id").isNotNull()).select(
        "store_id",
        convert(F.col("city"), "text")[0].alias("store_city"),
        convert(F.col("region"), "text")[0].alias("store_region"),
        F.lit(True).alias("__known_store"),
    )
    joined = firsts.join(prod, "product_id", "left").join(store, "store_id", "left")
    item = F.col("event_type").isin("order_item_added", "order_item_removed")
    return joined.select(
        *EVENT_COLUMNS,
        utc_date(F.col("event_ts")).alias("event_day"),
        F.when(item, F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).cast("decimal(25,2)").alias("line_value"),
        "product_category",
        "supplier_id",
        "store_city",
        "store_region",
        F.coalesce(F.col("__known_product"), F.lit(False)).alias("known_product"),
        F.coalesce(F.col("__known_store"), F.lit(False)).alias("known_store"),
    )


def stream_events_enriched(spark: SparkSession, root: str) -> DataFrame:
    """First deliveries of the event stream with product and store attributes, for event-level reporting."""
    return enriched_events(
        read_table(spark, root, "stream_events"), read_table(spark, root, "products"), read_table(spark, root, "stores")
    )
