"""Weather landing: requests, fetches, per-run fallback, landing files and clean weather.

A fetch run is a set of API responses, one per store, for one date range. A run
lands its API rows only when every response of the run is usable; otherwise the
whole run falls back to the supplied sample, so a landed run never mixes
sources. Each run is validated (non-empty, unique on store and date, all fields
present) before it is written, and its landing folder is swapped in atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload import retail
from lakeload.operators import weather
from lakeload.operators.lineage import stamp_extraction, tag_source
from lakeload.session import read_table, run_dir, shared_dir
from lakeload.sources import files, http

# Fields of a landed observation record, as written to JSON Lines.
LANDING_SCHEMA = (
    "run_id string, store_id string, observed_date string, temperature_c double, rainfall_mm double, "
    "humidity_pct double, wind_speed_kmh double, weather_code bigint, source string, _extraction_ts string"
)
LANDED_COLUMNS = ["run_id"] + weather.OBSERVATION_COLUMNS + ["source"]


def _fallback_for_runs(fallback: DataFrame, runs: DataFrame) -> DataFrame:
    """Fallback rows inside each run's date range (bounds inclusive, compared as ISO text).

    Rows meet runs by month, so that the join has a key; a run whose range is
    reversed or is no range of dates gets none.
    """
    first, last = (F.trunc(F.try_to_date(F.col(c), "yyyy-MM-dd"), "month") for c in ("__start", "__end"))
    months = F.when(first <= last, F.sequence(first, last, F.expr("interval 1 month")))
    by_month = runs.withColumn("__month", F.explode(months)).withColumn("__month", F.date_format("__month", "yyyy-MM"))
    met = fallback.withColumn("__month", F.substring("observed_date", 1, 7)).join(by_month, "__month")
    return weather.date_range_filter(met, "observed_date", F.col("__start"), F.col("__end"))


MODES = ("auto", "api", "fallback")


def landed_rows(responses: DataFrame, fallback: DataFrame, mode: str = "auto", collapse_copies: bool = False) -> DataFrame:
    """The validated rows each fetch run lands, with ``run_id``.

    ``auto``: API rows for runs whose responses are all usable; for any other
    run, every fallback row in its date range, coerced to numbers, so a run
    never mixes sources. ``api``: every run must be usable, else the job
    fails. ``fallback``: every run takes the supplied sample. A run with no
    rows or with a repeated (store_id, observed_date) lands nothing.

    Responses are read and parsed once, and rows made once: both are stored as
    checkpoints in the shared folder for the steps that follow.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    shared_dir(responses.sparkSession)
    parsed = weather.with_daily(responses).drop("body", "error").checkpoint()
    runs = weather.run_windows(parsed)
    if mode == "fallback":
        runs = runs.withColumn("api_ok", F.lit(False))
    elif mode == "api":
        failed = [r["run_id"] for r in runs.where(~F.col("api_ok")).select("run_id").collect()]
        if failed:
            raise ValueError(f"weather API responses unusable for runs: {sorted(failed)}")
    api_runs = runs.where("api_ok").select("run_id")
    api_rows = tag_source(
        weather.explode_daily(parsed.join(api_runs, "run_id", "left_semi"), ["run_id", "store_id"]).drop("day_index"),
        retail.API_SOURCE,
    )
    fb_runs = runs.where(~F.col("api_ok")).select("run_id", F.col("start_date").alias("__start"), F.col("end_date").alias("__end"))
    in_range = _fallback_for_runs(fallback.distinct() if collapse_copies else fallback, fb_runs)
    fb_rows = in_range.select("run_id", *[c for c in retail.columns("weather_fallback") if c != "source"])
    fb_landed = tag_source(weather.coerce_measures(fb_rows, keep=["run_id"]), retail.FALLBACK_SOURCE)
    rows = api_rows.select(*LANDED_COLUMNS).unionByName(fb_landed.select(*LANDED_COLUMNS)).checkpoint()
    per_key = rows.groupBy("run_id", "store_id", "observed_date").agg(F.count(F.lit(1)).alias("__n"))
    valid_runs = per_key.groupBy("run_id").agg(F.max("__n").alias("__max")).where(F.col("__max") == 1).select("run_id")
    return rows.join(valid_runs, "run_id", "left_semi")


def check_fields(df: DataFrame) -> None:
    """Every landed record carries all eight observation fields."""
    missing = sorted(set(weather.OBSERVATION_COLUMNS + ["source"]) - set(df.columns))
    if missing:
        raise ValueError(f"landed weather records lack fields: {missing}")


def land(spark: SparkSession, responses: DataFrame, fallback: DataFrame, landing_root: str, mode: str = "auto",
         collapse_copies: bool = False) -> DataFrame:
    """Land every valid run as JSON Lines under ``landing_root/<run_id>`` and read the landing back.

    Null fields are written, each run gets one ``_extraction_ts`` (ISO-8601
    UTC), and each run folder replaces its previous landing atomically. Runs
    that fail validation write nothing and leave their previous landing intact.
    """
    rows = landed_rows(responses, fallback, mode, collapse_copies)
    check_fields(rows)
    staged = stamp_extraction(rows).withColumn("__run", F.col("run_id"))
    staging = files.staging_path(landing_root)
    staged.write.mode("errorifexists").partitionBy("__run").option("ignoreNullFields", False).json(staging)
    for folder, run_folder in _partition_folders(spark, staging, "__run"):
        files.replace_atomically(spark, f"{staging}/{folder}", f"{landing_root}/{run_folder}")
    return read_landing(spark, landing_root)


def _partition_folders(spark: SparkSession, path: str, column: str) -> list[tuple[str, str]]:
    """``(partition folder, run folder)``: each ``column=<value>`` folder and its value as written (path-escaped)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = f"{column}="
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.append((name, name[len(prefix):]))
    return sorted(out)


def landing_paths(spark: SparkSession, landing_root: str) -> list[str]:
    """The current folder of each run under ``landing_root``; a run whose swap was interrupted keeps its last one."""
    if not files.path_exists(spark, landing_root):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(landing_root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = files.displaced(spark, landing_root.rstrip("/"))
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and not name.startswith((".", "_")):
            out[name] = f"{landing_root.rstrip('/')}/{name}"
    return sorted(out.values())


def read_landing(spark: SparkSession, landing_root: str, schema: str = LANDING_SCHEMA) -> DataFrame:
    """All landed runs under ``landing_root`` (an empty frame when nothing has landed)."""
    paths = landing_paths(spark, landing_root)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(paths)


def land_weather(spark: SparkSession, root: str, landing_root: str | None = None) -> DataFrame:
    """Land the raw weather tables under ``root``; returns the landing with ``_extraction_ts``."""
    landing_root = landing_root or run_dir(spark, "weather_landing")
    return land(spark, read_table(spark, root, "weather_responses"), read_table(spark, root, "weather_fallback"), landing_root)


def land_observations(spark: SparkSession, root: str) -> DataFrame:
    """Validated daily store observations of each fetch run, falling back per run."""
    return land_weather(spark, root).select(*LANDED_COLUMNS)


def landing_summary_of(landed: DataFrame) -> DataFrame:
    """Per landed run: rows, sorted sources, distinct keys, stores and date span."""
    return landed.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.count_distinct(F.struct("store_id", "observed_date")).alias("distinct_keys"),
        F.count_distinct("store_id").alias("stores"),
        F.min("observed_date").alias("first_date"),
        F.max("observed_date").alias("last_date"),
    )


def landing_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary of each run landed from the raw weather tables."""
    return landing_summary_of(land_weather(spark, root))


def latest_observations(landed: DataFrame, responses: DataFrame) -> DataFrame:
    """One typed observation per store and day, the most recently requested run winning.

    A run's request time is its latest ``requested_at``. The pick is a max over
    a struct led by the request time: a partial aggregate, so one hot store
    costs no more than any other.
    """
    run_time = responses.groupBy("run_id").agg(F.max("requested_at").alias("__requested"))
    keyed = landed.join(run_time, "run_id", "left").withColumn("__date", F.try_to_date(F.col("observed_date"), "yyyy-MM-dd"))
    measures = ["temperature_c", "rainfall_mm", "humidity_pct", "wind_speed_kmh", "weather_code", "source"]
    best = keyed.groupBy("store_id", "__date").agg(F.max(F.struct("__requested", "run_id", *measures)).alias("__w"))
    return best.select(
        "store_id",
        F.col("__date").alias("observed_date"),
        *[F.col("__w")[m].alias(m) for m in measures],
        F.col("__w")["run_id"].alias("run_id"),
    )


def silver_weather(spark: SparkSession, root: str) -> DataFrame:
    """Clean weather: one observation per store and day across all landed runs; written as a table."""
    out = run_dir(spark, "silver_weather")
    landed = land_weather(spark, root, f"{out}/landing")
    clean = latest_observations(landed, read_table(spark, root, "weather_responses"))
    files.write_table(clean, f"{out}/weather")
    return files.read_snapshot(spark, f"{out}/weather")


def coverage_gaps(stores: DataFrame, fallback: DataFrame, start: str, end: str) -> DataFrame:
    """Store-days of ``[start, end]`` that the weather sample does not cover.

    The grid is generated per store with ``sequence`` (no join), then the
    covered pairs are removed with an anti join on (store_id, date text).
    """
    weather.check_date_range(start, end)
    grid = (
        stores.select("store_id")
        .where(F.col("store_id").isNotNull())
        .distinct()
        .select("store_id", F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("observed_date"))
        .withColumn("__day", F.date_format("observed_date", "yyyy-MM-dd"))
    )
    covered = fallback.select("store_id", F.col("observed_date").alias("__day")).distinct()
    return grid.join(covered, ["store_id", "__day"], "left_anti").select("store_id", "observed_date")


def weather_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Store-days of the weather period missing from the supplied weather sample."""
    return coverage_gaps(
        read_table(spark, root, "stores"), read_table(spark, root, "weather_fallback"), retail.WEATHER_START, retail.WEATHER_END
    )


def unnest_daily(spark: SparkSession, root: str) -> DataFrame:
    """Every well-formed weather response as one row per store and day."""
    return weather.unnest_daily(read_table(spark, root, "weather_responses"))


def required_fields_check(spark: SparkSession, root: str) -> DataFrame:
    """Missing daily fields and short measure arrays of every response body."""
    return weather.required_fields_report(read_table(spark, root, "weather_responses"))


def build_requests(spark: SparkSession, root: str, base_url: str = retail.WEATHER_API_URL,
                   start: str = retail.WEATHER_START, end: str = retail.WEATHER_END) -> DataFrame:
    """One weather request URL per store location."""
    return weather.build_requests(read_table(spark, root, "stores"), base_url, start, end)


def http_fetch(spark: SparkSession, root: str, fetcher=None, start: str = retail.WEATHER_START,
               end: str = retail.WEATHER_END) -> DataFrame:
    """Request daily weather for every store, one request per store; bodies and errors are kept.

    The responses are written once to the shared folder and read back, so
    later steps and task retries never repeat a request.
    """
    requests = weather.build_requests(read_table(spark, root, "stores"), retail.WEATHER_API_URL, start, end)
    fetched = http.fetch(requests, fetcher or http.urllib_fetcher(timeout=30.0))
    out = f"{run_dir(spark, 'http_fetch')}/responses"
    files.write_table(fetched, out)
    return files.read_snapshot(spark, out)


def fetch_weather_run(spark: SparkSession, stores: DataFrame, run_id: str, out: str, fetcher=None,
                      start: str = retail.WEATHER_START, end: str = retail.WEATHER_END,
                      base_url: str = retail.WEATHER_API_URL) -> DataFrame:
    """Fetch one weather run for every store and store the responses under ``out``.

    The result has the columns of the raw weather responses (run_id, store_id,
    requested_at, start_date, end_date, http_status, body, error), so it can be
    landed with :func:`land` like any stored run. Responses are written once
    and read back, so landing them never repeats a request.
    """
    weather.check_date_range(start, end)
    requests = weather.build_requests(stores, base_url, start, end)
    fetched = http.fetch(requests, fetcher or http.urllib_fetcher(timeout=30.0))
    responses = fetched.select(
        F.lit(run_id).alias("run_id"),
        "store_id",
        F.current_timestamp().alias("requested_at"),
        F.lit(start).alias("start_date"),
        F.lit(end).alias("end_date"),
        "http_status",
        "body",
        "error",
    )
    files.write_table(responses, out)
    return files.read_snapshot(spark, out)
