"""Daily weather: request URLs, response unnesting, checks and fallback coercion.

A weather response is a JSON object whose ``daily`` member holds parallel
arrays, one per field, indexed by the ``time`` array. Bodies are parsed once
with ``from_json`` and unnested with ``posexplode``; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload import retail
from lakeload.functions.text import form_encode

# Parse schema of the ``daily`` object: the date array and the five measures.
DAILY_SCHEMA = (
    "time array<string>, temperature_2m_mean array<double>, precipitation_sum array<double>, "
    "relative_humidity_2m_mean array<double>, wind_speed_10m_max array<double>, weather_code array<bigint>"
)
REQUIRED_FIELDS = ("time",) + retail.DAILY_FIELDS

OBSERVATION_COLUMNS = [
    "store_id",
    "observed_date",
    "temperature_c",
    "rainfall_mm",
    "humidity_pct",
    "wind_speed_kmh",
    "weather_code",
]


def check_date_range(start: str, end: str) -> None:
    """Reject a range whose start is after its end (ISO dates compare as text)."""
    if start > end:
        raise ValueError(f"start date {start} is after end date {end}")


def build_requests(stores: DataFrame, base_url: str, start: str, end: str) -> DataFrame:
    """``(store_id, url)``: one daily-weather request per store location.

    The query string is form encoded from the coordinates as stored, the date
    range, the daily fields and the time zone, in that order.
    """
    check_date_range(start, end)
    params = [
        ("latitude", F.col("latitude")),
        ("longitude", F.col("longitude")),
        ("start_date", F.lit(start)),
        ("end_date", F.lit(end)),
        ("daily", F.lit(",".join(retail.DAILY_FIELDS))),
        ("timezone", F.lit(retail.WEATHER_TIMEZONE)),
    ]
    query = F.concat_ws("&", *[F.concat(F.lit(f"{k}="), form_encode(v)) for k, v in params])
    return stores.select("store_id", F.concat(F.lit(base_url + "?"), query).alias("url"))


def parse_daily(body: Column) -> Column:
    """The ``daily`` member of a response body as a struct of arrays."""
    return F.from_json(F.get_json_object(body, "$.daily"), DAILY_SCHEMA)


def usable(daily: Column, status: Column, error: Column, body: Column) -> Column:
    """A response is usable when it succeeded and every measure covers every date."""
    n = F.size(daily["time"])
    ok = body.isNotNull() & (F.coalesce(status, F.lit(-1)) == 200) & error.isNull()
    ok = ok & daily.isNotNull() & daily["time"].isNotNull() & (n > 0)
    for field in retail.DAILY_FIELDS:
        ok = ok & daily[field].isNotNull() & (F.size(daily[field]) >= n)
    return F.coalesce(ok, F.lit(False))


def with_daily(responses: DataFrame) -> DataFrame:
    """Responses with the parsed ``__daily`` struct and the ``__usable`` flag."""
    parsed = responses.withColumn("__daily", parse_daily(F.col("body")))
    return parsed.withColumn("__usable", usable(F.col("__daily"), F.col("http_status"), F.col("error"), F.col("body")))


def explode_daily(parsed: DataFrame, keep) -> DataFrame:
    """One row per date of each parsed response, measures looked up by position."""
    d = F.col("__daily")
    exploded = parsed.select(*keep, "__daily", F.posexplode(d["time"]).alias("day_index", "observed_date"))
    i = F.col("day_index")
    return exploded.select(
        *keep,
        i.cast("int").alias("day_index"),
        "observed_date",
        F.get(d["temperature_2m_mean"], i).alias("temperature_c"),
        F.get(d["precipitation_sum"], i).alias("rainfall_mm"),
        F.get(d["relative_humidity_2m_mean"], i).alias("humidity_pct"),
        F.get(d["wind_speed_10m_max"], i).alias("wind_speed_kmh"),
        F.get(d["weather_code"], i).alias("weather_code"),
    )


def unnest_daily(responses: DataFrame) -> DataFrame:
    """Every usable response as one row per store and day; unusable ones give nothing."""
    parsed = with_daily(responses).where(F.col("__usable"))
    return explode_daily(parsed, ["run_id", "store_id"])


def required_fields_report(responses: DataFrame) -> DataFrame:
    """Per response with a body: missing daily fields, measures shorter than time, days, passed.

    A field is missing when its key is absent; a key holding null passes.
    """
    daily_text = F.get_json_object(F.col("body"), "$.daily")
    with_keys = responses.where(F.col("body").isNotNull()).select(
        "run_id",
        "store_id",
        F.coalesce(F.json_object_keys(daily_text), F.array().cast("array<string>")).alias("__keys"),
        F.from_json(daily_text, ", ".join(f"`{f}` array<string>" for f in REQUIRED_FIELDS)).alias("__d"),
    )
    days = F.coalesce(F.size(F.col("__d")["time"]), F.lit(0))
    days = F.when(days < 0, 0).otherwise(days)
    required = F.array(*[F.lit(f) for f in REQUIRED_FIELDS])
    short = F.array(
        *[
            F.when(F.col("__d")[f].isNotNull() & (F.size(F.col("__d")[f]) < days), F.lit(f))
            for f in retail.DAILY_FIELDS
        ]
    )
    out = with_keys.select(
        "run_id",
        "store_id",
        F.array_sort(F.array_except(required, F.col("__keys"))).alias("missing_fields"),
        F.array_sort(F.filter(short, lambda x: x.isNotNull())).alias("short_fields"),
        days.cast("int").alias("days"),
    )
    return out.withColumn(
        "passed", (F.size("missing_fields") == 0) & (F.size("short_fields") == 0) & (F.col("days") > 0)
    )


def date_range_filter(df: DataFrame, column: str, start: str | Column, end: str | Column) -> DataFrame:
    """Rows with ``start <= column <= end`` (ISO dates compared as text, bounds inclusive).

    Bounds are dates, which must be in order, or columns of ``df``. A row whose own
    bounds are reversed is left out.
    """
    if isinstance(start, str) and isinstance(end, str):
        check_date_range(start, end)
    return df.where(F.col(column).between(F.lit(start), F.lit(end)))


def _number(c: Column) -> Column:
    """Empty text becomes null, other text a number (malformed text is an error)."""
    return F.when(c == F.lit(""), F.lit(None)).otherwise(c).cast("double")


def coerce_measures(fallback: DataFrame, keep=()) -> DataFrame:
    """Fallback text measures as numbers; humidity and weather code truncated toward zero."""
    return fallback.select(
        *keep,
        "store_id",
        "observed_date",
        _number(F.col("temperature_c")).alias("temperature_c"),
        _number(F.col("rainfall_mm")).alias("rainfall_mm"),
        _number(F.col("humidity_pct")).cast("bigint").cast("double").alias("humidity_pct"),
        _number(F.col("wind_speed_kmh")).alias("wind_speed_kmh"),
        _number(F.col("weather_code")).cast("bigint").alias("weather_code"),
    )


def run_windows(parsed: DataFrame) -> DataFrame:
    """Per fetch run of responses from ``with_daily``: its date range, request time and whether all were usable."""
    return parsed.groupBy("run_id").agg(
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        F.max("requested_at").alias("requested_at"),
        F.bool_and("__usable").alias("api_ok"),
    )
