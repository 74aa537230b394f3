"""HTTP fetches run in executor Python workers.

One GET per request row. The fetcher is injected (any picklable callable
``url -> (status, body)`` that raises on failure), so executors can import it
and tests can pass a deterministic one. Failures become rows with an error, never
an exception, so a caller can decide on the whole batch afterwards.
"""

from __future__ import annotations

import sys

import lakeload
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Python workers may not have this package installed: ship its code with the task.
cloudpickle.register_pickle_by_value(lakeload)

FETCH_SCHEMA = "store_id string, url string, http_status int, body string, error string"


class UrllibFetcher:
    """GET with a timeout and no retry, using the standard library client."""

    def __init__(self, timeout: float = 30.0, user_agent: str = "lakeload-weather/1.0"):
        self.timeout = timeout
        self.user_agent = user_agent

    def __call__(self, url: str) -> tuple[int, str]:
        import urllib.request

        request = urllib.request.Request(url, headers={"User-Agent": self.user_agent})
        with urllib.request.urlopen(request, timeout=self.timeout) as response:
            return int(response.status), response.read().decode("utf-8")


def urllib_fetcher(timeout: float = 30.0) -> UrllibFetcher:
    """The standard-library fetcher with the given timeout (seconds)."""
    return UrllibFetcher(timeout)


def _ship_by_value(fetcher) -> None:
    """Pickle the fetcher's own module by value, so executors need not have it installed."""
    name = getattr(fetcher, "__module__", None) or type(fetcher).__module__
    module = sys.modules.get(name)
    if module is not None and name not in ("__main__", "builtins") and not name.startswith(("pyspark", "urllib")):
        cloudpickle.register_pickle_by_value(module)


def fetch(requests: DataFrame, fetcher, partitions: int | None = None) -> DataFrame:
    """``(store_id, url, http_status, body, error)``: the response of every request row.

    Requests are spread over ``partitions`` tasks (default: the session's
    parallelism), which also bounds the number of concurrent calls.
    """
    spark = requests.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    _ship_by_value(fetcher)

    def run(batches):
        import pandas as pd

        for pdf in batches:
            status, body, error = [], [], []
            for url in pdf["url"]:
                try:
                    s, b = fetcher(url)
                    status.append(s)
                    body.append(b)
                    error.append(None if s == 200 else f"HTTP {s}")
                except Exception as exc:
                    status.append(getattr(exc, "code", None))
                    body.append(None)
                    error.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame(
                {
                    "store_id": pdf["store_id"],
                    "url": pdf["url"],
                    "http_status": pd.array(status, dtype="Int32"),
                    "body": body,
                    "error": error,
                }
            )

    return requests.repartition(n, "store_id").mapInPandas(run, FETCH_SCHEMA)
