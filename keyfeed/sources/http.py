"""Live fetching from the profile API, one HTTP GET per request row.

Requests are rows of a DataFrame, so Spark spreads them over tasks; each task
opens its own connections and every request has a timeout.  Fetching is a side
effect (a retried task fetches again), so land the result once and transform what
was landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfeed import schemas

DEFAULT_URL = "https://randomuser.me/api/"


def urllib_transport():
    """A plain GET with a timeout: (status, body); (None, None) after a transport error.

    Returned as a closure so that it ships to the Python workers by value.
    """
    def get(url: str, timeout_s: float):
        import http.client
        import urllib.error
        import urllib.request

        try:
            try:
                response = urllib.request.urlopen(url, timeout=timeout_s)
            except urllib.error.HTTPError as e:
                response = e  # an error page is read like any other
            with response:
                return response.status, response.read().decode("utf-8", "replace")
        except (OSError, http.client.HTTPException):
            return None, None
    return get


def _fetcher(url: str, timeout_s: float, transport):
    """The per-partition fetch loop, as a closure so it ships to workers by value."""
    def fetch(batches):
        import datetime as dt
        import time

        import pandas as pd

        for pdf in batches:
            out = []
            for seq, run in zip(pdf["fetch_seq"], pdf["run_id"]):
                started = dt.datetime.now(dt.timezone.utc)
                t0 = time.monotonic()
                status, body = transport(url, timeout_s)
                elapsed = int((time.monotonic() - t0) * 1000)
                out.append((int(seq), int(run), started, status, body,
                            elapsed if status is not None else None))
            yield pd.DataFrame(out, columns=["fetch_seq", "run_id", "fetched_at", "status",
                                             "body", "elapsed_ms"])
    return fetch


def fetch_responses(requests: DataFrame, url: str = DEFAULT_URL, timeout_s: float = 10.0,
                    concurrency: int | None = None, transport=None) -> DataFrame:
    """Fetch one response per request row (columns fetch_seq, run_id).

    ``concurrency`` caps how many requests run at once by the number of partitions.
    Transport errors give a null status and body.  ``transport(url, timeout_s)`` returns
    ``(status, body)`` and defaults to a plain GET; pass another to add headers or
    retries.
    """
    if not timeout_s or timeout_s <= 0:
        raise ValueError("a request timeout is required")
    req = requests.select("fetch_seq", "run_id")
    if concurrency:
        req = req.repartition(concurrency)
    return req.mapInPandas(_fetcher(url, timeout_s, transport or urllib_transport()),
                           schemas.RESPONSES_SCHEMA)


def requests_for_runs(runs: DataFrame, per_run: int = 1) -> DataFrame:
    """``per_run`` request rows for each run, numbered run_id * 1_000_000 + i.

    Where that exceeds a long, the number is a 64-bit hash of run_id and i.
    """
    number = F.try_add(F.try_multiply(F.col("run_id"), F.lit(1_000_000)), F.col("i"))
    return runs.select("run_id", F.explode(F.sequence(F.lit(0), F.lit(per_run - 1))).alias("i")) \
        .select(F.coalesce(number, F.xxhash64("run_id", "i")).alias("fetch_seq"), "run_id")


ANSWERS_SCHEMA = "run_id long, request_no int, fetch_seq long, started_ms long, status int, body string"


def live_api(url: str = DEFAULT_URL, timeout_s: float = 10.0, transport=None, clock=None, concurrency: int | None = None):
    """An API for ``keyfeed.plans.live.live_ingest``: requests follow one another until each run's window ends.

    Returns a function of the runs.  Each run asks without pause from when its task begins; no
    request starts at or after the deadline, and one under way still finishes.
    ``transport(url, timeout_s)`` returns (status, body); ``clock()`` returns seconds and
    defaults to a monotonic clock.  ``concurrency`` caps how many runs ask at once.
    """
    if not timeout_s or timeout_s <= 0:
        raise ValueError("a request timeout is required")
    transport = transport or urllib_transport()

    def ask(batches):
        import time

        import pandas as pd

        now = clock or time.monotonic
        for runs in batches:
            for run, window in zip(runs["run_id"], runs["window_s"]):
                begin, number = now(), 0
                while (started := int((now() - begin) * 1000)) < window * 1000:
                    status, body = transport(url, timeout_s)
                    number += 1
                    yield pd.DataFrame([(run, number, run * 1_000_000 + number, started, status, body)],
                                       columns=["run_id", "request_no", "fetch_seq", "started_ms", "status", "body"])

    def answers(runs: DataFrame) -> DataFrame:
        rows = runs.select("run_id", "window_s")
        return (rows.repartition(concurrency) if concurrency else rows).mapInPandas(ask, ANSWERS_SCHEMA)

    return answers
