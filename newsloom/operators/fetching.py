"""Downloading pages over the network, politely, on executors.

Requests are spread over partitions keyed by host and a small salt, so each
host is fetched by at most ``salt_buckets`` tasks at once; within a task,
requests to one host are spaced by ``host_delay`` seconds. Each request has a
timeout, and transport errors and 429/5xx answers are retried a bounded number
of times with exponential back-off. Every response is returned as a row and
must be saved before use: Spark may recompute a partition, which would repeat
downloads.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A transport answers (url, attempt, timeout, context) with (http_status, body, error).
Transport = Callable[[str, int, float, dict], tuple]
RESPONSE_SCHEMA = ("url string, host string, attempts int, fetched_at timestamp, http_status int, "
                   "body string, error string, elapsed_ms int")
RETRY_STATUSES = {429, 500, 502, 503, 504}


def _web_only() -> urllib.request.OpenerDirector:
    """An opener without handlers for local files and other schemes, on redirects too."""
    opener = urllib.request.OpenerDirector()
    for handler in (urllib.request.ProxyHandler, urllib.request.HTTPHandler, urllib.request.HTTPSHandler,
                    urllib.request.HTTPRedirectHandler, urllib.request.HTTPErrorProcessor,
                    urllib.request.HTTPDefaultErrorHandler, urllib.request.UnknownHandler):
        opener.add_handler(handler())
    return opener


def ascii_url(url: str) -> str:
    """The URL with letters outside ASCII percent-encoded, and its host in its ASCII form."""
    parts = urllib.parse.urlsplit(url)
    host = parts.netloc if parts.netloc.isascii() else parts.netloc.encode("idna").decode("ascii")
    keep = "%/:=&?~#+!$,;'@()*[]"
    return urllib.parse.urlunsplit((parts.scheme, host, urllib.parse.quote(parts.path, keep),
                                    urllib.parse.quote(parts.query, keep), ""))


def http_transport(url: str, attempt: int, timeout: float, context: dict) -> tuple:
    """Plain HTTP or HTTPS GET with the standard library."""
    try:
        request = urllib.request.Request(ascii_url(url), headers={"User-Agent": "newsloom/0.1"})
        with _web_only().open(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as err:
        return err.code, None, str(err)
    except Exception as err:
        return None, None, f"{type(err).__name__}: {err}"


def fetch_pages(requests: DataFrame, transport: Transport = http_transport, timeout: float = 10.0,
                retries: int = 3, backoff: float = 1.0, host_delay: float = 1.0, salt_buckets: int = 4,
                context_cols: tuple[str, ...] = ()) -> DataFrame:
    """One response row per distinct requested URL (columns url and host, plus context columns)."""
    cols = ["url", "host", *context_cols]
    distinct = requests.select(*cols).dropDuplicates(["url"])
    salt = F.pmod(F.xxhash64("url"), F.lit(salt_buckets))
    spread = distinct.repartition(F.col("host"), salt)

    def run(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        last_call: dict[str, float] = {}
        for frame in batches:
            out = []
            for row in frame.to_dict("records"):
                url, host = row["url"], row["host"]
                context = {c: row[c] for c in context_cols}
                status = body = error = None
                started = time.time()
                attempt = 0
                for attempt in range(1, retries + 2):
                    wait = last_call.get(host, 0.0) + host_delay - time.time()
                    if wait > 0:
                        time.sleep(wait)
                    started = time.time()
                    status, body, error = transport(url, attempt, timeout, context)
                    last_call[host] = time.time()
                    if status is not None and status not in RETRY_STATUSES:
                        break
                    if attempt <= retries and backoff > 0:
                        time.sleep(min(backoff * (2 ** (attempt - 1)), 60.0))
                out.append({"url": url, "host": host, "attempts": attempt,
                            "fetched_at": pd.Timestamp.now(tz="UTC").tz_localize(None),
                            "http_status": status, "body": body, "error": error,
                            "elapsed_ms": int((time.time() - started) * 1000)})
            yield pd.DataFrame(out, columns=["url", "host", "attempts", "fetched_at", "http_status",
                                             "body", "error", "elapsed_ms"])

    return spread.mapInPandas(run, RESPONSE_SCHEMA)


def stored_crawl_transport(url: str, attempt: int, timeout: float, context: dict) -> tuple:
    """Replay a URL's recorded downloads in order: attempt n returns the n-th recording.

    Used to run the fetcher offline over a stored crawl; ``context['recorded']``
    holds the URL's downloads as (http_status, body, error) sorted by time.
    """
    recorded = context.get("recorded")
    if recorded is None or len(recorded) == 0:
        return None, None, "not in the stored crawl"
    item = recorded[min(attempt, len(recorded)) - 1]
    return item["http_status"], item["body"], item["error"]
