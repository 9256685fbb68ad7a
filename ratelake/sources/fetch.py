"""Downloads: listed documents and remote provider locations, fetched by executors.

Payers list most documents as folders in object storage, which Spark reads in
place, but some only as ``https`` addresses. :func:`fetch_documents` copies
each such document to shared staging storage, so that the split and parse
jobs can read it like any other file. :func:`fetch_bodies` fetches small JSON
resources (a provider group published only as a remote ``location``) and
returns their text as rows.

Both run as ``mapInPandas`` tasks: the listings are hashed over tasks by
their key, and each task downloads a fixed number of its share at a time,
since it mostly waits for servers. Large bodies are streamed to storage in
chunks, so memory does not grow with a document. The
driver never sees a body. Every listing yields exactly one status row:

* transport errors (refused, reset, timed out, name lookup), ``429`` and
  ``5xx`` answers are retried with exponential backoff, honouring a
  ``Retry-After`` header up to the backoff ceiling;
* any other status but ``200`` fails at once;
* after ``max_attempts`` the last error is reported; nothing raises, so one
  bad address never fails the job.

The opener is a parameter: a callable ``(url, timeout) -> response`` with
``status``, ``headers`` and ``read(n)``, by default :func:`urllib.request.urlopen`.
"""

from __future__ import annotations

import email.utils
import hashlib
import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.functions.paths import FETCH_SCHEMES, uri_parts
from ratelake.session import arrow_uri

DEFAULT_MAX_ATTEMPTS = 10
DEFAULT_TIMEOUT_S = 20 * 60
DEFAULT_BACKOFF_S = 1.0
DEFAULT_BACKOFF_MAX_S = 60.0
COPY_CHUNK = 1 << 20
# Downloads that one task has open at a time: whole documents, and small bodies.
DOCUMENTS_AT_ONCE = 16
BODIES_AT_ONCE = 64

FETCH_SCHEMA = (
    "source_id string, uri string, staged_path string, bytes bigint, http_status int, "
    "attempts int, content_encoding string, error string"
)
BODY_SCHEMA = "uri string, body string, http_status int, attempts int, error string"


class _Retryable(Exception):
    def __init__(self, message: str, status: int | None = None, wait: float | None = None):
        super().__init__(message)
        self.status = status
        self.wait = wait


class _Fatal(Exception):
    def __init__(self, message: str, status: int | None = None):
        super().__init__(message)
        self.status = status


def retry_after_seconds(value: str | None, now: float | None = None) -> float | None:
    """Seconds to wait from a ``Retry-After`` header: a number of seconds or an HTTP date."""
    if not value:
        return None
    value = value.strip()
    if value.isdigit():
        return float(value)
    try:
        when = email.utils.parsedate_to_datetime(value)
    except (TypeError, ValueError):
        return None
    if when is None:
        return None
    return max(0.0, when.timestamp() - (time.time() if now is None else now))


def _open(opener: Callable, url: str, timeout: float):
    """Open ``url`` and return the response, classifying failures."""
    try:
        response = opener(url, timeout)
    except urllib.error.HTTPError as err:
        wait = retry_after_seconds(err.headers.get("Retry-After") if err.headers else None)
        if err.code == 429 or err.code >= 500:
            raise _Retryable(f"HTTP {err.code}", err.code, wait) from err
        raise _Fatal(f"HTTP {err.code}", err.code) from err
    except http.client.InvalidURL as err:
        raise _Fatal(f"malformed address: {err}") from err
    except (OSError, http.client.HTTPException) as err:
        raise _Retryable(f"{type(err).__name__}: {err}") from err
    except ValueError as err:
        raise _Fatal(f"malformed address: {err}") from err
    status = getattr(response, "status", None)
    if status is None:
        status = getattr(response, "code", None)
    if status is not None and status != 200:
        wait = retry_after_seconds(response.headers.get("Retry-After") if response.headers else None)
        response.close()
        if status == 429 or status >= 500:
            raise _Retryable(f"HTTP {status}", status, wait)
        raise _Fatal(f"HTTP {status}", status)
    return response


def _check_length(response, size: int) -> None:
    """Raise for a body shorter than its headers announce: chunked reads end quietly when a transfer is cut off."""
    announced = response.headers.get("Content-Length") if response.headers else None
    if announced and announced.isdigit() and size < int(announced):
        raise _Retryable(f"cut off after {size} of {announced} bytes", 200)


def _with_retries(action: Callable[[], dict], max_attempts: int, backoff_s: float, backoff_max_s: float) -> dict:
    """Run ``action`` until it succeeds, fails for good, or runs out of attempts."""
    attempt = 0
    while True:
        attempt += 1
        try:
            result = action()
            result["attempts"] = attempt
            return result
        except _Fatal as err:
            return {"http_status": err.status, "attempts": attempt, "error": str(err)}
        except _Retryable as err:
            if attempt >= max_attempts:
                return {"http_status": err.status, "attempts": attempt, "error": str(err)}
            wait = min(backoff_max_s, backoff_s * (2 ** (attempt - 1)))
            if err.wait is not None:
                wait = min(backoff_max_s, max(wait, err.wait))
            time.sleep(wait)


def _frame(rows: list[dict], columns: list[str]) -> pd.DataFrame:
    """Rows as a frame of object columns, so missing numbers stay None for Arrow."""
    return pd.DataFrame({c: pd.Series([r.get(c) for r in rows], dtype=object) for c in columns})


def _default_opener(url: str, timeout: float):
    return urllib.request.urlopen(url, timeout=timeout)


def _staged_name(uri: str) -> str:
    """A file name for an address; other addresses of the document, even with the same file name, get another."""
    name = uri.split("?", 1)[0].rstrip("/").rsplit("/", 1)[-1]
    return f"{hashlib.sha256(uri.encode()).hexdigest()[:12]}-{name or 'document'}"


def fetch_documents(
    listings: DataFrame,
    staging: str,
    max_attempts: int = DEFAULT_MAX_ATTEMPTS,
    timeout_s: float = DEFAULT_TIMEOUT_S,
    backoff_s: float = DEFAULT_BACKOFF_S,
    backoff_max_s: float = DEFAULT_BACKOFF_MAX_S,
    schemes: tuple[str, ...] = FETCH_SCHEMES,
    opener: Callable | None = None,
) -> DataFrame:
    """Download every distinct (source_id, uri) listing whose scheme is in ``schemes``.

    Each body is streamed to ``staging/<source_id>/<digest of the address>-<file name>`` (any file
    system pyarrow reaches: local, ``s3://``, ``gs://``), overwriting what an
    earlier attempt left. Returns one row per listing (see ``FETCH_SCHEMA``);
    ``content_encoding`` is ``gzip`` when the server says so or the name ends
    in ``.gz``, else ``identity``.
    """
    open_url = opener or _default_opener
    root = staging.rstrip("/")
    n = listings.sparkSession.sparkContext.defaultParallelism
    # Downloads are bound by the network, not by data size: the listings are
    # hashed over one task per core before deduplication, so the aggregate
    # reuses that partitioning and adaptive execution, which would merge
    # such a small input into one task, keeps the explicit partition count.
    wanted = (
        listings.select("source_id", "uri")
        .where(uri_parts(F.col("uri"))["scheme"].isin(*schemes))
        .repartition(n, "source_id")
        .distinct()
    )

    def download(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(arrow_uri(root))
        for batch in batches:
            def one(source_id: str, uri: str) -> dict:
                target = f"{base}/{source_id}/{_staged_name(uri)}"

                def attempt():
                    response = _open(open_url, uri, timeout_s)
                    try:
                        filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                        size = 0
                        with filesystem.open_output_stream(target, compression=None) as out:
                            while True:
                                block = response.read(COPY_CHUNK)
                                if not block:
                                    break
                                out.write(block)
                                size += len(block)
                        _check_length(response, size)
                        header = (response.headers.get("Content-Encoding") if response.headers else None) or ""
                    except (OSError, http.client.HTTPException) as err:
                        raise _Retryable(f"{type(err).__name__}: {err}") from err
                    finally:
                        response.close()
                    gzip = header.lower() == "gzip" or uri.split("?", 1)[0].endswith(".gz")
                    return {
                        "staged_path": f"{root}/{source_id}/{_staged_name(uri)}",
                        "bytes": size,
                        "http_status": 200,
                        "content_encoding": "gzip" if gzip else "identity",
                        "error": None,
                    }

                result = _with_retries(attempt, max_attempts, backoff_s, backoff_max_s)
                return {"source_id": source_id, "uri": uri, **result}

            with ThreadPoolExecutor(DOCUMENTS_AT_ONCE) as pool:
                rows = list(pool.map(one, batch["source_id"], batch["uri"]))
            yield _frame(rows, ["source_id", "uri", "staged_path", "bytes", "http_status", "attempts", "content_encoding", "error"])

    return wanted.mapInPandas(download, FETCH_SCHEMA)


def fetch_bodies(
    uris: DataFrame,
    max_attempts: int = DEFAULT_MAX_ATTEMPTS,
    timeout_s: float = 60.0,
    backoff_s: float = DEFAULT_BACKOFF_S,
    backoff_max_s: float = DEFAULT_BACKOFF_MAX_S,
    schemes: tuple[str, ...] = FETCH_SCHEMES,
    opener: Callable | None = None,
) -> DataFrame:
    """Fetch the text of each distinct ``uri`` (small JSON resources), one row each.

    Addresses with another scheme are not fetched; their row says so.
    """
    open_url = opener or _default_opener
    n = uris.sparkSession.sparkContext.defaultParallelism
    # One task per core, kept through deduplication (see fetch_documents).
    distinct = uris.select("uri").repartition(n, "uri").distinct()
    allowed = tuple(schemes)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            def one(uri: str) -> dict:
                scheme = uri.split("://", 1)[0].lower() if "://" in uri else ""
                if scheme not in allowed:
                    return {"uri": uri, "body": None, "http_status": None, "attempts": 0,
                            "error": f"scheme {scheme or '(none)'} is not fetched"}

                def attempt():
                    response = _open(open_url, uri, timeout_s)
                    try:
                        data = response.read()
                        _check_length(response, len(data))
                    except (OSError, http.client.HTTPException) as err:
                        raise _Retryable(f"{type(err).__name__}: {err}") from err
                    finally:
                        response.close()
                    try:
                        text = data.decode("utf-8")
                    except UnicodeDecodeError as err:
                        raise _Fatal(f"not UTF-8: {err}") from err
                    return {"body": text, "http_status": 200, "error": None}

                result = _with_retries(attempt, max_attempts, backoff_s, backoff_max_s)
                return {"uri": uri, "body": result.get("body"), **{k: result.get(k) for k in ("http_status", "attempts", "error")}}

            with ThreadPoolExecutor(BODIES_AT_ONCE) as pool:
                rows = list(pool.map(one, batch["uri"]))
            yield _frame(rows, ["uri", "body", "http_status", "attempts", "error"])

    return distinct.mapInPandas(fetch, BODY_SCHEMA)
