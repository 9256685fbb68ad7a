"""Downloads without a network: file:// addresses and a scripted opener.

All documents, addresses and provider entries here are made up for the test.
"""

from __future__ import annotations

import email.utils
import gzip
import io
import urllib.request
import json
import os
import time
import urllib.error

from pyspark.sql import functions as F

from ratelake.plans.downloads import located_groups, remote_provider_locations
from ratelake.sources.fetch import fetch_bodies, fetch_documents, retry_after_seconds


def _file_uri(path: str) -> str:
    return "file://" + path


def test_documents_are_staged_and_failures_reported(spark, scratch_dir):
    plain = os.path.join(scratch_dir, "plain.json")
    with open(plain, "wb") as f:
        f.write(b'{"in_network": [], "provider_references": []}')
    packed = os.path.join(scratch_dir, "packed.json.gz")
    with open(packed, "wb") as f:
        f.write(gzip.compress(b'{"in_network": []}'))
    listings = spark.createDataFrame(
        [
            ("doc-a", _file_uri(plain)),
            ("doc-a", _file_uri(plain)),  # a repeated listing is fetched once
            ("doc-b", _file_uri(packed)),
            ("doc-c", _file_uri(os.path.join(scratch_dir, "missing.json"))),
            ("doc-d", "s3://bucket/folder/"),  # read in place, never fetched
        ],
        "source_id string, uri string",
    )
    staging = os.path.join(scratch_dir, "staging")
    rows = {
        r.source_id: r
        for r in fetch_documents(listings, staging, max_attempts=2, backoff_s=0.01, schemes=("file",)).collect()
    }
    assert sorted(rows) == ["doc-a", "doc-b", "doc-c"]
    a = rows["doc-a"]
    assert a.error is None and a.attempts == 1 and a.content_encoding == "identity"
    with open(a.staged_path, "rb") as f:
        assert f.read() == b'{"in_network": [], "provider_references": []}'
    assert a.bytes == os.path.getsize(plain)
    assert rows["doc-b"].content_encoding == "gzip"
    with open(rows["doc-b"].staged_path, "rb") as f:
        assert gzip.decompress(f.read()) == b'{"in_network": []}'
    c = rows["doc-c"]
    assert c.staged_path is None and c.attempts == 2 and c.error


def test_retries_transient_errors_but_not_client_errors(spark, scratch_dir):
    calls_file = os.path.join(scratch_dir, "calls")

    # Defined here so that the opener ships to the workers by value.
    class _Response(io.BytesIO):
        def __init__(self, data: bytes, status: int = 200, headers: dict | None = None):
            super().__init__(data)
            self.status = status
            self.headers = headers or {}

    def opener(url, timeout):
        with open(calls_file, "a") as f:
            f.write(url + "\n")
        with open(calls_file) as f:
            seen = sum(1 for line in f if line.strip() == url)
        if "/flaky" in url:
            if seen <= 2:
                raise urllib.error.URLError("connection reset")
            return _Response(b"payload", headers={"Content-Encoding": "gzip"})
        if url.endswith("/gone"):
            raise urllib.error.HTTPError(url, 404, "not found", {}, None)
        if url.endswith("/busy"):
            return _Response(b"", status=503)
        return _Response(b"?")

    listings = spark.createDataFrame(
        [("flaky", "https://h.example/flaky.json?sig=abc"), ("gone", "https://h.example/gone"), ("busy", "https://h.example/busy")],
        "source_id string, uri string",
    ).coalesce(1)
    staging = os.path.join(scratch_dir, "staging")
    rows = {
        r.source_id: r
        for r in fetch_documents(listings, staging, max_attempts=4, backoff_s=0.01, opener=opener).collect()
    }
    assert rows["flaky"].attempts == 3 and rows["flaky"].error is None
    assert rows["flaky"].content_encoding == "gzip" and rows["flaky"].bytes == 7
    assert rows["flaky"].staged_path.endswith("-flaky.json")
    assert rows["gone"].attempts == 1 and rows["gone"].http_status == 404
    assert rows["busy"].attempts == 4 and rows["busy"].http_status == 503


def test_retry_after_forms():
    assert retry_after_seconds("120") == 120.0
    now = time.time()
    later = email.utils.formatdate(now + 30, usegmt=True)
    assert 25 <= retry_after_seconds(later, now=now) <= 31
    assert retry_after_seconds("soon") is None
    assert retry_after_seconds(None) is None


def test_remote_locations_resolve_to_entries(spark, scratch_dir):
    good = os.path.join(scratch_dir, "group-7.json")
    with open(good, "w") as f:
        json.dump(
            {"provider_groups": [{"npi": [1111111111, 2222222222], "tin": {"type": "ein", "value": "12-3456789"}}, 5]},
            f,
        )
    junk = os.path.join(scratch_dir, "junk.json")
    with open(junk, "w") as f:
        f.write('{"provider_groups": [')
    lines = spark.createDataFrame(
        [
            ("d1", "provider_references_0.json", 0, json.dumps({"provider_group_id": 7, "location": _file_uri(good)})),
            # Two documents point at the same address; it is fetched once and serves both.
            ("d2", "provider_references_0.json", 3, json.dumps({"provider_group_id": 7.0, "location": _file_uri(good)})),
            ("d1", "provider_references_0.json", 1, json.dumps({"provider_group_id": 8, "location": _file_uri(junk)})),
            ("d1", "provider_references_0.json", 2, json.dumps({"provider_group_id": 9, "location": None})),
            ("d1", "provider_references_0.json", 4, json.dumps({"provider_group_id": 10, "provider_groups": []})),
        ],
        "source_id string, shard string, line_no bigint, line string",
    )
    located = located_groups(lines)
    bodies = fetch_bodies(located.select(F.col("location").alias("uri")), max_attempts=1, schemes=("file",))
    assert bodies.count() == 2
    rows = sorted(remote_provider_locations(located, bodies).collect(), key=lambda r: (r.source_id, r.line_no, r.entry_index or 0))
    by_line = {(r.source_id, r.line_no, r.entry_index): r for r in rows}
    assert set(by_line) == {("d1", 0, 0), ("d2", 3, 0), ("d1", 1, None)}
    entry = by_line[("d1", 0, 0)]
    assert entry.provider_group_id == "7" and entry.provider_npi_list == [1111111111, 2222222222]
    assert (entry.provider_tin_type, entry.provider_tin_value) == ("ein", "12-3456789")
    assert by_line[("d2", 3, 0)].provider_group_id == "7"
    assert by_line[("d1", 1, None)].error == "body is not one JSON object"


def test_cut_off_and_malformed_addresses_are_reported(spark, scratch_dir):
    """A made-up server that announces 100 bytes and sends 5; an address with a blank in its host."""

    class _Short(io.BytesIO):
        status, headers = 200, {"Content-Length": "100"}

    def opener(url, timeout):
        if "short" in url:
            return _Short(b"12345")
        return urllib.request.urlopen(url, timeout=timeout)

    listings = spark.createDataFrame(
        [("a", "https://short.example/a.json"), ("b", "https://bad host/b.json")], "source_id string, uri string"
    )
    rows = {r.source_id: r for r in fetch_documents(listings, _file_uri(scratch_dir), max_attempts=2, backoff_s=0.0, opener=opener).collect()}
    assert rows["a"].error == "cut off after 5 of 100 bytes" and rows["a"].attempts == 2
    assert rows["b"].error.startswith("malformed address") and rows["b"].attempts == 1


def test_a_task_waits_for_several_addresses_at_once(spark):
    """A made-up slow server: forty waits of half a second would take a single connection twenty seconds."""

    def opener(url, timeout):
        time.sleep(0.5)
        raise urllib.error.HTTPError(url, 404, "missing", {}, None)

    uris = spark.createDataFrame([(f"https://slow.invalid/{i}",) for i in range(160)], "uri string")
    fetch_bodies(uris.limit(1), opener=opener).collect()
    start = time.monotonic()
    rows = fetch_bodies(uris, opener=opener).collect()
    assert len(rows) == 160 and {row["http_status"] for row in rows} == {404}
    assert time.monotonic() - start < 10
