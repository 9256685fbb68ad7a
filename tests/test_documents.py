"""Splitting whole documents agrees with json.loads, at any chunk size, plain or gzip."""

import gzip
import json
import os

import pyarrow.parquet as pq
import pytest

from ratelake.sources.documents import SplitError, body_chunks, split_stream

# A made-up document: header members on both sides of the arrays, strings
# holding brackets, escaped quotes and multi-byte text, and a non-array member
# named like a section inside an element.
DOC = (
    '{"reporting_entity_name": "Made-up \\"Plan\\" [test] {x}", "version": "1.0",\n'
    ' "in_network": [ {"name": "Łódź ] } \\\\", "negotiated_rates": [{"provider_references": [5.0, 12345678.5]}]},\n'
    '   {"name": "second", "in_network": 3} , 7, "x"],\n'
    ' "plan_id": 1234567890123, "provider_references": [{"provider_group_id": 71.0001234560}],\n'
    ' "last_updated_on": "2024-01-01"}\n'
)


def _split(body: bytes, encoding="identity", size=5):
    return list(split_stream(body_chunks(body, encoding, size=size)))


@pytest.mark.parametrize("size", [1, 2, 3, 7, 64, 1 << 20])
def test_split_matches_json(size):
    rows = _split(DOC.encode(), size=size)
    ref = json.loads(DOC)
    got = {}
    for section, ordinal, text in rows:
        assert "\n" not in text
        got.setdefault(section, []).append((ordinal, json.loads(text)))
    assert [v for _, v in got["in_network"]] == ref["in_network"]
    assert [v for _, v in got["provider_references"]] == ref["provider_references"]
    root = {k: v for k, v in ref.items() if k not in ("in_network", "provider_references")}
    assert got["root"] == [(0, root)]
    # Numbers keep their source text.
    assert any("71.0001234560" in t for s, _, t in rows if s == "provider_references")


def test_gzip_equals_plain():
    assert _split(gzip.compress(DOC.encode()), "gzip", size=3) == _split(DOC.encode(), size=3)


@pytest.mark.parametrize(
    "bad",
    [DOC[: len(DOC) // 2], DOC + "x", "[" + DOC + "]", '{"in_network": [1, 2}', ""],
)
def test_not_one_object_fails(bad):
    with pytest.raises(SplitError):
        _split(bad.encode(), size=4)


def test_truncated_gzip_fails():
    body = gzip.compress(DOC.encode())[:-12]
    with pytest.raises(SplitError):
        _split(body, "gzip", size=8)


def test_stored_documents(data_root):
    folder = os.path.join(data_root, "sf0.1")
    for r in pq.read_table(os.path.join(folder, "raw_documents.parquet")).to_pylist():
        body = gzip.decompress(r["body"]) if r["content_encoding"] == "gzip" else r["body"]
        try:
            ref = json.loads(body)
        except ValueError:
            ref = None
        if ref is None:
            with pytest.raises(SplitError):
                _split(r["body"], r["content_encoding"], size=4096)
            continue
        rows = _split(r["body"], r["content_encoding"], size=4096)
        items = [json.loads(t) for s, _, t in rows if s == "in_network"]
        assert items == ref.get("in_network", [])


def test_split_documents_frame(spark, data_root):
    from ratelake.sources.documents import split_documents, split_errors, split_with_status
    from ratelake.sources.tables import read_table

    raw = read_table(spark, os.path.join(data_root, "sf0.01"), "raw_documents")
    split = split_with_status(raw).persist()
    rows = split_documents(split)
    errors = split_errors(split)
    ok_docs = {r.source_id for r in rows.select("source_id").distinct().collect()}
    bad_docs = {r.source_id for r in errors.collect()}
    assert ok_docs.isdisjoint(bad_docs)
    assert ok_docs | bad_docs == {r.source_id for r in raw.select("source_id").collect()}
    keys = rows.groupBy("source_id", "section", "ordinal").count().where("count > 1").count()
    assert keys == 0


@pytest.mark.parametrize("size", [1, 2, 3, 7, 50])
def test_values_cut_anywhere_are_found(size):
    """A made-up document with escapes, nested brackets and scalars, read a few bytes at a time."""
    text = rb'{"a\\\"]": [1, {"x": "}]\\"}], "in_network": [{"s": "\\\"{", "n": [[], {}]}, 1.50, "t\\", null], "z": -2e5}'
    whole = list(split_stream([text]))
    assert [row[2] for row in whole[:-1]] == [r'{"s": "\\\"{", "n": [[], {}]}', "1.50", r'"t\\"', "null"]
    assert list(split_stream(text[i : i + size] for i in range(0, len(text), size))) == whole


def test_large_elements_take_time_in_proportion():
    """Every byte of an element is looked at once, however many reads it arrives in."""
    import ratelake.sources.documents as documents

    text = b'{"in_network":[{"a":[' + b'{"b":"c"},' * 40_000 + b'{}]}]}'
    scanned = []
    original = documents._ValueScan.end

    def end(self, buf, start):
        before = self.done
        found = original(self, buf, start)
        scanned.append((found - start if found >= 0 else self.done) - before)
        return found

    documents._ValueScan.end = end
    try:
        list(split_stream(text[i : i + 1000] for i in range(0, len(text), 1000)))
    finally:
        documents._ValueScan.end = original
    assert sum(scanned) < 1.1 * len(text)


def test_edges_of_a_document():
    """Made-up documents: several gzip streams in a row are one text; an invalid element spoils its document."""
    text = b'{"in_network":[{"a":1,"a":2},{"b":"x"}],"version":"1"}'
    packed = gzip.compress(text[:20]) + gzip.compress(text[20:])
    assert list(split_stream(body_chunks(packed, "gzip", 7))) == list(split_stream([text]))
    with pytest.raises(SplitError):
        list(split_stream(body_chunks(packed[:-9], "gzip")))
    for bad in (b'{"in_network":[{a:1}]}', b'{"in_network":[{"b" 2}]}', b'{"in_network":[nul]}', b'{"x":NaN}'):
        with pytest.raises(SplitError):
            list(split_stream([bad]))
    bomb = gzip.compress(b'{"x":"' + b" " * 30_000_000 + b'"}')
    assert max(map(len, body_chunks(bomb, "gzip", 1 << 16))) <= 1 << 16
