"""Filesets and documents read from folders, against the same lines read from tables."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F
from ratelake.sources.folders import  read_folders
from ratelake.sources.tables import RateTables


def _rows(df):
    return sorted(tuple(row) for row in df.select(*sorted(df.columns)).collect())


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = text if isinstance(text, bytes) else text.encode()
    with open(path, "wb") as f:
        f.write(gzip.compress(data) if path.endswith(".gz") and isinstance(text, str) else data)


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return RateTables.load(spark, os.path.join(data_root, "sf0.001"))


@pytest.fixture(scope="module")
def filesets(tables, tmp_path_factory):
    """The stored filesets as files, among stray ones."""
    folder = str(tmp_path_factory.mktemp("filesets"))
    for row in tables.root_headers.collect():
        _write(f"{folder}/{row.source_id}/root.json", row.body)
    for lines in (tables.network_lines, tables.provider_lines):
        shards = lines.groupBy("source_id", "shard").agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("lines"))
        for row in shards.collect():
            _write(f"{folder}/{row.source_id}/{row.shard}", "".join(x.line.replace("\n", " ") + "\n" for x in row.lines))
    first = tables.root_headers.first().source_id
    for stray in ("README.txt", "_SUCCESS", "root.json.bak", "table-of-contents.json"):
        _write(f"{folder}/{first}/{stray}", "not a shard")
    return folder


def test_nested_folders_and_odd_names(spark, scratch_dir):
    """Made-up files: folders within folders, names with blanks, signs and other letters."""
    for name in ("2025/a plan+é%20", "b"):
        _write(f"{scratch_dir}/{name}/root.json", '{\n"version": "1"}')
        _write(f"{scratch_dir}/{name}/in_network_0.json", '{"a": 1}\r\n\n{"b": " "}')
    empty = spark.createDataFrame([], "source_id string, uri string, plan_id bigint, payer_name string, listed_at timestamp")
    found = read_folders(spark, scratch_dir, empty, spark.createDataFrame([], "billing_code string"))
    assert sorted(row.source_id for row in found.root_headers.collect()) == ["2025/a plan+é%20", "b"]
    lines = sorted((row.source_id, row.line_no, row.line) for row in found.network_lines.collect())
    assert lines[:3] == [("2025/a plan+é%20", 0, '{"a": 1}\r'), ("2025/a plan+é%20", 1, ""), ("2025/a plan+é%20", 2, '{"b": " "}')]
    assert {row.path for row in found.fileset_files.collect()} == {
        f"{name}/{file}" for name in ("2025/a plan+é%20", "b") for file in ("root.json", "in_network_0.json")
    }
