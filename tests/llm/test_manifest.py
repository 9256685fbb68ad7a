"""The Merkle manifest against a plain recursion over made-up rows."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from ratelake.llm.manifest import documents_manifest_query, folded_root, leaf_digest, prove_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, node string, place long, root string, part int"


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _tree(nodes):
    """The root over ``nodes`` and, for each, its (left, right) siblings per level."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, groups = [], []
        for at in range(0, len(nodes), 8):
            run = nodes[at : at + 8]
            for k in range(len(run)):
                for leaf in members[at + k]:
                    proofs[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
            above.append(_h(*run))
            groups.append([leaf for member in members[at : at + 8] for leaf in member])
        nodes, members = above, groups
    return nodes[0], proofs


def _expected(rows):
    """Per row: doc_id, leaf, subroot, root, proof."""
    parts = {}
    for row in rows:
        doc_id, text, lang, source, n_chars = row[:5]
        leaf = _h(*map(_field, (doc_id, source, lang, n_chars, text)))
        parts.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf, doc_id))
    names = sorted(parts, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: _tree([leaf for _, _, leaf, _ in sorted(parts[name], key=lambda x: x[:3])]) for name in names}
    root, upper = _tree([trees[name][0] for name in names])
    return [
        (doc_id, leaf, trees[name][0], root, tuple(below + above))
        for name, above in zip(names, upper, strict=True)
        for (_, _, leaf, doc_id), below in zip(sorted(parts[name], key=lambda x: x[:3]), trees[name][1], strict=True)
    ]


@pytest.fixture(scope="module")
def rows():
    """Made-up rows: a language with most of them, one with a single row, ten more, nulls, repeats and a long text."""
    rng = random.Random(3)
    ids = rng.sample(range(1000), 180)
    out = [(i, f"Text {i} é", "en" if i % 3 else f"x{i % 11}", f"s{i % 5}", i) for i in ids]
    out += [(2000, None, None, None, None), (2001, "", "only", "", 0), (2002, "Long text. " * 200_000, "en", "s", 1)]
    out += [(None, "no id", "en", "s", 1), (None, "no id either", "en", "s", 1)] + [(2003, "Again", "en", "s", 1)] * 9
    return [(*row, "clash", 1, "clash", 2) for row in out]


def _leaves(docs):
    digest = leaf_digest(*[F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")])
    return docs.select(F.col("lang").alias("part"), F.col("doc_id").alias("id"), digest.alias("digest"), "node", "place", "root")


def test_proofs_match_a_plain_tree(spark, rows):
    proved = prove_rows(_leaves(spark.createDataFrame(rows, SCHEMA).repartition(5)))
    assert proved.columns == ["part", "id", "digest", "node", "place", "subroot", "root", "proof"]
    got = proved.withColumn("folded", folded_root(F.col("digest"), F.col("proof"))).collect()
    found = [(r.id, r.digest, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in got]
    assert sorted(found, key=repr) == sorted(_expected(rows), key=repr)
    assert all(r.folded == r.root for r in got)


@pytest.mark.parametrize("count", [0, 1, 8, 9])
def test_small_tables(spark, rows, count):
    some = [row for row in rows if row[2] == "en"][:count]
    got = prove_rows(_leaves(spark.createDataFrame(some, SCHEMA))).collect()
    found = [(r.id, r.digest, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in got]
    assert sorted(found, key=repr) == (sorted(_expected(some), key=repr) if some else [])


def test_changed_letters_are_noticed(spark, rows, scratch_dir):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    texts = {row[0]: row[1] for row in rows}
    got = documents_manifest_query(spark, scratch_dir).where("doc_id is not null").collect()
    assert len(got) == len(rows) - 2
    for row in got:
        text = texts[row.doc_id] or ""
        changed = zlib.crc32(str(row.doc_id).encode()) % 3 == 0 and any("A" <= c <= "Z" for c in text)
        assert row.verified == (not changed)

