"""Each corpus operator against a plain restatement of its rule, on small made-up texts with odd rows among them."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from ratelake.llm.language_model import gram_scores, node_key, score_texts
from ratelake.llm.license_notices import LICENSE_NOTICES
from ratelake.llm.licenses import bands_for, find_licenses
from ratelake.llm.line_dedup import drop_repeated_lines
from ratelake.llm.mixing import mix_sources
from ratelake.llm.near_duplicates import drop_near_duplicates, linked_values, near_duplicates
from ratelake.llm.packing import pack
from ratelake.llm.quality_model import classify_quality, isotonic, keep_good_quality
from ratelake.llm.quality_rules import apply_quality_rules
from ratelake.llm.secrets import find_secrets
from ratelake.llm.vector_search import top_k, whole_vectors

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, row long, fp string, place int, words string"


def _prose(rng, words):
    return " ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def rows():
    """Made-up prose with copies, near copies, repeated passages, and rows with nulls and without words."""
    rng = random.Random(7)
    texts = ["\n".join(_prose(rng, rng.randint(5, 14)) for _ in range(rng.randint(1, 12))) for _ in range(60)]
    texts += [texts[3], texts[3], texts[5].replace("alpha", "omega", 1), texts[8] + " " + texts[9]]
    texts += ["", " \n\t", None, "Ünïcode wörds stay whole\x1cas they are", "one", "same line\n" * 40, texts[11] * 30, "An end<|endoftext|> mark <|endoftext|>"]
    out = [(i, text, ["en", "de", None][i % 3], f"s{i % 4}") for i, text in enumerate(texts)]
    out += [(None, texts[0], "en", None), (5, texts[5], "de", "s1")]
    return [(*x, 0, 1, "x", 2, "clash") for x in out]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def _fingerprint(text):
    words = _words(_lower(text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_all_pairs(docs, rows):
    prints = [_fingerprint(row[1]) for row in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    expected = Counter((r[0], f"{p:016x}", smallest[g]) for r, p, g in zip(rows, prints, group, strict=True))
    assert Counter(map(tuple, near_duplicates(docs).collect())) == expected
    kept = [row["doc_id"] for row in drop_near_duplicates(docs).collect()]
    assert sorted(kept) == sorted({x for x in smallest.values() if x is not None})


def test_rows_without_an_id_are_deduplicated_too(spark):
    rng = random.Random(3)
    a, b, c = (" ".join(f"{rng.randrange(10**6)}" for _ in range(40)) for _ in range(3))
    docs = spark.createDataFrame([(1, a), (None, a), (None, b), (None, b), (None, c)], "doc_id long, text string")
    assert Counter(map(tuple, drop_near_duplicates(docs).collect())) == Counter([(1, a), (None, b), (None, c)])


@pytest.mark.parametrize("radius", [0, 2, 4])
def test_tree_search_connects_all_values_within_the_radius(radius):
    rng = np.random.default_rng(radius)
    centres = rng.integers(0, 2**63, 12, dtype=np.uint64)
    values = np.unique([c ^ np.uint64(1 << int(rng.integers(64)) | 1 << int(rng.integers(64))) for c in centres for _ in range(20)])
    u, v = linked_values(np.zeros(len(values), np.int64), values, np.ones(len(values), bool), radius)
    root = dict(zip(u.tolist(), v.tolist(), strict=True))
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= radius
    label = np.arange(len(values))
    while (low := np.where(near, label[None, :], len(values)).min(1)).tolist() != label.tolist():
        label = low
    assert [root.get(x, x) for x in values.tolist()] == values[label].tolist()


def test_secret_spans(spark):
    # Made-up credentials.
    texts = {
        1: 'x API_KEY: "abc.DEF/123" token=abc',
        2: "AKIA" + "Z9" * 8 + " and AKIASHORT",
        3: "é " + "0123456789abcdef" * 2,
        4: "key q8Zr2LxV0nTb7KpW4mYc9sDf end, file some-long-file-name-2024-01-05",
        5: None,
    }
    found = {r["doc_id"]: r for r in find_secrets(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), RANKS).collect()}
    assert [found[i]["spans"] for i in range(1, 6)] == ["assign:2:23", "access:0:20", "hex:2:34", "random:4:28", ""]
    assert found[1]["base_sha256"] == hashlib.sha256(b"assign:2:23").hexdigest()
    assert found[4]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert (found[1]["n_assign"], found[2]["n_access"], found[3]["n_hex"]) == (1, 1, 1)


def test_random_keys_are_found_behind_words(spark):
    # Made-up keys.
    rng = random.Random(5)
    keys = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=20)) for _ in range(300)]
    path = "/download/reports/department/quarterly/"
    count = lambda texts: sum(r["n_random"] for r in find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), RANKS).collect())
    assert count([path + key for key in keys]) >= count(keys) > 290
    assert count([path + hashlib.sha1(b"x").hexdigest().upper()]) == 0


def test_quality_counts_match_a_plain_count(docs, rows):
    def count(text):
        words = _words(text)
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        seen = Counter(runs)
        repeated = {p for i, run in enumerate(runs) if seen[run] > 1 for p in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if _words(x)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated), failed

    got = apply_quality_rules(docs).collect()
    assert Counter(tuple(r)[:7] for r in got) == Counter((r[0], *count(r[1])) for r in rows)
    assert not any(r["kept"] and r["base_failed"] for r in got)


def test_licence_notices(spark):
    texts = [
        (1, "Some words.\nReleased under the MIT License. More words"),
        (2, "é, LICENSED UNDER the apache license -- version 2.0!"),
        (3, "A licence is a permission and this text has none at all"),
        (4, None),
        (5, "word " * 3000 + "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following terms are met"),
    ]
    found = find_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    text = dict(texts)
    assert {(r["doc_id"], r["license"]): text[r["doc_id"]][r["start"] : r["end"]][:25] for r in found} == {
        (1, "MIT"): "Released under the MIT Li", (2, "Apache-2.0"): "LICENSED UNDER the apache", (5, "BSD"): "Redistribution and use in",
    }
    assert 1 - (1 - 0.5) ** bands_for(0.5, rows=1, certainty=0.99) >= 0.99


def test_related_licences_are_told_apart(spark):
    notices = [(name, text) for name, texts in LICENSE_NOTICES.items() for text in texts]
    docs = spark.createDataFrame([(i, f"Some words before. {text} And some after.") for i, (_, text) in enumerate(notices)], "doc_id long, text string")
    found = sorted((r["doc_id"], r["license"]) for r in find_licenses(docs).collect())
    assert found == [(i, name) for i, (name, _) in enumerate(notices)]


def test_top_k_matches_all_scores(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(0, 0.2, 8).round(2).tolist()) for i in range(300)]
    vectors += [(300, vectors[0][1]), (301, None), (302, [0.1, None] + [0.0] * 6), (303, [float("nan")] * 8), (None, [1.0] * 8)]
    frame = whole_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"))
    got = sorted(map(tuple, top_k(frame, frame.where("vec_id % 50 = 0"), 5).collect()))
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors[:301]}
    expected = []
    for q in range(0, 301, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    assert got == expected


def test_repeated_lines_go_after_their_first_place(spark):
    passage = "The first line of a passage. The second line of it. The third line ends here. "
    texts = [(1, "Intro one. " + passage + "Own end."), (2, passage + "Other end."), (3, "No. Yes. No. Yes. No. Yes."), (4, ""), (5, None),
             (6, "A start.\n" + passage + passage)]
    left = drop_repeated_lines(spark.createDataFrame([(*x, 1) for x in texts], "doc_id long, text string, gone int"))
    assert left.columns == ["doc_id", "text", "gone"]
    assert {r["doc_id"]: r["text"] for r in left.collect()} == {
        1: texts[0][1], 2: "Other end.", 3: texts[2][1], 4: "", 5: None, 6: "A start.\n"}


def test_long_runs_of_short_repeated_lines_go(spark):
    menu = "".join(f"Item {i}\n" for i in range(12))
    texts = [(1, "Lunch today\n" + menu), (2, "Dinner today\n" + menu + "Closed on Monday\n")]
    left = drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in left.collect()} == {1: texts[0][1], 2: "Dinner today\nClosed on Monday\n"}


def test_fifty_repeated_words_go_without_whole_sentences(spark):
    rng = random.Random(4)
    words = lambda n: " ".join(f"{rng.randrange(16 ** rng.randint(1, 9)):x}" for _ in range(n))
    passages = [words(50) for _ in range(60)]
    texts = [(i, f"{words(i % 13)} {p} {words(i % 7)}") for i, p in enumerate(passages)]
    texts += [(100 + i, f"{words(i % 11)} {p} {words(i % 17)}") for i, p in enumerate(passages)]
    texts += [(200, "Own words " + " ".join(passages[0].split()[:12]) + " and more of them")]
    left = {r["doc_id"]: r["text"] for r in drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert all(left[i] == text for i, text in texts if i < 100 or i == 200)
    assert all(len(text.split()) - len(left[i].split()) >= 20 for i, text in texts if 100 <= i < 200)


def test_quality_model_learns_and_keeps(spark):
    rng = random.Random(1)
    good = [_prose(rng, 40) for _ in range(200)]
    texts = [(i, text if i % 4 else text.replace(" ", "*** ")) for i, text in enumerate(good)] + [(900, None), (901, ""), (None, "x")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)] + [(900, None)], "doc_id long, quality int")
    scored = {r["doc_id"]: r for r in classify_quality(docs, labels).collect()}
    assert len(scored) == len(texts) and all(0 <= r["score"] <= 1 for r in scored.values())
    held = [i for i in range(200) if zlib.crc32(str(i).encode()) % 4 == 2]
    assert all(scored[i]["held_out"] for i in held)
    assert np.mean([scored[i]["predicted"] == (i % 4 > 0) for i in held]) > 0.95
    kept = {r["doc_id"] for r in keep_good_quality(docs, labels).collect()}
    assert kept == {i for i, r in scored.items() if r["predicted"]}
    assert isotonic(np.array([0.0, 1.0, 0.5, 2.0]), np.ones(4)).tolist() == [0.0, 0.75, 0.75, 2.0]
    unknown = classify_quality(docs, labels.where("false")).collect()
    assert {r["score"] for r in unknown} == {0.5}


def test_packing_is_an_exact_round_trip(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = pack(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), RANKS, length=64).collect()
    texts = {r[0]: r[1] for r in rows if r[0] is not None}
    joined = {i: b"".join(p["ids"] for p in sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])) for i in texts}
    for i, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(joined[i], "<u4").tolist() == ids
    sizes = Counter()
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == sizes[p["sequence_id"]]
        sizes[p["sequence_id"]] += p["length"]
    assert [n for s, n in sorted(sizes.items())][:-1] == [64] * (len(sizes) - 1)


def test_mixing_gives_shortages_to_siblings_first(spark):
    rows = [(i, "x" * 40, domain, lang, "s") for i, (domain, lang) in enumerate(
        [("web", "en")] * 100 + [("web", "de")] * 10 + [("books", "en")] * 400 + [(None, "en")] * 90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string, source string")
    mixed = mix_sources(docs, budget_share=0.5, max_epochs=1)
    taken = Counter((r["domain"], r["lang"]) for r in mixed.collect())
    # 100 documents for each domain; the unnamed one has 90, which leaves 105 for the others. "de" has 10, so "en" beside it takes 95.
    assert taken["web", "de"] == 10 and abs(taken["web", "en"] - 95) <= 1
    assert abs(taken["books", "en"] - 105) <= 2 and taken[None, "en"] == 90
    again = mix_sources(docs, budget_share=0.5, max_epochs=1)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, mixed.collect()))


def test_pipeline_mixture_meets_weights_and_keeps_documents(spark):
    langs = ["en"] * 610 + ["de"] * 170 + ["fr"] * 130 + ["es"] * 90
    docs = spark.createDataFrame([(i, "x" * 40, lang, "web1") for i, lang in enumerate(langs)], "doc_id long, text string, lang string, source string")
    mixed = corpus_pipeline.mixture(spark, docs, "").collect()
    taken = Counter(r["lang"] for r in mixed)
    assert {r["doc_id"] for r in mixed} == set(range(len(langs)))
    for lang, share in {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}.items():
        assert abs(taken[lang] / len(mixed) - share) < 0.005


def test_language_model_scores(docs, rows):
    scored = score_texts(docs).collect()
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    tokens = [(row[0], [*_words(_lower(row[1])), None]) for row in rows]
    counts = Counter(w for i, words in tokens if not held(i) for w in words)
    n, v = sum(counts.values()), len(counts)
    expected = sorted((str(i), held(i), len(w), sum(counts[x] > 0 for x in w), n, round(sum(math.log10((counts[x] + 1) / (n + v + 1)) for x in w), 6))
                      for i, w in tokens)
    assert sorted((str(r[0]), *tuple(r)[1:5], round(r["base_score"], 6)) for r in scored) == expected
    assert all(r["score"] < 0 for r in scored)


def test_language_model_knows_long_words_in_new_texts(spark):
    """Long made-up words of the same few syllables: contexts of a few bytes alone can't tell which word it is."""
    rng = random.Random(3)
    syllables = "an ber cho del eth fir gon hul ist jor kam lin mor nex ost".split()
    words = ["".join(rng.choices(syllables, k=6)) for _ in range(300)]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(words, k=100))) for i in range(300)], "doc_id long, text string")
    held = [r for r in score_texts(docs).collect() if r["held_out"]]
    assert held and all(r["score"] > r["base_score"] - 0.8 * r["n_tokens"] for r in held)


def test_language_model_scores_do_not_depend_on_table_sizes(docs):
    whole, joined = ({(r["doc_id"], r["bytes"]): r for r in score_texts(docs, *sizes).withColumn("bytes", F.round(F.col("score") / F.col("bits_per_byte"), 3)).collect()}
                     for sizes in ((), (3, 20)))
    assert whole.keys() == joined.keys()
    for key, row in whole.items():
        assert (row["n_known"], row["n_tokens"]) == (joined[key]["n_known"], joined[key]["n_tokens"])
        assert math.isclose(row["score"], joined[key]["score"], rel_tol=1e-4) and math.isclose(row["base_score"], joined[key]["base_score"], rel_tol=1e-9)


def test_language_model_keeps_near_certain_branches_finite():
    """A branch taken a thousand million times must leave its sibling a chance."""
    keys = node_key(0, np.zeros(1, np.int64), np.ones(1, np.int64))
    rare = gram_scores(np.array([0, 128]), keys, np.array([np.log(1e9)], np.float32))
    assert np.isfinite(rare).all() and abs(rare[0] - rare[1] + 9) < 0.01


def test_empty_tables(empty, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (
        near_duplicates(empty), drop_near_duplicates(empty), find_secrets(empty, RANKS), apply_quality_rules(empty), find_licenses(empty),
        drop_repeated_lines(empty), classify_quality(empty, labels), keep_good_quality(empty, labels), pack(empty, RANKS),
        mix_sources(empty, levels=("lang", "source")), score_texts(empty),
    ):
        assert result.count() == 0


def test_clashing_columns_stay(docs):
    assert drop_repeated_lines(docs).columns == docs.columns
    assert mix_sources(docs, levels=("lang", "source")).columns == [*docs.columns, "mix_epoch"]
    assert drop_near_duplicates(docs).columns == docs.columns
