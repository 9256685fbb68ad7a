"""Provider clusters against a union-find over the same NPI-TIN links."""

from __future__ import annotations

from ratelake.plans.providers import provider_entity_clusters

SCHEMA = (
    "source_id string, provider_parent string, shard string, line_no bigint, rate_index bigint, "
    "entry_index bigint, provider_npi_list array<bigint>, provider_tin_type string, provider_tin_value string"
)


def _union_find(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for npis, tin_type, tin_value in rows:
        tin = ("tin", tin_type, tin_value)
        find(tin)
        for n in npis:
            if n is not None:
                parent[find(("npi", n))] = find(tin)
    comps = {}
    for node in list(parent):
        comps.setdefault(find(node), []).append(node)
    out = {}
    for members in comps.values():
        npis = sorted(n[1] for n in members if n[0] == "npi")
        tins = [n for n in members if n[0] == "tin"]
        for n in npis:
            out[n] = (min(npis), len(npis), len(tins))
    return out


def _entries(rows):
    return [
        ("d", "provider_references", "s", i, -1, 0, npis, tin_type, tin_value)
        for i, (npis, tin_type, tin_value) in enumerate(rows)
    ]


def test_long_chain_star_and_odd_entries(spark):
    rows = []
    # A chain of 40 NPIs, each TIN linking two neighbours, numbered so that
    # the smallest NPI sits at the far end: plain propagation would need 40
    # rounds to carry it across.
    for i in range(40):
        rows.append(([1000 - i, 1000 - i - 1], "ein", f"chain-{i}"))
    # A star: one TIN with many NPIs, one of them repeated.
    rows.append(([5, 7, 9, 7, 11], "ein", "star"))
    # The same TIN value under another type is another TIN.
    rows.append(([12], "EIN", "star"))
    # An NPI under two TINs joins them; a null NPI and an empty list link nothing.
    rows.append(([11, 13], "npi", "13"))
    rows.append(([None], "ein", "nothing"))
    rows.append(([], "ein", "empty"))
    df = spark.createDataFrame(_entries(rows), SCHEMA)
    got = {r.npi: (r.cluster, r.npis, r.tins) for r in provider_entity_clusters(df).collect()}
    want = _union_find([r for r in rows if any(n is not None for n in r[0])])
    assert got == want
    assert got[1000] == (960, 41, 40)
    assert got[13] == (5, 5, 2)
