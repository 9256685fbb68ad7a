"""Brute-force statements of the selection rules, in plain Python over json.loads.

These restate what the Spark jobs compute, one line at a time, with no
shared code, so that the tests compare two independent readings of the same
rules on small inputs.
"""

from __future__ import annotations

import json
from decimal import Decimal

LISTED_TYPES = ("CPT", "HCPCS")


def _bad_constant(name):
    raise ValueError(name)


def parse_object(text):
    """The line as a dict if it is exactly one JSON object, else None."""
    try:
        value = json.loads(
            text, parse_float=Decimal, parse_constant=_bad_constant
        )
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def is_num(x):
    return isinstance(x, (int, Decimal)) and not isinstance(x, bool)


def is_int(x):
    return isinstance(x, int) and not isinstance(x, bool)


def absent(d, k):
    return d.get(k) is None


def str_ok(d, k):
    return d.get(k) is None or isinstance(d.get(k), str)


def arr_ok(d, k):
    return d.get(k) is None or isinstance(d.get(k), list)


def objs(x):
    return [(i, e) for i, e in enumerate(x or []) if isinstance(e, dict)]


def entry_ok(e):
    npi = e.get("npi")
    if npi is not None and not (isinstance(npi, list) and all(v is None or is_int(v) for v in npi)):
        return False
    tin = e.get("tin")
    if tin is not None and not isinstance(tin, dict):
        return False
    if isinstance(tin, dict) and not (str_ok(tin, "type") and str_ok(tin, "value")):
        return False
    return True


def groups_ok(d, k):
    if not arr_ok(d, k):
        return False
    return all(entry_ok(e) for _, e in objs(d.get(k)))


def str_list_ok(d, k):
    v = d.get(k)
    return v is None or (isinstance(v, list) and all(x is None or isinstance(x, str) for x in v))


def item_types_ok(v):
    for k in ("negotiation_arrangement", "name", "billing_code_type", "billing_code_type_version", "billing_code", "description"):
        if not str_ok(v, k):
            return False
    for k in ("bundled_codes", "covered_services", "negotiated_rates"):
        if not arr_ok(v, k):
            return False
    for _, b in objs(v.get("bundled_codes")):
        if not all(str_ok(b, k) for k in ("billing_code_type", "billing_code_type_version", "billing_code", "description")):
            return False
    for _, r in objs(v.get("negotiated_rates")):
        refs = r.get("provider_references")
        if refs is not None and not (isinstance(refs, list) and all(x is None or is_num(x) for x in refs)):
            return False
        if not groups_ok(r, "provider_groups") or not arr_ok(r, "negotiated_prices"):
            return False
        for _, p in objs(r.get("negotiated_prices")):
            if not all(str_ok(p, k) for k in ("negotiated_type", "expiration_date", "billing_class", "additional_information")):
                return False
            if p.get("negotiated_rate") is not None and not is_num(p.get("negotiated_rate")):
                return False
            if not (str_list_ok(p, "service_code") and str_list_ok(p, "billing_code_modifier")):
                return False
    return True


def item_missing(v):
    out = set()
    for k in ("name", "billing_code_type_version", "negotiation_arrangement", "negotiated_rates"):
        if absent(v, k):
            out.add(k)
    for _, r in objs(v.get("negotiated_rates") if isinstance(v.get("negotiated_rates"), list) else []):
        if absent(r, "negotiated_prices"):
            out.add("negotiated_rates.negotiated_prices")
        if absent(r, "provider_references") and absent(r, "provider_groups"):
            out.add("negotiated_rates.provider")
        for _, p in objs(r.get("negotiated_prices") if isinstance(r.get("negotiated_prices"), list) else []):
            for k in ("negotiated_type", "billing_class", "expiration_date", "negotiated_rate"):
                if absent(p, k):
                    out.add("negotiated_rates.negotiated_prices." + k)
            if p.get("billing_class") == "professional" and absent(p, "service_code"):
                out.add("service_code")
    for _, b in objs(v.get("bundled_codes") if isinstance(v.get("bundled_codes"), list) else []):
        for k in ("billing_code_type", "billing_code", "billing_code_type_version"):
            if absent(b, k):
                out.add("bundled_codes." + k)
    return out


def id_text(x):
    """Key text of a JSON number: integers without fraction, others without trailing zeros."""
    if is_int(x):
        return str(x)
    d = Decimal(x)
    if d == d.to_integral_value():
        return str(int(d))
    s = format(d, "f")
    return s.rstrip("0").rstrip(".") if "." in s else s


def item_rules(line, codes):
    v = parse_object(line)
    if v is None or not item_types_ok(v):
        return v, False, ["malformed"]
    code_type = v.get("billing_code_type")
    code = v.get("billing_code")
    listed = code_type in LISTED_TYPES and isinstance(code, str) and code in codes
    rules = []
    if absent(v, "billing_code_type") or absent(v, "billing_code"):
        rules.append("missing_key")
    if "covered_services" in v:
        rules.append("covered_services")
    if listed:
        miss = item_missing(v)
        if miss - {"service_code"}:
            rules.append("missing_field")
        if "service_code" in miss:
            rules.append("service_code")
    return v, listed, rules


def provider_base(line):
    v = parse_object(line)
    if v is None:
        return None, ["malformed"], None
    gid = v.get("provider_group_id")
    if (gid is not None and not is_num(gid)) or not groups_ok(v, "provider_groups"):
        return v, ["malformed"], None
    rules = []
    if gid is None:
        rules.append("missing_key")
    if "location" in v:
        rules.append("location")
    return v, rules, (id_text(gid) if gid is not None else None)


def provider_missing(v):
    out = set()
    if absent(v, "provider_groups"):
        out.add("provider_groups")
    for _, e in objs(v.get("provider_groups") if isinstance(v.get("provider_groups"), list) else []):
        if absent(e, "npi"):
            out.add("provider_groups.npi")
        tin = e.get("tin") if isinstance(e.get("tin"), dict) else {}
        if absent(tin, "type"):
            out.add("provider_groups.tin.type")
        if absent(tin, "value"):
            out.add("provider_groups.tin.value")
    return out


def select(network_rows, provider_rows, codes):
    """The whole selection over row dicts: rejects, kept prices, referenced groups, entries."""
    codes = {c for c in codes if c is not None}
    report = set()
    prices = []
    rates = []
    inline = []
    referenced = set()
    for r in network_rows:
        v, listed, rules = item_rules(r["line"], codes)
        key = (r["source_id"], r["shard"], r["line_no"])
        for rule in rules:
            report.add((r["source_id"], "in_network", r["shard"], r["line_no"], rule))
        if not listed or rules:
            continue
        for ri, rate in objs(v.get("negotiated_rates")):
            refs_present = "provider_references" in rate
            ids = [id_text(x) for x in rate.get("provider_references") or [] if x is not None]
            rates.append((*key, ri, "references" if refs_present else "inline", tuple(ids)))
            referenced.update((r["source_id"], i) for i in ids)
            for pi, p in objs(rate.get("negotiated_prices")):
                rate_val = p.get("negotiated_rate")
                prices.append(
                    (
                        *key,
                        ri,
                        pi,
                        p.get("negotiated_type") or "",
                        float(rate_val) if rate_val is not None else None,
                        p.get("expiration_date") or "",
                        p.get("billing_class") or "",
                        tuple(p.get("service_code") or []),
                        tuple(p.get("billing_code_modifier") or []),
                        p.get("additional_information") or "",
                    )
                )
            if not refs_present:
                for ei, e in objs(rate.get("provider_groups")):
                    inline.append((*key, ri, ei))
    groups = []
    for r in provider_rows:
        v, rules, gid = provider_base(r["line"])
        is_ref = gid is not None and (r["source_id"], gid) in referenced
        if "malformed" not in rules and is_ref and provider_missing(v):
            rules = rules + ["missing_field"]
        for rule in rules:
            report.add((r["source_id"], "provider_references", r["shard"], r["line_no"], rule))
        if is_ref and not rules:
            groups.append((r["source_id"], r["shard"], r["line_no"], gid))
    return {
        "report": report,
        "prices": prices,
        "rates": rates,
        "referenced": referenced,
        "groups": groups,
        "inline": inline,
    }
