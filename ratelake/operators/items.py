"""Item lines: parse, type-check, select and check each priced service.

An item line is one element of a document's ``in_network`` array: a priced
service with its code, optional bundle components, and negotiated rates, each
rate holding provider references (or inline provider groups) and prices.

:func:`item_facts` parses every line once into a variant and derives, still
per line and inside the JVM, everything the rest of the job needs:

* whether the line is one JSON object and whether known members have the
  right JSON types (``malformed``),
* the code type and code, and whether the service is *listed* (type exactly
  CPT or HCPCS and code in the service list),
* the rules the line breaks, so that rejected lines can be reported and left
  out before anything is written.

Only the list join needs data from elsewhere; it is planned as a broadcast
hash join against the small service list, so item lines are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.functions.json import (
    absent,
    all_objects,
    arr,
    arr_ok,
    get,
    int_array_ok,
    is_obj,
    num_array_ok,
    num_ok,
    number_text,
    obj_ok,
    str_array_ok,
    str_ok,
    with_parsed_object,
)
from ratelake.sources.services import service_list, sized_for_broadcast

LISTED_CODE_TYPES = ("CPT", "HCPCS")

ITEM_TEXT_MEMBERS = (
    "negotiation_arrangement",
    "name",
    "billing_code_type",
    "billing_code_type_version",
    "billing_code",
    "description",
)
BUNDLE_TEXT_MEMBERS = ("billing_code_type", "billing_code_type_version", "billing_code", "description")
PRICE_TEXT_MEMBERS = ("negotiated_type", "expiration_date", "billing_class", "additional_information")


def string_member(v: str, key: str) -> str:
    """SQL: a member's text only when it is a JSON string, else NULL."""
    x = get(v, key)
    return f"(case when schema_of_variant({x}) = 'STRING' then variant_get({x}, '$', 'string') end)"


def _all(*conds: str) -> str:
    return "(" + " and ".join(conds) + ")"


def provider_entry_ok(e: str) -> str:
    """SQL: the known members of a provider entry have their JSON types."""
    tin = get(e, "tin")
    return _all(
        int_array_ok(get(e, "npi")),
        obj_ok(tin),
        str_ok(get(tin, "type")),
        str_ok(get(tin, "value")),
    )


def provider_groups_ok(x: str) -> str:
    """SQL: a ``provider_groups`` member is an array whose object entries are well typed."""
    return _all(arr_ok(x), all_objects(arr(x), "e", provider_entry_ok("e")))


def _price_ok(p: str) -> str:
    return _all(
        *[str_ok(get(p, m)) for m in PRICE_TEXT_MEMBERS],
        num_ok(get(p, "negotiated_rate")),
        str_array_ok(get(p, "service_code")),
        str_array_ok(get(p, "billing_code_modifier")),
    )


def _rate_ok(r: str) -> str:
    prices = get(r, "negotiated_prices")
    return _all(
        num_array_ok(get(r, "provider_references")),
        provider_groups_ok(get(r, "provider_groups")),
        arr_ok(prices),
        all_objects(arr(prices), "p", _price_ok("p")),
    )


def _bundle_ok(b: str) -> str:
    return _all(*[str_ok(get(b, m)) for m in BUNDLE_TEXT_MEMBERS])


def item_types_ok(v: str) -> str:
    """SQL: every known member of an item has its JSON type (null is fine)."""
    bundles = get(v, "bundled_codes")
    rates = get(v, "negotiated_rates")
    return _all(
        *[str_ok(get(v, m)) for m in ITEM_TEXT_MEMBERS],
        arr_ok(bundles),
        all_objects(arr(bundles), "b", _bundle_ok("b")),
        arr_ok(get(v, "covered_services")),
        arr_ok(rates),
        all_objects(arr(rates), "r", _rate_ok("r")),
    )


# Fast path of the type check. ``schema_of_variant`` of a whole item walks it
# once and merges the types of array elements: a non-object among objects, or
# a member whose type differs between elements, becomes VARIANT. A summary
# that is an object, has no VARIANT and gives every known member an allowed
# type proves the item well typed; any other summary (a few lines in a
# thousand) goes through the exact check, :func:`item_types_ok`. Member names
# are matched wherever they appear, so an unknown member that shares a name
# can only send a line to the exact check, never past it.
_NUMERIC = r"(?:TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\)|VOID)"
ITEM_SCHEMA_SUSPECT = "|".join(
    [
        r"\b(?:negotiation_arrangement|name|billing_code_type|billing_code_type_version|billing_code|description"
        r"|negotiated_type|expiration_date|billing_class|additional_information|type|value): (?!(?:STRING|VOID)[,>])",
        rf"\bnegotiated_rate: (?!{_NUMERIC}[,>])",
        rf"\bprovider_references: (?!(?:ARRAY<{_NUMERIC}>|VOID)[,>])",
        r"\bnpi: (?!(?:ARRAY<(?:TINYINT|SMALLINT|INT|BIGINT|VOID)>|VOID)[,>])",
        r"\b(?:service_code|billing_code_modifier): (?!(?:ARRAY<(?:STRING|VOID)>|VOID)[,>])",
        r"\b(?:bundled_codes|covered_services|negotiated_rates|negotiated_prices|provider_groups): (?!ARRAY<|VOID[,>])",
        r"\btin: (?!OBJECT<|VOID[,>])",
    ]
)


def item_types_clean(schema: F.Column) -> F.Column:
    """True when an item's type summary alone proves every known member well typed."""
    return schema.startswith("OBJECT<") & ~schema.contains("VARIANT") & ~schema.rlike(ITEM_SCHEMA_SUSPECT)


def _fields(conds: list[tuple[str, str]]) -> str:
    """SQL: the names whose condition holds, as an array."""
    return "array_compact(array(" + ", ".join(f"case when {c} then '{n}' end" for n, c in conds) + "))"


def _price_missing(p: str) -> str:
    base = "negotiated_rates.negotiated_prices."
    return _fields(
        [(base + m, absent(get(p, m))) for m in ("negotiated_type", "billing_class", "expiration_date", "negotiated_rate")]
        + [
            (
                "service_code",
                f"({get(p, 'billing_class')} is not null and try_variant_get({p}, '$.billing_class', 'string') = 'professional' "
                f"and {absent(get(p, 'service_code'))})",
            )
        ]
    )


def _rate_missing(r: str) -> str:
    prices = get(r, "negotiated_prices")
    own = _fields(
        [
            ("negotiated_rates.negotiated_prices", absent(prices)),
            (
                "negotiated_rates.provider",
                f"({absent(get(r, 'provider_references'))} and {absent(get(r, 'provider_groups'))})",
            ),
        ]
    )
    below = f"flatten(transform(coalesce({arr(prices)}, array()), p -> case when {is_obj('p')} then {_price_missing('p')} else array() end))"
    return f"concat({own}, {below})"


def item_missing_fields(v: str) -> str:
    """SQL: the required fields a listed item lacks, as dotted paths, each once.

    The pseudo-field ``service_code`` marks a professional price without its
    place-of-service list; it is reported under its own rule.
    """
    rates = get(v, "negotiated_rates")
    bundles = get(v, "bundled_codes")
    top = _fields(
        [(m, absent(get(v, m))) for m in ("name", "billing_code_type_version", "negotiation_arrangement", "negotiated_rates")]
    )
    in_rates = f"flatten(transform(coalesce({arr(rates)}, array()), r -> case when {is_obj('r')} then {_rate_missing('r')} else array() end))"
    in_bundles = (
        f"flatten(transform(coalesce({arr(bundles)}, array()), b -> case when {is_obj('b')} then "
        + _fields([(f"bundled_codes.{m}", absent(get("b", m))) for m in ("billing_code_type", "billing_code", "billing_code_type_version")])
        + " else array() end))"
    )
    return f"array_distinct(concat({top}, {in_rates}, {in_bundles}))"


# An array whose elements are only looked at to tell that it is there.
_PRESENT = "array<struct<__ratelake_probe:boolean>>"
_PRICE_MEMBERS = f"struct<negotiated_type:string,billing_class:string,expiration_date:string,negotiated_rate:double,service_code:{_PRESENT}>"
_REQUIRED_MEMBERS = (
    "struct<name:string,billing_code_type_version:string,negotiation_arrangement:string,"
    "bundled_codes:array<struct<billing_code_type:string,billing_code:string,billing_code_type_version:string>>,"
    f"negotiated_rates:array<struct<provider_references:{_PRESENT},provider_groups:{_PRESENT},negotiated_prices:array<{_PRICE_MEMBERS}>>>>"
)


def item_complete(v: str) -> str:
    """SQL: true only if a listed item has every field that :func:`item_missing_fields` looks for.

    One typed read replaces the walk over all rates and prices, which copies
    every value it visits. A value that is missing, null or of another type
    reads as NULL, so the few items that have one are left to the exact walk.
    """

    def there(x: str, *members: str) -> str:
        return " and ".join(f"{x}.{m} is not null" for m in members)

    price = (
        there("p", "negotiated_type", "billing_class", "expiration_date", "negotiated_rate")
        + " and (p.billing_class != 'professional' or p.service_code is not null)"
    )
    rate = (
        "(r.provider_references is not null or r.provider_groups is not null) "
        f"and r.negotiated_prices is not null and forall(r.negotiated_prices, p -> p is null or ({price}))"
    )
    bundle = there("b", "billing_code_type", "billing_code", "billing_code_type_version")
    return (
        f"exists(array(try_variant_get({v}, '$', '{_REQUIRED_MEMBERS}')), i -> "
        + there("i", "name", "billing_code_type_version", "negotiation_arrangement", "negotiated_rates")
        + f" and forall(i.negotiated_rates, r -> r is null or ({rate}))"
        + f" and (i.bundled_codes is null or forall(i.bundled_codes, b -> b is null or ({bundle}))))"
    )


def rate_reference_ids(v: str) -> str:
    """SQL: the group ids (key text) that the object rates of an item list, each once."""
    rates = arr(get(v, "negotiated_rates"))
    ids = f"array_compact(transform({arr(get('r', 'provider_references'))}, x -> {number_text('x')}))"
    return f"array_distinct(flatten(transform(filter(coalesce({rates}, array()), r -> {is_obj('r')}), r -> coalesce({ids}, array()))))"


def item_facts(network_lines: DataFrame, service_codes: DataFrame) -> DataFrame:
    """Per item line: the parsed item, its code, whether it is listed, and its rules.

    Columns: source_id, shard, line_no, v (variant, NULL unless one JSON
    object), json_ok, wrong_type, code_type, code, listed, missing
    (array<string> of required fields, listed lines only), missing_keys
    (array<string>: billing_code_type and billing_code when absent), rules
    (array<string>; empty for a clean line).
    """
    parsed = with_parsed_object(network_lines.select("source_id", "shard", "line_no", "line"), "line", "v").drop("line")
    summarized = parsed.withColumn("_schema", F.expr("schema_of_variant(v)"))
    well_typed = F.when(item_types_clean(F.col("_schema")), F.lit(True)).otherwise(F.expr(item_types_ok("v")))
    typed = summarized.select(
        "source_id",
        "shard",
        "line_no",
        "v",
        F.col("v").isNotNull().alias("json_ok"),
        (F.col("v").isNotNull() & ~well_typed).alias("wrong_type"),
        F.expr(string_member("v", "billing_code_type")).alias("code_type"),
        F.expr(string_member("v", "billing_code")).alias("code"),
        F.expr(f"{get('v', 'covered_services')} is not null").alias("has_covered_services"),
        F.expr(
            "array_compact(array("
            f"case when {absent(get('v', 'billing_code_type'))} then 'billing_code_type' end, "
            f"case when {absent(get('v', 'billing_code'))} then 'billing_code' end))"
        ).alias("missing_keys"),
    )
    # The service list is a hand-made list that does not grow with the
    # documents. It is broadcast after its distinct codes are counted and
    # found under a fixed bound; a longer list is left to the planner, which
    # then shuffles both sides on the code.
    codes = sized_for_broadcast(service_list(service_codes)).withColumnRenamed("billing_code", "_listed_code")
    joined = typed.join(codes, typed["code"] == codes["_listed_code"], "left")
    listed = (
        F.col("json_ok")
        & F.col("code_type").isin(*LISTED_CODE_TYPES)
        & F.col("_listed_code").isNotNull()
    )
    with_listed = joined.withColumn("listed", listed).drop("_listed_code")
    missing = f"case when {item_complete('v')} then cast(array() as array<string>) else {item_missing_fields('v')} end"
    with_missing = with_listed.withColumn("missing", F.when(F.col("listed"), F.expr(missing)))
    rules = F.expr(
        """
        case when not json_ok or wrong_type then array('malformed')
        else array_compact(array(
            case when size(missing_keys) > 0 then 'missing_key' end,
            case when has_covered_services then 'covered_services' end,
            case when listed and exists(missing, m -> m != 'service_code') then 'missing_field' end,
            case when listed and array_contains(missing, 'service_code') then 'service_code' end))
        end
        """
    )
    return with_missing.withColumn("rules", rules).drop("has_covered_services")


def kept_items(facts: DataFrame) -> DataFrame:
    """Listed item lines that break no rule: the services the output is made of."""
    return facts.where(F.col("listed") & (F.size("rules") == 0)).select(
        "source_id", "shard", "line_no", "v", "code_type", "code"
    )
