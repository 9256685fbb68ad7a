"""Provider analyses: prices per provider, provider directories and group reports.

``price_by_provider`` is the flat warehouse table: one row per kept price,
provider entry and NPI position. It is built with two equi-joins:

1. the distinct group ids of each references rate against the kept provider
   groups, on (source_id, provider_group_id), giving the entries per rate;
2. the prices against those entries, on the rate's location.

Both joins are shuffled on their keys, so a document with a tenth of all
lines still spreads over every task, and AQE splits partitions that a hot
group makes skewed. The NPI explode comes last, after the joins.

The analyses that need only totals or the lowest price per provider do not
start from that table. Prices are first reduced per set of provider groups that
rates refer to (``set_prices``) and then meet the set's tax ids (``set_members``)
or its classes of NPIs (``npi_classes``): NPIs that are in exactly the same
groups have the same prices, so the work is done once per class and its NPIs
are named last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelake.functions.json import arr, get, is_obj, number_text, with_parsed_object
from ratelake.operators import flatten
from ratelake.operators.headers import header_payers, plan_headers
from ratelake.operators.joins import per_document
from ratelake.operators.items import item_facts
from ratelake.operators.providers import provider_facts
from ratelake.operators.selection import RateSelection
from ratelake.session import materialize
from ratelake.sources.tables import RateTables

RATE_KEY = ["source_id", "shard", "line_no", "rate_index"]


def _load(spark: SparkSession, tables_dir: str) -> tuple[RateTables, RateSelection]:
    t = RateTables.load(spark, tables_dir)
    return t, RateSelection(t.network_lines, t.provider_lines, t.service_codes)


def kept_group_entries(sel: RateSelection) -> DataFrame:
    """Entries of kept provider groups, keyed by document and group id."""
    return flatten.group_entries(sel.referenced_groups).select(
        "source_id",
        "provider_group_id",
        F.col("shard").alias("group_shard"),
        F.col("line_no").alias("group_line_no"),
        "entry_index",
        "provider_npi_list",
        "provider_tin_type",
        "provider_tin_value",
    )


def rate_entries(sel: RateSelection) -> DataFrame:
    """Per kept rate, the provider entries it applies to.

    References rates reach the entries of every kept group whose id they list
    (an id listed twice counts once; a group defined twice gives both).
    Inline rates carry their own entries, with an empty group location.
    """
    ids = sel.rates.where(F.col("provider_form") == "references").select(
        *RATE_KEY, F.explode(F.array_distinct("in_nr_provider_references")).alias("provider_group_id")
    )
    referenced = ids.join(kept_group_entries(sel), ["source_id", "provider_group_id"])
    inline = flatten.inline_entries(sel.rates).select(
        *RATE_KEY,
        F.lit("").alias("provider_group_id"),
        F.lit("").alias("group_shard"),
        F.lit(-1).cast("bigint").alias("group_line_no"),
        "entry_index",
        "provider_npi_list",
        "provider_tin_type",
        "provider_tin_value",
    )
    return referenced.select(*inline.columns).unionByName(inline)


def price_by_provider(sel: RateSelection) -> DataFrame:
    """One row per kept price, provider entry and NPI position."""
    prices = sel.priced.select(
        *RATE_KEY,
        "price_index",
        F.col("in_billing_code_type").alias("billing_code_type"),
        F.col("in_billing_code").alias("billing_code"),
        F.col("in_np_negotiated_type").alias("negotiated_type"),
        F.col("in_np_billing_class").alias("billing_class"),
        F.col("in_np_negotiated_rate").alias("negotiated_rate"),
        F.col("in_np_expiration_date").alias("expiration_date"),
    )
    joined = prices.join(rate_entries(sel), RATE_KEY)
    return joined.select(
        *RATE_KEY,
        "price_index",
        "group_shard",
        "group_line_no",
        "entry_index",
        F.posexplode("provider_npi_list").alias("npi_index", "npi"),
        "billing_code_type",
        "billing_code",
        "negotiated_type",
        "billing_class",
        "negotiated_rate",
        "expiration_date",
        "provider_group_id",
        "provider_tin_type",
        "provider_tin_value",
    ).select(
        *RATE_KEY,
        "price_index",
        "group_shard",
        "group_line_no",
        "entry_index",
        F.col("npi_index").cast("bigint").alias("npi_index"),
        "billing_code_type",
        "billing_code",
        "negotiated_type",
        "billing_class",
        "negotiated_rate",
        "expiration_date",
        "provider_group_id",
        "npi",
        "provider_tin_type",
        "provider_tin_value",
    )


SET_KEY = ["source_id", "set_id"]
# Bins of the distinct-count sketches, as a power of two: a standard error under 1%.
SKETCH_LOG2_BINS = 14


def _set_id(form: str | F.Column = "provider_form", ids: str | F.Column = "in_nr_provider_references") -> F.Column:
    """A digest of the groups a rate refers to; an inline rate is a set of its own, named by its place."""
    own = F.concat_ws("\u001f", F.lit("inline"), "shard", "line_no", "rate_index")
    listed = F.concat_ws("\u001f", F.lit("references"), F.array_sort(F.array_distinct(ids)))
    # Half as long in bytes as in hex digits: every shuffled row holds one.
    return F.unhex(F.md5(F.when((F.col(form) if isinstance(form, str) else form) == "inline", own).otherwise(listed)))


def set_prices(sel: RateSelection) -> DataFrame:
    """The kept prices with ``set_id``, the set of provider groups they apply to."""
    return sel.priced.select(
        "source_id",
        _set_id().alias("set_id"),
        F.col("in_billing_code").alias("billing_code"),
        F.col("in_np_negotiated_type").alias("negotiated_type"),
        F.col("in_np_billing_class").alias("billing_class"),
        F.col("in_np_negotiated_rate").alias("negotiated_rate"),
    )


def set_members(sel: RateSelection, member: F.Column) -> DataFrame:
    """Distinct values of ``member``, an expression over provider entries, per set of provider groups.

    Entries without an NPI reach no provider and are left out.
    """
    has_npi = F.size("provider_npi_list") > 0
    sets = (
        sel.rates.where(F.col("provider_form") == "references")
        .select("source_id", _set_id().alias("set_id"), "in_nr_provider_references")
        .dropDuplicates(SET_KEY)
        .select(*SET_KEY, F.explode(F.array_distinct("in_nr_provider_references")).alias("provider_group_id"))
    )
    groups = kept_group_entries(sel).where(has_npi).select("source_id", "provider_group_id", member).distinct()
    inline = flatten.inline_entries(sel.rates).where(has_npi).withColumn("provider_form", F.lit("inline"))
    own = inline.withColumn("in_nr_provider_references", F.array().cast("array<string>")).select(
        "source_id", _set_id().alias("set_id"), member
    )
    return sets.join(groups, ["source_id", "provider_group_id"]).drop("provider_group_id").unionByName(own).distinct()


def set_tins(sel: RateSelection) -> DataFrame:
    return set_members(sel, F.col("provider_tin_value"))


def npi_classes(sel: RateSelection) -> tuple[DataFrame, DataFrame]:
    """The classes of NPIs that are in exactly the same provider groups, over all documents.

    Returns rows (source_id, set_id, npi_class), the classes that each set of
    provider groups reaches, and rows (npi_class, npi), every NPI in its one
    class. An inline rate counts as a group of its own. A class is named by a
    128-bit digest of its groups, which needs no list of them.
    """
    group = ["source_id", "provider_group_id"]
    sets = (
        sel.rates.where(F.col("provider_form") == "references")
        .select("source_id", _set_id().alias("set_id"), "in_nr_provider_references")
        .dropDuplicates(SET_KEY)
        .select(*SET_KEY, F.explode(F.array_distinct("in_nr_provider_references")).alias("provider_group_id"))
    )
    npi = F.explode("provider_npi_list").alias("npi")
    own_set = flatten.inline_entries(sel.rates).select(
        "source_id",
        _set_id(F.lit("inline"), F.array().cast("array<string>")).alias("set_id"),
        "provider_npi_list",
    )
    # No group id holds a blank, so inline rates never meet a group.
    own = own_set.select(*SET_KEY, F.concat(F.lit("inline "), F.hex("set_id")).alias("provider_group_id"), "provider_npi_list")
    members = kept_group_entries(sel).select(*group, npi).unionByName(own.select(*group, npi)).repartition("npi").distinct()
    of_npi = Window.partitionBy("npi")
    digests = [F.bit_xor(F.xxhash64(*columns)).over(of_npi) for columns in (group, group[::-1])]
    # One shuffle by NPI serves the distinct rows, the digests and both results.
    classed = sel.keep(members.select(*group, "npi", F.unhex(F.md5(F.concat_ws(",", *digests))).alias("npi_class")))
    groups = classed.select(*group, "npi_class").distinct()
    all_sets = sets.unionByName(own.select(*SET_KEY, "provider_group_id").distinct())
    return (
        all_sets.join(groups, group).select(*SET_KEY, "npi_class").distinct(),
        classed.select("npi_class", "npi").distinct(),
    )


def distinct_npis_approx(sel: RateSelection, log2_bins: int = SKETCH_LOG2_BINS) -> DataFrame:
    """Per code, an estimate of distinct NPIs (HyperLogLog) and the exact document count.

    Every class of NPIs is sketched once; codes merge the sketches of the
    classes they are priced for, so no row is made per code and NPI.
    """
    set_classes, npis = npi_classes(sel)
    sketches = npis.groupBy("npi_class").agg(F.hll_sketch_agg("npi", log2_bins).alias("sketch"))
    return (
        set_prices(sel).select(*SET_KEY, "billing_code").distinct()
        .join(set_classes, SET_KEY)
        .select("billing_code", "source_id", "npi_class").distinct()
        .join(sketches, "npi_class")
        .groupBy("billing_code")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("npis_estimate"),
            F.count_distinct("source_id").alias("documents"),
        )
    )


def npi_footprint(sel: RateSelection, headers: DataFrame) -> DataFrame:
    """Per NPI: documents, payers, codes and prices it appears in."""
    set_classes, npis = npi_classes(sel)
    prices = set_prices(sel).groupBy(*SET_KEY, "billing_code").agg(F.count(F.lit(1)).alias("n"))
    per_code = (
        prices.join(set_classes, SET_KEY)
        .groupBy("npi_class", "source_id", "billing_code")
        .agg(F.sum("n").alias("n"))
    )
    with_payer = per_code.join(per_document(header_payers(headers)), "source_id", "left")
    footprints = with_payer.groupBy("npi_class").agg(
        F.count_distinct("source_id").alias("documents"),
        F.count_distinct("payer").alias("payers"),
        F.count_distinct("billing_code").alias("billing_codes"),
        F.sum("n").alias("prices"),
    )
    return footprints.join(npis, "npi_class").select("npi", "documents", "payers", "billing_codes", "prices")


def npi_tin_directory(group_providers: DataFrame) -> DataFrame:
    """Each NPI with each tax id it is billed under, and in how many documents."""
    return (
        group_providers.select(
            F.explode("provider_npi_list").alias("npi"), "provider_tin_type", "provider_tin_value", "source_id"
        )
        .groupBy("npi", "provider_tin_type", "provider_tin_value")
        .agg(F.count_distinct("source_id").alias("documents"))
    )


def payer_network_overlap(sel: RateSelection, headers: DataFrame) -> DataFrame:
    """Jaccard overlap of the NPI sets of every two payers that share an NPI.

    NPIs are first grouped by the exact set of payers that price them, and
    pairs are emitted once per distinct payer set with its NPI count as a
    weight, so the pair step grows with the number of distinct payer sets,
    not with the number of NPIs. The pairs are the answer itself: at most one
    per two payers, and payers number in the hundreds, not the millions.
    """
    set_classes, npis = npi_classes(sel)
    priced = set_classes.join(set_prices(sel).select(*SET_KEY).distinct(), SET_KEY, "left_semi")
    payer_classes = (
        priced.select("source_id", "npi_class").distinct()
        .join(per_document(header_payers(headers)), "source_id")
        .select("payer", "npi_class").distinct()
        .join(npis.groupBy("npi_class").agg(F.count(F.lit(1)).alias("npis")), "npi_class")
    )
    sizes = payer_classes.groupBy("payer").agg(F.sum("npis").alias("n"))
    sets = (
        payer_classes.groupBy("npi_class", "npis")
        .agg(F.array_sort(F.collect_set("payer")).alias("payers"))
        .where(F.size("payers") >= 2)
        .groupBy("payers")
        .agg(F.sum("npis").alias("weight"))
    )
    pairs = (
        sets.select(F.posexplode("payers").alias("i", "payer_a"), "payers", "weight")
        .select("payer_a", F.explode(F.slice("payers", F.col("i") + 2, F.size("payers"))).alias("payer_b"), "weight")
        .groupBy("payer_a", "payer_b")
        .agg(F.sum("weight").alias("shared"))
    )
    a = sizes.select(F.col("payer").alias("payer_a"), F.col("n").alias("n_a"))
    b = sizes.select(F.col("payer").alias("payer_b"), F.col("n").alias("n_b"))
    return (
        pairs.join(a, "payer_a")
        .join(b, "payer_b")
        .select(
            "payer_a",
            "payer_b",
            F.col("shared").cast("bigint").alias("shared"),
            (F.col("n_a") + F.col("n_b") - F.col("shared")).cast("bigint").alias("either"),
        )
        .withColumn("jaccard", F.col("shared") / F.col("either"))
    )


def provider_price_rank(sel: RateSelection) -> DataFrame:
    """Providers ranked by their lowest price per code, price type and class (dense rank).

    A common code can be priced for most providers of a country, so the
    window never runs over providers: a dense rank is the position of a rate
    among the group's distinct rates, and those are as many as the group has
    distinct prices. The ranked rates and the group's provider count are joined
    back to the classes of NPIs on (group, rate); the NPIs come last.
    """
    keys = ["billing_code", "negotiated_type", "billing_class"]
    set_classes, npis = npi_classes(sel)
    lowest = set_prices(sel).groupBy(*SET_KEY, *keys).agg(F.min("negotiated_rate").alias("min_rate"))
    mins = sel.keep(lowest.join(set_classes, SET_KEY).groupBy(*keys, "npi_class").agg(F.min("min_rate").alias("min_rate")))
    sizes = npis.groupBy("npi_class").agg(F.count(F.lit(1)).alias("npis"))
    of_group = Window.partitionBy(*keys)
    ranked_rates = mins.join(sizes, "npi_class").groupBy(*keys, "min_rate").agg(F.sum("npis").alias("npis")).select(
        *keys,
        "min_rate",
        F.row_number().over(of_group.orderBy("min_rate")).alias("rank"),
        F.sum("npis").over(of_group).alias("providers"),
    )
    return mins.join(ranked_rates, [*keys, "min_rate"]).join(npis, "npi_class").select(
        *keys, "npi", "min_rate", F.col("rank").cast("int").alias("rank"), "providers"
    )


def _terms_list(column: str) -> F.Column:
    """The distinct non-empty texts of a list in byte order, joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.filter(column, lambda x: x != ""))), ",")


def conflicting_prices(sel: RateSelection) -> DataFrame:
    """Services that one document prices differently for the same tax id on the same terms.

    Terms and rates are made distinct per set of provider groups before they
    meet its tax ids, so repeated items add nothing to the join.
    """
    terms = [
        F.col("in_billing_code_type").alias("billing_code_type"),
        F.col("in_billing_code").alias("billing_code"),
        F.col("in_negotiation_arrangement").alias("arrangement"),
        F.col("in_np_negotiated_type").alias("negotiated_type"),
        F.col("in_np_billing_class").alias("billing_class"),
        _terms_list("in_np_service_codes").alias("places"),
        _terms_list("in_np_billing_code_modifiers").alias("modifiers"),
    ]
    offers = sel.priced.select("source_id", _set_id().alias("set_id"), *terms, F.col("in_np_negotiated_rate").alias("rate")).distinct()
    names = offers.columns[2:-1]
    tins = set_members(sel, F.struct("provider_tin_type", "provider_tin_value").alias("tin"))
    return (
        offers.join(tins, SET_KEY)
        .groupBy("source_id", *names, "tin.provider_tin_type", "tin.provider_tin_value")
        .agg(F.count_distinct("rate").alias("rates"), F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate"))
        .where("rates >= 2")
    )


def tin_price_rollup(sel: RateSelection) -> DataFrame:
    """Negotiated dollars by tax id and code, with subtotals per tax id and a grand total.

    A price counts once for each tax id it reaches.
    """
    totals = (
        set_prices(sel).where(F.col("negotiated_type") != "percentage")
        .groupBy(*SET_KEY, "billing_code")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("negotiated_rate").alias("total"))
    )
    return (
        totals.join(set_tins(sel), SET_KEY)
        .rollup("provider_tin_value", "billing_code")
        .agg(
            F.grouping_id().alias("gid"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("prices"),
            F.sum("total").alias("total_rate"),
        )
        .select(
            "provider_tin_value",
            "billing_code",
            F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0).cast("int").alias("level"),
            "prices",
            "total_rate",
        )
    )


def rate_fanout(sel: RateSelection) -> DataFrame:
    """Per kept rate: groups, entries and NPI positions it reaches, prices, and their product."""
    groups = sel.referenced_groups.select(
        "source_id",
        "provider_group_id",
        F.expr(f"coalesce(size(filter({arr(get('v', 'provider_groups'))}, e -> {is_obj('e')})), 0)").alias("entries"),
        F.expr(
            f"coalesce(aggregate(filter({arr(get('v', 'provider_groups'))}, e -> {is_obj('e')}), 0L, "
            "(acc, e) -> acc + coalesce(size(try_variant_get(e, '$.npi', 'array<variant>')), 0)), 0L)"
        ).alias("npis"),
    )
    ids = sel.rates.where(F.col("provider_form") == "references").select(
        *RATE_KEY, F.explode(F.array_distinct("in_nr_provider_references")).alias("provider_group_id")
    )
    by_ref = (
        ids.join(groups, ["source_id", "provider_group_id"])
        .groupBy(*RATE_KEY)
        .agg(F.count(F.lit(1)).alias("g"), F.sum("entries").alias("e"), F.sum("npis").alias("n"))
    )
    inline = (
        flatten.inline_entries(sel.rates)
        .groupBy(*RATE_KEY)
        .agg(F.count(F.lit(1)).alias("ie"), F.sum(F.size("provider_npi_list")).alias("inn"))
    )
    prices = sel.listed_prices.groupBy(*RATE_KEY).agg(F.count(F.lit(1)).alias("p"))
    out = (
        sel.rates.select(*RATE_KEY, "provider_form")
        .join(by_ref, RATE_KEY, "left")
        .join(inline, RATE_KEY, "left")
        .join(prices, RATE_KEY, "left")
    )
    is_inline = F.col("provider_form") == "inline"
    npis = F.when(is_inline, F.coalesce("inn", F.lit(0))).otherwise(F.coalesce("n", F.lit(0))).cast("bigint")
    prices_col = F.coalesce("p", F.lit(0)).cast("bigint")
    return out.select(
        *RATE_KEY,
        F.when(is_inline, 0).otherwise(F.coalesce("g", F.lit(0))).cast("bigint").alias("groups"),
        F.when(is_inline, F.coalesce("ie", F.lit(0))).otherwise(F.coalesce("e", F.lit(0))).cast("bigint").alias(
            "entries"
        ),
        npis.alias("npis"),
        prices_col.alias("prices"),
        (prices_col * npis).alias("expansion"),
    )


def provider_entity_clusters(group_providers: DataFrame) -> DataFrame:
    """Connected components of the NPI-TIN graph, labelled by their smallest NPI.

    Min-label propagation with pointer jumping, all in DataFrames. Each round:

    1. every TIN takes the smallest label of its NPIs and every NPI the
       smallest label of its TINs (two aggregations over the edge table);
    2. every NPI then takes the label of its label (a self-join), which
       halves the remaining distance along chains, so the number of rounds
       grows with the logarithm of a component's diameter, not the diameter.

    A label is always an NPI of the same component and never grows, so the
    loop ends, and at that point all NPIs linked through a TIN share the
    component's smallest NPI. There is no round limit: the loop runs until
    no label changes. The edge table once and the label table every round
    are checkpointed to the shared ``spark.checkpoint.dir``, so a lost
    executor costs one round and every round plans only its own joins.
    """
    edges = materialize(
        group_providers.select(
            F.explode("provider_npi_list").alias("npi"),
            F.concat_ws("\u001f", "provider_tin_type", "provider_tin_value").alias("tin"),
        )
        .where(F.col("npi").isNotNull())
        .distinct()
    )
    labels = materialize(edges.select("npi").distinct().withColumn("label", F.col("npi")))
    while True:
        tin_labels = edges.join(labels, "npi").groupBy("tin").agg(F.min("label").alias("tl"))
        propagated = (
            edges.join(tin_labels, "tin")
            .groupBy("npi")
            .agg(F.min("tl").alias("nl"))
            .join(labels, "npi")
            .select("npi", "label", F.least("label", "nl").alias("next"))
        )
        parent = propagated.select(F.col("npi").alias("p_npi"), F.col("next").alias("p_next"))
        jumped = materialize(
            propagated.join(parent, propagated["next"] == parent["p_npi"]).select(
                "npi",
                F.least("next", "p_next").alias("label"),
                (F.least("next", "p_next") < F.col("label")).alias("changed"),
            )
        )
        changed = jumped.agg(F.count_if("changed")).first()[0]
        labels.unpersist()
        labels = jumped.select("npi", "label")
        if changed == 0:
            break
    tins = edges.join(labels, "npi").groupBy("label").agg(F.count_distinct("tin").alias("tins"))
    npis = labels.groupBy("label").agg(F.count(F.lit(1)).alias("npis"))
    return labels.join(npis, "label").join(tins, "label").select(
        "npi", F.col("label").alias("cluster"), "npis", "tins"
    )


# Reports on all provider lines and all item lines -------------------------


def _valid_provider_lines(sel: RateSelection) -> DataFrame:
    return sel.provider_facts.where(F.col("json_ok"))


def _all_item_rate_ids(t: RateTables) -> DataFrame:
    """Ids of every object rate of every valid item line, with the item's listed flag."""
    facts = item_facts(t.network_lines, t.service_codes).where(F.col("json_ok"))
    rates = facts.select(
        "source_id",
        "shard",
        "line_no",
        "listed",
        F.posexplode(F.expr(arr(get("v", "negotiated_rates")))).alias("rate_index", "r"),
    ).where(F.expr(is_obj("r")))
    return rates.select(
        "source_id",
        "shard",
        "line_no",
        "rate_index",
        "listed",
        F.explode(
            F.expr(f"array_distinct(array_compact(transform({arr(get('r', 'provider_references'))}, x -> {number_text('x')})))")
        ).alias("provider_group_id"),
    )


def unused_provider_groups(t: RateTables, sel: RateSelection) -> DataFrame:
    """Provider lines whose group id no rate of their document refers to."""
    used = _all_item_rate_ids(t).select("source_id", "provider_group_id").distinct()
    lines = _valid_provider_lines(sel)
    unused = lines.join(used, ["source_id", "provider_group_id"], "left_anti")
    npis = (
        f"coalesce(aggregate(filter({arr(get('v', 'provider_groups'))}, e -> {is_obj('e')}), 0L, "
        "(acc, e) -> acc + coalesce(size(try_variant_get(e, '$.npi', 'array<variant>')), 0)), 0L)"
    )
    return unused.select("source_id", "shard", "line_no", "provider_group_id", F.expr(npis).alias("npis"))


def dangling_provider_references(t: RateTables, sel: RateSelection) -> DataFrame:
    """Group ids that rates refer to but that their document never defines."""
    defined = _valid_provider_lines(sel).where(F.col("provider_group_id").isNotNull()).select(
        "source_id", "provider_group_id"
    ).distinct()
    refs = _all_item_rate_ids(t)
    return (
        refs.join(defined, ["source_id", "provider_group_id"], "left_anti")
        .groupBy("source_id", "provider_group_id")
        .agg(
            F.count(F.lit(1)).alias("rates"),
            F.count_if(F.col("listed")).alias("listed_rates"),
        )
    )


def reference_consistency(t: RateTables) -> DataFrame:
    """Per document: rates with both provider forms, and group ids whose matching depends on how numbers are written.

    Parsed lines hold numbers by value, so the written forms come from the
    line's text: the raw ``provider_references`` of each rate, with quoted
    texts blanked, is read as a list of texts. Every document of the item
    lines has a row, with zeros where nothing counts.
    """
    items = with_parsed_object(t.network_lines.select("source_id", "line"), "line", "v").where("v is not null")
    rates = (
        items.select(
            "source_id",
            F.coalesce(F.from_json("line", "negotiated_rates array<string>").getField("negotiated_rates"), F.array()).alias("raw"),
            F.expr(arr(get("v", "negotiated_rates"))).alias("parsed"),
        )
        # Each rate leaves with its own text only; a line's whole text per rate would grow with the square of its rates.
        .select("source_id", F.explode(F.arrays_zip("raw", "parsed")).alias("rate"))
        .select("source_id", F.col("rate.raw").alias("raw"), F.col("rate.parsed").alias("r"))
        .where(F.expr(is_obj("r")))
        .select(
            "source_id",
            F.expr(f"{get('r', 'provider_references')} is not null and {get('r', 'provider_groups')} is not null").alias("mixed"),
            F.when(
                F.expr(f"{arr(get('r', 'provider_references'))} is not null"),
                F.from_json("raw", "provider_references string").getField("provider_references"),
            ).alias("refs"),
        )
    )
    counts = rates.groupBy("source_id").agg(F.count(F.lit(1)).alias("rates"), F.count_if("mixed").alias("mixed_rates"))
    unquoted = F.regexp_replace("refs", r'"(?:[^"\\]|\\.)*+"', '""')
    written = (
        rates.select("source_id", F.explode(F.array_distinct(F.from_json(unquoted, "array<string>"))).alias("form"))
        .where("form rlike '^-?[0-9]'").distinct()
    )
    groups = with_parsed_object(t.provider_lines.select("source_id", "line"), "line", "v").where(
        F.expr(f"{number_text(get('v', 'provider_group_id'))} is not null")
    )
    defined = groups.select(
        "source_id", F.from_json("line", "provider_group_id string").getField("provider_group_id").alias("form")
    ).distinct()
    forms = (
        written.withColumn("written", F.lit(1)).withColumn("defined", F.lit(0))
        .unionByName(defined.withColumn("written", F.lit(0)).withColumn("defined", F.lit(1)))
        .groupBy("source_id", "form").agg(F.max("written").alias("written"), F.max("defined").alias("defined"))
        .withColumn("id", F.expr(number_text("try_parse_json(form)")))
    )
    ids = (
        forms.groupBy("source_id", "id")
        .agg(F.sum("written").alias("forms"), F.max("defined").alias("defined"), F.max(F.expr("written > defined")).alias("missed"))
        .where("forms > 0")
        .groupBy("source_id")
        .agg(
            F.count(F.lit(1)).alias("ids"),
            F.count_if(F.col("forms") >= 2).alias("two_form_ids"),
            F.count_if((F.col("defined") == 1) & F.col("missed")).alias("text_miss_ids"),
        )
    )
    documents = t.network_lines.select("source_id").distinct()
    return documents.join(counts, "source_id", "left").join(ids, "source_id", "left").na.fill(0)


def duplicate_group_ids(provider_lines: DataFrame) -> DataFrame:
    """Group ids defined on more than one provider line of the same document.

    One scan parses each line's id and takes a 128-bit digest of its text;
    "all identical" is then min = max over the digests, so the aggregation
    carries two 32-character strings per group, never the lines.
    """
    facts = provider_facts(provider_lines.withColumn("_digest", F.md5("line")), carry=("_digest",))
    lines = facts.where(F.col("json_ok") & F.col("provider_group_id").isNotNull())
    return (
        lines.groupBy("source_id", "provider_group_id")
        .agg(
            F.count(F.lit(1)).alias("definitions"),
            (F.min("_digest") == F.max("_digest")).alias("identical"),
        )
        .where(F.col("definitions") >= 2)
    )


def group_id_text(sel: RateSelection) -> DataFrame:
    """The key text of every numeric provider group id."""
    return _valid_provider_lines(sel).where(F.col("provider_group_id").isNotNull()).select(
        "source_id", "shard", "line_no", F.col("provider_group_id").alias("id_text")
    )


def remote_location_groups(sel: RateSelection) -> DataFrame:
    """Provider lines that carry a ``location`` member, referenced or not."""
    return _valid_provider_lines(sel).where(F.col("has_location")).select(
        "source_id",
        "shard",
        "line_no",
        "provider_group_id",
        F.expr(
            "case when schema_of_variant(variant_get(v, '$.location')) = 'STRING' "
            "then variant_get(v, '$.location', 'string') end"
        ).alias("location"),
    )


# Entry points: (spark, tables folder) -> DataFrame -------------------------


def price_by_provider_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_by_provider(_load(spark, tables_dir)[1])


def distinct_npis_approx_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_npis_approx(_load(spark, tables_dir)[1])


def npi_footprint_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, sel = _load(spark, tables_dir)
    return npi_footprint(sel, plan_headers(t.root_headers, t.manifest))


def npi_tin_directory_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return npi_tin_directory(_load(spark, tables_dir)[1].group_providers)


def payer_network_overlap_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, sel = _load(spark, tables_dir)
    return payer_network_overlap(sel, plan_headers(t.root_headers, t.manifest))


def provider_price_rank_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return provider_price_rank(_load(spark, tables_dir)[1])


def tin_price_rollup_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tin_price_rollup(_load(spark, tables_dir)[1])


def rate_fanout_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rate_fanout(_load(spark, tables_dir)[1])


def provider_entity_clusters_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return provider_entity_clusters(_load(spark, tables_dir)[1].group_providers)


def unused_provider_groups_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, sel = _load(spark, tables_dir)
    return unused_provider_groups(t, sel)


def dangling_provider_references_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, sel = _load(spark, tables_dir)
    return dangling_provider_references(t, sel)


def duplicate_group_ids_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_group_ids(RateTables.load(spark, tables_dir).provider_lines)


def group_id_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_id_text(_load(spark, tables_dir)[1])


def remote_location_groups_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return remote_location_groups(_load(spark, tables_dir)[1])


def conflicting_prices_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conflicting_prices(_load(spark, tables_dir)[1])


def reference_consistency_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reference_consistency(RateTables.load(spark, tables_dir))
