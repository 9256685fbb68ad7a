"""Price analyses over the kept prices.

All of them start from :attr:`RateSelection.priced`: one row per kept price
with its item's code type, code and arrangement. Aggregates are keyed by
service code (and price type or class), so Spark combines map-side before the
shuffle and the shuffle carries one partial row per key and task.

Exact medians come from counts of equal prices (``medians``), so a common
code spreads over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelake.functions.dates import iso_date, publication_date
from ratelake.functions.json import arr, get, is_obj, text
from ratelake.operators.headers import header_payers, plan_headers
from ratelake.operators.joins import per_document
from ratelake.operators.selection import RateSelection
from ratelake.session import materialize
from ratelake.sources.services import service_list
from ratelake.sources.tables import RateTables

# Value ranges between a price and its double that a median is looked up in; each is about 1% wide.
RANGES_PER_DOUBLING = 64


def _load(spark: SparkSession, tables_dir: str) -> tuple[RateTables, RateSelection]:
    t = RateTables.load(spark, tables_dir)
    return t, RateSelection(t.network_lines, t.provider_lines, t.service_codes)


def medians(rows: DataFrame, keys: list[F.Column], value: F.Column, times: F.Column | None = None) -> DataFrame:
    """Rows (group, prices, median): per group of ``keys``, its rows and the exact median of ``value``.

    Each row counts ``times`` times (by default once).

    Equal values are counted first. Their counts per value range then show
    which range holds the middle, and only its values are put in order, so a
    group with very many distinct values never gathers in one task. An even
    count takes the mean of the two middle values; nulls count as rows only.
    """
    counts = rows.groupBy(F.struct(*keys).alias("group"), value.alias("value")).agg(
        F.sum(F.lit(1) if times is None else times).alias("n")
    )
    size = F.floor(F.log2(F.abs("value") + 1) * RANGES_PER_DOUBLING)
    counts = counts.withColumn("range", F.when(F.col("value") < 0, -size).otherwise(size))
    ordered = Window.partitionBy("group").orderBy(F.col("range").asc_nulls_last())
    whole = Window.partitionBy("group")
    middle = (
        counts.groupBy("group", "range").agg(F.sum("n").alias("in_range"))
        .withColumn("before", F.sum("in_range").over(ordered) - F.col("in_range"))
        .withColumn("prices", F.sum("in_range").over(whole))
        .withColumn("known", F.sum(F.expr("case when range is not null then in_range end")).over(whole))
        .withColumn("low", F.expr("(known + 1) div 2"))
        .withColumn("high", F.expr("known div 2 + 1"))
        .where("known is null or before < high and before + in_range >= low")
    )
    reached = F.col("before") + F.sum("n").over(Window.partitionBy("group", "range").orderBy("value"))
    return (
        middle.join(counts, ["group", "range"], "left")
        .withColumn("reached", reached)
        .groupBy("group", "prices")
        .agg(
            F.max(F.expr("case when low > reached - n and low <= reached then value end")).alias("lower"),
            F.max(F.expr("case when high > reached - n and high <= reached then value end")).alias("upper"),
        )
        .select("group", "prices", F.expr("case when lower = upper then lower else 0.5D * lower + 0.5D * upper end").alias("median"))
    )


def price_stats_by_code(priced: DataFrame) -> DataFrame:
    """Per code type, code, price type and billing class: counts, range, mean and median.

    The prices are read once: equal ones of a document are counted and stored,
    and everything else comes from those counts.
    """
    keys = ["billing_code_type", "billing_code", "negotiated_type", "billing_class"]
    counts = materialize(
        priced.groupBy(
            F.col("in_billing_code_type").alias("billing_code_type"),
            F.col("in_billing_code").alias("billing_code"),
            F.col("in_np_negotiated_type").alias("negotiated_type"),
            F.col("in_np_billing_class").alias("billing_class"),
            F.col("in_np_negotiated_rate").alias("rate"),
            "source_id",
        ).agg(F.count(F.lit(1)).alias("n"))
    )
    stats = (
        counts.groupBy(F.struct(*keys).alias("group"), "source_id")
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.when(F.col("rate").isNotNull(), F.col("n"))).alias("known"),
            F.sum(F.col("rate") * F.col("n")).alias("total"),
            F.min("rate").alias("low"),
            F.max("rate").alias("high"),
        )
        .groupBy("group")
        .agg(
            F.sum("n").alias("prices"),
            F.count("source_id").alias("documents"),
            F.min("low").alias("min_rate"),
            F.max("high").alias("max_rate"),
            (F.sum("total") / F.sum("known")).alias("mean_rate"),
        )
    )
    middle = medians(counts, [F.col(k) for k in keys], F.col("rate"), F.col("n")).drop("prices")
    return stats.join(middle, "group").select(
        "group.*", "prices", "documents", "min_rate", "max_rate", "mean_rate", F.col("median").alias("median_rate")
    )


def price_percentiles_approx(priced: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p10, p50 and p90 per code and price type in one pass of bounded-size sketches.

    ``percentile_approx`` keeps a quantile summary per group whose rank error
    is at most rows / ``accuracy``; 10,000 keeps it far inside 1% and makes
    groups under 100 rows exact.
    """
    q = F.percentile_approx("in_np_negotiated_rate", [0.1, 0.5, 0.9], accuracy)
    return (
        priced.groupBy(
            F.col("in_billing_code").alias("billing_code"),
            F.col("in_np_negotiated_type").alias("negotiated_type"),
        )
        .agg(F.count(F.lit(1)).alias("prices"), q.alias("q"))
        .select(
            "billing_code",
            "negotiated_type",
            "prices",
            F.col("q")[0].alias("p10"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p90"),
        )
    )


def _with_payer(priced: DataFrame, headers: DataFrame) -> DataFrame:
    """Prices of documents with a header, with the document's payer.

    The header side has one row per document and is broadcast behind a
    count (see :func:`ratelake.operators.joins.per_document`).
    """
    return priced.join(per_document(header_payers(headers)), "source_id")


def payer_price_spread(priced: DataFrame, headers: DataFrame) -> DataFrame:
    """Per code, the lowest and highest payer median of negotiated prices."""
    negotiated = _with_payer(priced.where(F.col("in_np_negotiated_type") == "negotiated"), headers)
    keys = [F.col("in_billing_code").alias("billing_code"), F.col("payer")]
    per_payer = medians(negotiated, keys, F.col("in_np_negotiated_rate")).select("group.*", F.col("median").alias("m"))
    return (
        per_payer.groupBy("billing_code")
        .agg(
            F.count(F.lit(1)).alias("payers"),
            F.min("m").alias("min_median"),
            F.max("m").alias("max_median"),
        )
        .withColumn(
            "spread",
            F.when(F.col("min_median") > 0, F.col("max_median") / F.col("min_median")),
        )
    )


def top_codes_per_payer(priced: DataFrame, headers: DataFrame, top: int = 10) -> DataFrame:
    """Each payer's ``top`` most expensive services by mean negotiated price.

    The window runs over one row per (payer, code), so a partition is as
    large as a payer's distinct codes, never its prices.
    """
    per_code = (
        _with_payer(priced.where(F.col("in_np_negotiated_type") == "negotiated"), headers)
        .groupBy("payer", F.col("in_billing_code").alias("billing_code"))
        .agg(F.avg("in_np_negotiated_rate").alias("mean_rate"), F.count(F.lit(1)).alias("prices"))
    )
    w = Window.partitionBy("payer").orderBy(F.col("mean_rate").desc(), F.col("billing_code").asc())
    return (
        per_code.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("payer", "rank", "billing_code", "mean_rate", "prices")
    )


def price_cube(priced: DataFrame) -> DataFrame:
    """Counts and mean rates over every combination of price type, class and code type."""
    return priced.cube(
        F.col("in_np_negotiated_type").alias("negotiated_type"),
        F.col("in_np_billing_class").alias("billing_class"),
        F.col("in_billing_code_type").alias("billing_code_type"),
    ).agg(F.count(F.lit(1)).alias("prices"), F.avg("in_np_negotiated_rate").alias("mean_rate"))


def expired_prices(priced: DataFrame, headers: DataFrame) -> DataFrame:
    """Prices expired before their document's publication date, or with an unreadable expiry."""
    published = headers.select(
        "source_id", publication_date(F.col("last_updated_on")).alias("published")
    ).where(F.col("published").isNotNull())
    expiry = iso_date(F.col("in_np_expiration_date"))
    rows = priced.join(per_document(published), "source_id").withColumn("_exp", expiry)
    return rows.where(F.col("_exp").isNull() | (F.col("_exp") < F.col("published"))).select(
        "source_id",
        "shard",
        "line_no",
        "rate_index",
        "price_index",
        F.col("in_np_expiration_date").alias("expiration_date"),
        "published",
        F.when(F.col("_exp").isNull(), "unreadable").otherwise("expired").alias("status"),
    )


def service_coverage(priced: DataFrame, items: DataFrame, headers: DataFrame, service_codes: DataFrame) -> DataFrame:
    """For every wanted code: documents, payers and prices covering it (zeros when none)."""
    payers = per_document(header_payers(headers))
    docs = (
        items.select("source_id", F.col("in_billing_code").alias("billing_code"))
        .distinct()
        .join(payers, "source_id", "left")
        .groupBy("billing_code")
        .agg(F.count_distinct("source_id").alias("documents"), F.count_distinct("payer").alias("payers"))
    )
    prices = priced.groupBy(F.col("in_billing_code").alias("billing_code")).agg(
        F.count(F.lit(1)).alias("prices")
    )
    return (
        service_list(service_codes)
        .join(docs, "billing_code", "left")
        .join(prices, "billing_code", "left")
        .select(
            "billing_code",
            F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"),
            F.coalesce("payers", F.lit(0)).cast("bigint").alias("payers"),
            F.coalesce("prices", F.lit(0)).cast("bigint").alias("prices"),
        )
    )


def place_of_service_prices(priced: DataFrame) -> DataFrame:
    """Professional negotiated prices per code and place of service: count and median."""
    rows = priced.where(
        (F.col("in_np_billing_class") == "professional") & (F.col("in_np_negotiated_type") == "negotiated")
    ).select(
        F.col("in_billing_code").alias("billing_code"),
        F.explode(F.array_distinct("in_np_service_codes")).alias("place"),
        "in_np_negotiated_rate",
    )
    middle = medians(rows, [F.col("billing_code"), F.col("place")], F.col("in_np_negotiated_rate"))
    return middle.select("group.*", "prices", F.col("median").alias("median_rate"))


def service_price_matrix(priced: DataFrame) -> DataFrame:
    """Per code, the median negotiated price pivoted into professional and institutional columns."""
    negotiated = priced.where(F.col("in_np_negotiated_type") == "negotiated")
    keys = [F.col("in_billing_code").alias("billing_code"), F.col("in_np_billing_class").alias("billing_class")]
    per_class = medians(negotiated, keys, F.col("in_np_negotiated_rate")).select("group.*", "prices", "median")
    return per_class.groupBy("billing_code").agg(
        F.max(F.when(F.col("billing_class") == "professional", F.col("median"))).alias("professional"),
        F.max(F.when(F.col("billing_class") == "institutional", F.col("median"))).alias("institutional"),
        F.sum("prices").alias("prices"),
    )


def price_outliers(priced: DataFrame, min_rows: int = 5, k: float = 5.0) -> DataFrame:
    """Prices more than ``k`` median absolute deviations from their group's median."""
    keys = ["in_billing_code", "in_np_negotiated_type", "in_np_billing_class"]
    columns = [F.col(key) for key in keys]
    stats = medians(priced, columns, F.col("in_np_negotiated_rate")).where(F.col("prices") >= min_rows)
    with_median = priced.join(stats.select("group.*", "median"), keys)
    dev = F.abs(F.col("in_np_negotiated_rate") - F.col("median"))
    mad = medians(with_median, columns, dev).select("group.*", F.col("median").alias("mad"))
    return (
        with_median.join(mad, keys)
        .where((F.col("mad") > 0) & (dev > k * F.col("mad")))
        .select(
            "source_id",
            "shard",
            "line_no",
            "rate_index",
            "price_index",
            F.col("in_np_negotiated_rate").alias("rate"),
            "median",
            "mad",
        )
    )


def bundle_prices(sel: RateSelection) -> DataFrame:
    """Prices of bundle items with the component codes of the bundle, in order."""
    components = (
        f"transform(filter(coalesce({arr(get('v', 'bundled_codes'))}, array()), b -> {is_obj('b')}), "
        f"b -> {text(get('b', 'billing_code'))})"
    )
    bundles = sel.kept.where(
        F.expr(f"{text(get('v', 'negotiation_arrangement'))} = 'bundle'")
    ).select(
        "source_id",
        "shard",
        "line_no",
        "v",
        F.col("code").alias("billing_code"),
        F.expr(components).alias("components"),
    )
    from ratelake.operators import flatten

    carry = ("billing_code", "components")
    prices = flatten.price_rows(flatten.rate_rows(bundles, carry=carry), carry=carry)
    return prices.select(
        "source_id",
        "shard",
        "line_no",
        "rate_index",
        "price_index",
        "billing_code",
        F.col("in_np_negotiated_rate").alias("negotiated_rate"),
        "components",
    )


# Entry points: (spark, tables folder) -> DataFrame -------------------------


def price_stats_by_code_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_stats_by_code(_load(spark, tables_dir)[1].priced)


def price_percentiles_approx_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_percentiles_approx(_load(spark, tables_dir)[1].priced)


def payer_price_spread_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, sel = _load(spark, tables_dir)
    return payer_price_spread(sel.priced, plan_headers(t.root_headers, t.manifest))


def top_codes_per_payer_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, sel = _load(spark, tables_dir)
    return top_codes_per_payer(sel.priced, plan_headers(t.root_headers, t.manifest))


def price_cube_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_cube(_load(spark, tables_dir)[1].priced)


def expired_prices_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, sel = _load(spark, tables_dir)
    return expired_prices(sel.priced, plan_headers(t.root_headers, t.manifest))


def service_coverage_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, sel = _load(spark, tables_dir)
    return service_coverage(sel.priced, sel.listed_items, plan_headers(t.root_headers, t.manifest), t.service_codes)


def place_of_service_prices_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return place_of_service_prices(_load(spark, tables_dir)[1].priced)


def service_price_matrix_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return service_price_matrix(_load(spark, tables_dir)[1].priced)


def price_outliers_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_outliers(_load(spark, tables_dir)[1].priced)


def bundle_prices_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bundle_prices(_load(spark, tables_dir)[1])
