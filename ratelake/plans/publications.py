"""Plans and their monthly publications.

Payers republish every plan in full each month and publish no deltas. These
jobs identify a plan's publications, pick the current one, compare
consecutive ones and keep a current-rates table.

A *plan* is (reporting entity without outer blanks, plan name, plan id type,
plan id) of a readable header with a non-empty plan name and plan id. A
*publication* is one of its documents, dated by ``last_updated_on``
(YYYY-MM-DD or MM/DD/YYYY), ties broken by source_id. A *price point* is
(billing code, price type, billing class, tax id) of the price-by-provider
rows of a document, its rate the minimum negotiated rate there.

All comparisons are keyed aggregations and equi-joins; windows run over one
plan's publications or one point's publications, never over prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelake.functions.dates import publication_date
from ratelake.operators.headers import header_payers, plan_headers
from ratelake.operators.joins import per_document
from ratelake.operators.selection import RateSelection
from ratelake.plans.providers import SET_KEY, npi_classes, set_prices, set_tins
from ratelake.session import materialize, staging_path, table_exists
from ratelake.sources.tables import RateTables

PLAN = ["reporting_entity_name", "plan_name", "plan_id_type", "plan_id"]
POINT = ["billing_code", "negotiated_type", "billing_class", "provider_tin_value"]


def publications(headers: DataFrame) -> DataFrame:
    """One row per publication: plan columns, source_id, date and its order in the plan."""
    pubs = headers.where((F.col("plan_name") != "") & (F.col("plan_id") != "")).select(
        F.trim("reporting_entity_name").alias("reporting_entity_name"),
        "plan_name",
        "plan_id_type",
        "plan_id",
        "source_id",
        publication_date(F.col("last_updated_on")).alias("published"),
    )
    w = Window.partitionBy(*PLAN).orderBy(F.col("published").asc_nulls_first(), "source_id")
    return pubs.withColumn("seq", F.row_number().over(w))


def price_points(sel: RateSelection) -> DataFrame:
    """Per document and price point, the minimum negotiated rate.

    Prices are reduced per set of provider groups before they meet its tax ids.
    """
    lowest = set_prices(sel).groupBy(*SET_KEY, *POINT[:3]).agg(F.min("negotiated_rate").alias("rate"))
    return lowest.join(set_tins(sel), SET_KEY).groupBy("source_id", *POINT).agg(F.min("rate").alias("rate"))


def latest_publications(headers: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each plan's latest publication, its count of publications and first listing."""
    pubs = publications(headers)
    w = Window.partitionBy(*PLAN)
    ranked = pubs.withColumn("n", F.count(F.lit(1)).over(w)).where(F.col("seq") == F.col("n"))
    listed = manifest.groupBy("source_id").agg(F.min("listed_at").alias("first_listed"))
    return ranked.join(listed, "source_id", "left").select(
        *PLAN,
        "source_id",
        F.col("published").alias("last_updated"),
        F.col("n").cast("bigint").alias("publications"),
        "first_listed",
    )


def _consecutive_pairs(pubs: DataFrame) -> DataFrame:
    w = Window.partitionBy(*PLAN).orderBy("seq")
    return (
        pubs.withColumn("old_source_id", F.lag("source_id").over(w))
        .where(F.col("old_source_id").isNotNull())
        .select(*PLAN, "old_source_id", F.col("source_id").alias("new_source_id"))
    )


def _numbered_pairs(pubs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pairs of consecutive publications with a number each, and rows (pair, newer, source_id) of their two sides.

    Rows of prices and providers are compared under that number, not under the names of plan and
    documents. The pairs are stored, so that a number always means the same pair.
    """
    pairs = materialize(_consecutive_pairs(pubs).distinct().withColumn("pair", F.monotonically_increasing_id()))
    sides = pairs.select("pair", F.lit(False).alias("newer"), F.col("old_source_id").alias("source_id")).unionByName(
        pairs.select("pair", F.lit(True).alias("newer"), F.col("new_source_id").alias("source_id"))
    )
    # One row per publication: broadcast, so the large table is never shuffled by document.
    return per_document(pairs), per_document(sides)


def _paired_points(pubs: DataFrame, points: DataFrame) -> DataFrame:
    """Per pair of consecutive publications and point: the old and the new rate."""
    pairs, sides = _numbered_pairs(pubs)
    return (
        points.join(sides, "source_id")
        .groupBy("pair", *POINT)
        .agg(F.max(F.expr("case when not newer then rate end")).alias("old_rate"), F.max(F.expr("case when newer then rate end")).alias("new_rate"))
        .join(pairs, "pair")
        .select(*PLAN, "old_source_id", "new_source_id", *POINT, "old_rate", "new_rate")
    )


def price_changes(pubs: DataFrame, points: DataFrame) -> DataFrame:
    """Points added, removed or changed between consecutive publications of a plan."""
    paired = _paired_points(pubs, points)
    change = (
        F.when(F.col("old_rate").isNull(), "added")
        .when(F.col("new_rate").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        paired.where(~F.col("old_rate").eqNullSafe(F.col("new_rate")))
        .withColumn("change", change)
        .select(*PLAN, "old_source_id", "new_source_id", *POINT, "old_rate", "new_rate", "change")
    )


def unchanged_publications(pubs: DataFrame, points: DataFrame) -> DataFrame:
    """Per publication with a predecessor: whether its price points equal the previous ones.

    Each publication's points are reduced to their number and a 128-bit digest
    that no order of rows changes, so prices need not meet those of another
    publication. A point without a rate counts as absent, as in :func:`price_changes`.
    """
    # Hashes pass over nulls, so these are marked.
    point = [*POINT, "rate", *[F.isnull(name) for name in POINT]]
    digests = points.where("rate is not null").groupBy("source_id").agg(
        F.struct(
            F.count(F.lit(1)).alias("points"),
            F.bit_xor(F.xxhash64(*point)).alias("forwards"),
            F.bit_xor(F.xxhash64(*point[::-1])).alias("backwards"),
        ).alias("digest")
    )
    w = Window.partitionBy(*PLAN).orderBy("seq")
    compared = (
        pubs.join(digests, "source_id", "left")
        .select("source_id", F.lag("source_id").over(w).alias("previous_source_id"), F.col("digest").eqNullSafe(F.lag("digest").over(w)).alias("equal"))
        .where(F.col("previous_source_id").isNotNull())
    )
    # A document in several plans is unchanged if it is so in each.
    return compared.select("source_id", "previous_source_id", F.min("equal").over(Window.partitionBy("source_id")).alias("unchanged"))


CURRENT_RATES_COLUMNS = [*PLAN, *POINT, "rate", "source_id", "since"]
# ``published`` is the date of the plan's publication that the rows come from.
STORED_RATES_SCHEMA = ", ".join(
    [*(f"{c} string" for c in (*PLAN, *POINT)), "rate double", "source_id string", "since date", "published date", "plan_key string"]
)


def merge_snapshot(current: DataFrame, snapshot: DataFrame, published, plans: DataFrame | None = None) -> DataFrame:
    """Merge one publication (a full snapshot of its plan) into the current-rates table.

    ``snapshot`` holds the publication's points (plan and point columns,
    rate, source_id). Within the snapshot's plan, points it lacks are deleted,
    new points are inserted with ``since`` = ``published``, points whose rate
    changed are updated (``since`` moves), and unchanged points keep their
    ``since``. ``plans`` names the plans the publication covers when it may
    hold no point (by default, the plans of ``snapshot``). Other plans pass
    through. Merging the same snapshot again changes nothing.
    """
    covered = snapshot.select(*PLAN) if plans is None else plans.select(*PLAN).unionByName(snapshot.select(*PLAN))
    # A plan may hold most of the prices, so they are not shuffled by plan.
    plans = per_document(covered.distinct())
    untouched = current.join(plans, PLAN, "left_anti")
    mine = current.join(plans, PLAN, "left_semi").select(
        *PLAN, *POINT, F.col("rate").alias("cur_rate"), F.col("since").alias("cur_since")
    )
    merged = snapshot.join(mine, [*PLAN, *POINT], "left").select(
        *PLAN,
        *POINT,
        "rate",
        "source_id",
        F.when(F.col("cur_rate").eqNullSafe(F.col("rate")), F.col("cur_since"))
        .otherwise(F.lit(published).cast("date"))
        .alias("since"),
    )
    return untouched.select(*CURRENT_RATES_COLUMNS).unionByName(merged.select(*CURRENT_RATES_COLUMNS))


def plan_key() -> F.Column:
    """A digest of the plan columns: the partition of a plan in the current-rates table."""
    return F.md5(F.concat_ws("\u001f", *[F.col(c) for c in PLAN]))


def _publication_order(no_source: str) -> F.Column:
    """Publications of a plan follow each other by date, then source_id; one without a readable date comes first."""
    return F.struct(
        F.coalesce("published", F.lit("0001-01-01").cast("date")).alias("day"),
        F.coalesce("source_id", F.lit(no_source)).alias("source"),
    )


def upsert_publication(current_path: str, snapshot: DataFrame, published, plans: DataFrame | None = None) -> None:
    """Merge one publication per plan into the stored current-rates table at ``current_path``.

    A plan whose stored rows come from a later publication is left alone, so
    neither a rerun nor a document that arrives late brings old rates back.

    The table is Parquet partitioned by :func:`plan_key`, so a merge reads and
    rewrites only the partitions of the plans in ``snapshot`` (dynamic
    partition overwrite) and never touches the others. ``snapshot`` holds
    the publication's points (plan and point columns, rate, source_id) and
    ``published`` is its date. Within each plan, points the publication
    lacks are deleted, new points inserted, changed rates updated (``since``
    moves to ``published``) and unchanged points keep their ``since``, as in
    :func:`merge_snapshot`; merging the same publication again rewrites the
    same rows. ``plans`` (the plan columns) names the plans the publication
    covers when it may hold no point at all; by default they are the plans
    of ``snapshot``. A plan left without points keeps one marker row (NULL
    point columns), so that its partition is still replaced;
    :func:`read_current_rates` leaves markers out.

    The merged rows are checkpointed to the shared ``spark.checkpoint.dir``
    before the write, so the job never reads the files it replaces.
    """
    spark = snapshot.sparkSession
    day = F.lit(published).cast("date").alias("published")
    snapshot = snapshot.select(*PLAN, *POINT, "rate", "source_id", day)
    covered = snapshot.select(*PLAN, "source_id", "published")
    if plans is not None:
        covered = covered.unionByName(plans.select(*PLAN, F.lit(None).cast("string").alias("source_id"), day))
    covered = (
        covered.groupBy(*PLAN)
        .agg(F.max("source_id").alias("source_id"), F.max("published").alias("published"))
        .withColumn("plan_key", plan_key())
    )
    stored = spark.read.schema(STORED_RATES_SCHEMA)
    if table_exists(spark, current_path):
        stored = stored.parquet(current_path).join(covered.select("plan_key"), "plan_key", "left_semi")
    else:
        stored = spark.createDataFrame([], STORED_RATES_SCHEMA)
    newest = stored.groupBy("plan_key").agg(F.max(_publication_order("")).alias("newest"))
    # A publication without any price has no source_id here; on equal dates it counts as the later one.
    covered = per_document(materialize(
        covered.join(newest, "plan_key", "left")
        .where(F.col("newest").isNull() | (_publication_order("\uffff") >= F.col("newest")))
        .select(*PLAN, "plan_key", "published")
    ))
    current = stored.where(F.col("billing_code").isNotNull()).join(covered, "plan_key", "left_semi")
    snapshot = snapshot.join(covered.select(*PLAN), PLAN, "left_semi")
    merged = merge_snapshot(current.select(*CURRENT_RATES_COLUMNS), snapshot, F.col("published"), covered).withColumn(
        "plan_key", plan_key()
    )
    stored_columns = [*CURRENT_RATES_COLUMNS, "published", "plan_key"]
    # Rows of a plan stay together for few files, but a large plan is dealt over several tasks.
    rows = materialize(merged.drop(*PLAN).join(covered, "plan_key").select(*stored_columns).hint("rebalance", "plan_key"))
    markers = covered.join(rows.select("plan_key").distinct(), "plan_key", "left_anti")
    (
        rows.unionByName(markers, allowMissingColumns=True)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("plan_key")
        .parquet(current_path)
    )


def merge_publications(current_path: str, pubs: DataFrame, points: DataFrame) -> None:
    """Merge publications into the stored table: the first of every plan at once, then the second, and so on.

    The number of merges is the longest history of a plan, not the number of documents.
    """
    pubs, points = materialize(pubs), materialize(points)
    for seq in range(1, (pubs.agg(F.max("seq")).first()[0] or 0) + 1):
        turn = pubs.where(F.col("seq") == seq).select(*PLAN, "source_id", "published")
        upsert_publication(current_path, points.join(per_document(turn), "source_id"), F.col("published"), turn)


def read_current_rates(spark: SparkSession, current_path: str) -> DataFrame:
    """The stored current-rates table without its partition column and plan markers; empty before the first merge."""
    if not table_exists(spark, current_path):
        return spark.createDataFrame([], STORED_RATES_SCHEMA).select(*CURRENT_RATES_COLUMNS)
    return (
        spark.read.schema(STORED_RATES_SCHEMA)
        .parquet(current_path)
        .where(F.col("billing_code").isNotNull())
        .select(*CURRENT_RATES_COLUMNS)
    )


def current_rates(pubs: DataFrame, points: DataFrame) -> DataFrame:
    """The current-rates table after merging every publication in date order.

    Equivalent to folding :func:`merge_snapshot` over the publications, in
    one pass: the final rows are the latest publication's points, and a
    point's ``since`` is the first publication of the unbroken run of
    publications, ending at the latest, that carry it at the same rate (a
    gaps-and-islands window over that point's publications).
    """
    w_plan = Window.partitionBy(*PLAN)
    pubs = pubs.withColumn("last_seq", F.max("seq").over(w_plan))
    pts = points.join(per_document(pubs.select(*PLAN, "source_id", "seq", "last_seq", "published")), "source_id")
    latest = pts.where(F.col("seq") == F.col("last_seq")).select(
        *PLAN, *POINT, F.col("rate").alias("final_rate"), F.col("source_id").alias("final_source_id"), "last_seq"
    )
    same = pts.join(latest.drop("last_seq"), [*PLAN, *POINT]).where(F.col("rate") == F.col("final_rate"))
    w_point = Window.partitionBy(*PLAN, *POINT).orderBy(F.col("seq").desc())
    island = same.withColumn("k", F.col("seq") + F.row_number().over(w_point)).where(
        F.col("k") == F.col("last_seq") + 1
    )
    since = island.groupBy(*PLAN, *POINT).agg(F.min_by("published", "seq").alias("since"))
    return latest.join(since, [*PLAN, *POINT]).select(
        *PLAN,
        *POINT,
        F.col("final_rate").alias("rate"),
        F.col("final_source_id").alias("source_id"),
        "since",
    )


def late_listings(headers: DataFrame, manifest: DataFrame, days: int = 31) -> DataFrame:
    """Documents first listed more than ``days`` whole days after their publication date."""
    first = manifest.groupBy("source_id").agg(F.min("listed_at").alias("first_listed"))
    published = headers.select("source_id", publication_date(F.col("last_updated_on")).alias("published")).where(
        F.col("published").isNotNull()
    )
    # Whole days from UTC midnight of the publication date, independent of the session time zone.
    seconds = F.unix_seconds("first_listed") - F.unix_date("published").cast("bigint") * 86400
    return (
        first.join(published, "source_id")
        .withColumn("days_late", F.floor(seconds / 86400).cast("int"))
        .where(F.col("days_late") > days)
        .select("source_id", "published", "first_listed", "days_late")
    )


def dated_publications(headers: DataFrame) -> DataFrame:
    """The publications with a readable date, once each, with their place in the plan's order as ``publication_no``."""
    dated = publications(headers).where(F.col("published").isNotNull()).drop("seq").distinct()
    order = Window.partitionBy(*PLAN).orderBy("published", "source_id")
    return dated.withColumn("publication_no", F.row_number().over(order))


def provider_price_history(pubs: DataFrame, points: DataFrame) -> DataFrame:
    """Each plan's price points in every publication that has them, and their drift since the first one.

    ``pubs`` are :func:`dated_publications`. The window runs over one point's
    publications, a row a month, so no group grows with the prices.
    """
    first = F.first("rate").over(Window.partitionBy(*PLAN, *POINT).orderBy("publication_no"))
    return (
        points.join(per_document(pubs), "source_id")
        .withColumn("first_rate", first)
        .select(
            *PLAN, *POINT, "publication_no", "published", "source_id", "rate",
            F.when(F.col("first_rate") > 0, F.col("rate") / F.col("first_rate")).alias("drift"),
        )
    )


def priced_networks(sel: RateSelection) -> DataFrame:
    """Per document, its priced NPIs and the number of billing codes priced for each."""
    set_classes, npis = npi_classes(sel)
    codes = set_prices(sel).select(*SET_KEY, "billing_code").distinct()
    counts = codes.join(set_classes, SET_KEY).groupBy("source_id", "npi_class").agg(F.count_distinct("billing_code").alias("billing_codes"))
    return counts.join(npis, "npi_class").select("source_id", "npi", "billing_codes")


def network_changes(pubs: DataFrame, networks: DataFrame) -> DataFrame:
    """The NPIs that joined or left a plan's priced network between consecutive publications.

    ``pubs`` are :func:`dated_publications`; a publication without priced
    providers has an empty network, so all its predecessor's NPIs left.
    """
    pairs, sides = _numbered_pairs(pubs.withColumnRenamed("publication_no", "seq"))
    return (
        networks.join(sides, "source_id")
        .groupBy("pair", "npi")
        .agg(F.count(F.lit(1)).alias("networks"), F.max("newer").alias("newer"), F.max("billing_codes").alias("billing_codes"))
        .where("networks = 1")
        .join(pairs, "pair")
        .select(*PLAN, "old_source_id", "new_source_id", "npi", F.expr("if(newer, 'joined', 'left')").alias("change"), "billing_codes")
    )


def provider_payer_comparison(sel: RateSelection, headers: DataFrame, latest: DataFrame) -> DataFrame:
    """Per NPI, code, price type and class: the payers with the lowest and the highest current rate.

    ``latest`` names the documents that count. A payer's rate is its lowest
    over all its plans. Groups that only one payer prices are left out.
    """
    payers = header_payers(headers).where("payer != ''").join(latest.select("source_id"), "source_id", "left_semi").distinct()
    keys = ["billing_code", "negotiated_type", "billing_class"]
    lowest = (
        set_prices(sel).join(per_document(payers), "source_id")
        .groupBy(*SET_KEY, "payer", *keys).agg(F.min("negotiated_rate").alias("rate"))
    )
    set_classes, npis = npi_classes(sel)
    rates = lowest.join(set_classes, SET_KEY).groupBy("npi_class", *keys, "payer").agg(F.min("rate").alias("rate"))
    return (
        rates.groupBy("npi_class", *keys)
        .agg(
            F.count(F.lit(1)).alias("payers"),
            F.min(F.struct("rate", "payer")).alias("lowest"),
            F.min(F.struct((-F.col("rate")).alias("below"), "payer")).alias("highest"),
        )
        .where("payers >= 2")
        .join(npis, "npi_class")
        .select(
            "npi", *keys, "payers",
            F.col("lowest.payer").alias("lowest_payer"),
            F.col("lowest.rate").alias("lowest_rate"),
            F.col("highest.payer").alias("highest_payer"),
            (-F.col("highest.below")).alias("highest_rate"),
        )
        .withColumn("ratio", F.when(F.col("lowest_rate") > 0, F.col("highest_rate") / F.col("lowest_rate")))
    )


# Entry points: (spark, tables folder) -> DataFrame -------------------------


def _load(spark: SparkSession, tables_dir: str):
    t = RateTables.load(spark, tables_dir)
    sel = RateSelection(t.network_lines, t.provider_lines, t.service_codes)
    headers = plan_headers(t.root_headers, t.manifest)
    return t, sel, headers


def latest_publications_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, _, headers = _load(spark, tables_dir)
    return latest_publications(headers, t.manifest)


def price_changes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, sel, headers = _load(spark, tables_dir)
    return price_changes(publications(headers), price_points(sel))


def unchanged_publications_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, sel, headers = _load(spark, tables_dir)
    return unchanged_publications(publications(headers), price_points(sel))


def current_rates_upsert_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, sel, headers = _load(spark, tables_dir)
    table = staging_path(spark, "current-rates")
    merge_publications(table, publications(headers), price_points(sel))
    return read_current_rates(spark, table)


def late_listings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, _, headers = _load(spark, tables_dir)
    return late_listings(headers, t.manifest)


def provider_price_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, sel, headers = _load(spark, tables_dir)
    return provider_price_history(dated_publications(headers), price_points(sel))


def network_changes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, sel, headers = _load(spark, tables_dir)
    return network_changes(dated_publications(headers), priced_networks(sel))


def provider_payer_comparison_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, sel, headers = _load(spark, tables_dir)
    return provider_payer_comparison(sel, headers, latest_publications(headers, t.manifest))
