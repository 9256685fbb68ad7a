"""Mixes sources to target weights under a token budget, down a tree of domains, languages and sources.

The budget goes down the tree by weight. A node that cannot use its share has
the rest given to its siblings, and only what they cannot use either goes to
other parents. Each leaf then takes whole passes over its documents, and a
prefix of one more pass in a seeded order. Everything is built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelake.session import materialize

LEVELS = ("domain", "lang", "source")
# A pass is ordered by hash in so many steps; a prefix ends at a step, so it is exact to this part of the leaf.
STEPS = 65_536
# Leaves are rows of a few short values; so many of them take a few megabytes.
LEAF_BROADCAST_ROWS = 100_000


def _token_estimate() -> Column:
    """Four bytes of text count as a token, as byte-pair vocabularies average."""
    return F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4).cast("long")


def _step(seed: int, epoch: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col(epoch).cast("int"), F.col("doc_id").cast("long")), F.lit(STEPS))


def _weight(weights: dict[str, float], depth: int) -> Column:
    """The weight of the name that ``leaf`` has at a level (from 1); names that are not listed weigh 1."""
    weight = F.lit(1.0)
    for name, value in weights.items():
        weight = F.when(F.element_at("leaf", depth) == name, float(value)).otherwise(weight)
    return weight


def leaf_budgets(supply: DataFrame, budget: float, weights: list[dict[str, float]], max_epochs: int) -> DataFrame:
    """Rows (leaf, supply, share): the tokens each leaf gives, from its path ``leaf`` and its tokens ``supply``.

    Siblings share by water-filling: in order of supply per weight, the full
    ones leave the rest at an equal level per weight, which is the highest
    level that any of them sees. What a node can use is what its leaves of
    positive weight can.
    """
    given = None
    wanted = F.greatest(*[F.when(_weight(level, depth) > 0, 0).otherwise(1) for depth, level in enumerate(weights, start=1)], F.lit(0)) == 0
    supply = supply.withColumn("most", F.when(wanted, F.col("supply").cast("double") * max_epochs).otherwise(0.0))
    for depth, level in enumerate(weights, start=1):
        nodes = supply.groupBy(F.slice("leaf", 1, depth).alias("leaf")).agg(F.sum("supply").alias("supply"), F.sum("most").alias("most"))
        nodes = nodes.select(
            "leaf", "supply", F.slice("leaf", 1, depth - 1).alias("parent"), _weight(level, depth).alias("weight"), "most"
        )
        if given is None:
            nodes = nodes.withColumn("shared", F.lit(float(budget)))
        else:
            nodes = nodes.join(given, "parent")
        ordered = Window.partitionBy("parent").orderBy(F.expr("most / nullif(weight, 0)").asc_nulls_last(), "leaf")
        before = F.coalesce(F.sum("most").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        left = F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("level", F.try_divide(F.col("shared") - before, left))
        level_most = F.max("level").over(Window.partitionBy("parent"))
        share = F.least("most", F.greatest(F.coalesce(level_most * F.col("weight"), F.lit(0.0)), F.lit(0.0)))
        nodes = nodes.select("leaf", "supply", share.alias("share"))
        given = nodes.select(F.col("leaf").alias("parent"), F.col("share").alias("shared"))
    return nodes


def keeping_budgets(supply: DataFrame, weights: list[dict[str, float]], max_epochs: int) -> DataFrame:
    """Rows (leaf, supply, share) of the smallest mix by weight that takes every leaf whole at least once.

    A leaf that would need more than ``max_epochs`` passes gives only those.
    """
    # With practically unlimited passes, one token is shared by weight alone.
    parts = materialize(leaf_budgets(supply, 1.0, weights, 10**9))
    size = parts.agg(F.max(F.try_divide("supply", "share"))).first()[0] or 0.0
    return parts.withColumn("share", F.least(F.col("supply") * float(max_epochs), F.col("share") * size))


def mix_sources(
    docs: DataFrame,
    budget_share: float | None = 1.0,
    weights: dict[str, dict[str, float]] | None = None,
    levels: tuple[str, ...] = LEVELS,
    max_epochs: int = 4,
    seed: int = 42,
) -> DataFrame:
    """The chosen documents with all their columns and (in place of one of that name) ``mix_epoch``, the pass (from 0) that a copy belongs to.

    The budget is ``budget_share`` of all tokens; without it, the mix is as large
    as it must be to hold every document of a leaf with weight. ``weights`` gives, per level,
    the weights of its names; others weigh 1. No leaf is passed more than
    ``max_epochs`` times. A null name is a name of its own. Null and empty texts
    hold no tokens; they go with the pass their hash puts them in. Rows that
    share a doc_id, or have none, stay together.
    """
    weights = weights or {}
    leaf = F.array(*[F.col(level).cast("string") for level in levels])
    rows = materialize(docs.select(leaf.alias("leaf"), "doc_id", _token_estimate().alias("tokens")))
    supply = materialize(rows.groupBy("leaf").agg(F.sum("tokens").alias("supply")))
    total = supply.agg(F.sum("supply")).first()[0] or 0
    by_level = [weights.get(x, {}) for x in levels]
    if budget_share is None:
        shares = keeping_budgets(supply, by_level, max_epochs)
    else:
        shares = leaf_budgets(supply, total * budget_share, by_level, max_epochs)
    # A share that is whole passes but for rounding takes whole passes.
    passes = shares.select(
        "leaf", "supply", "share",
        F.coalesce(F.floor(F.try_divide("share", "supply") + 1e-9), F.lit(0)).cast("int").alias("passes"),
    )
    passes = materialize(passes)
    leaves = passes.count()

    def placed(frame: DataFrame, table: DataFrame, key: str) -> DataFrame:
        return frame.join(F.broadcast(table) if leaves <= LEAF_BROADCAST_ROWS else table, key)

    steps = (
        placed(rows, passes, "leaf").withColumn("step", _step(seed, "passes"))
        .groupBy("leaf", "step").agg(F.sum("tokens").alias("tokens"), F.first("share").alias("share"),
                                     F.first("supply").alias("supply"), F.first("passes").alias("passes"))
    )
    reached = F.sum("tokens").over(Window.partitionBy("leaf").orderBy("step")) - F.col("tokens")
    cuts = (
        steps.withColumn("reached", reached)
        .groupBy("leaf", "passes")
        .agg(F.max(F.expr("case when reached < share - passes * supply - 0.5 then step end")).alias("last_step"))
    )
    cuts = materialize(cuts.select(F.col("leaf").alias("_mix_leaf"), F.struct("passes", "last_step").alias("_mix")))
    chosen = placed(docs.withColumn("_mix_leaf", leaf), cuts, "_mix_leaf")
    more = (_step(seed, "_mix.passes") <= F.col("_mix.last_step")).cast("int")
    copies = F.col("_mix.passes") + F.coalesce(more, F.lit(0))
    return chosen.withColumn("_mix_copies", copies).where("_mix_copies > 0").select(
        *[docs[c] for c in docs.columns if c != "mix_epoch"], F.explode(F.sequence(F.lit(0), F.col("_mix_copies") - 1)).alias("mix_epoch")
    )


def with_domain(docs: DataFrame) -> DataFrame:
    """The documents with ``domain``: the family of their source, which is its name without the number."""
    return docs.withColumn("domain", F.regexp_replace("source", "[0-9]+$", ""))


LANGUAGE_WEIGHTS = {"en": 5, "de": 2, "fr": 2, "es": 1}


def mix_sources_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mix as large as all documents: languages by weight, sources alike, at most four passes over each."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    mixed = mix_sources(with_domain(docs), weights={"lang": LANGUAGE_WEIGHTS})
    return mixed.select("doc_id", "domain", "lang", "source", _token_estimate().alias("tokens"), "mix_epoch")
