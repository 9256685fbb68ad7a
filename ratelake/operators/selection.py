"""The selection: which items, rates, prices and provider groups a run keeps.

:class:`RateSelection` wires the per-line operators together:

    item lines ── item_facts ──┬── rules ──────────────────────┐
                               └── kept items ── rates ── ids ─┤
    provider lines ── provider_facts ── join ids ── rules ─────┴── validation report
                                                  └── referenced groups

Every attribute is a lazy DataFrame; nothing runs until an action. The parsed
line facts are persisted (memory, spilling to disk) on first use, keeping the
parsed variant only for kept items, so the many branches of a job read each
line's JSON parse once; a lost cache block is recomputed from its lineage.
Jobs that write call :meth:`RateSelection.staged`, which checkpoints the facts
to the shared checkpoint folder instead, cutting the lineage there.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.functions.json import get, text
from ratelake.operators import flatten
from ratelake.operators.items import item_facts, kept_items, rate_reference_ids
from ratelake.operators.providers import checked_providers, provider_facts

VALIDATION_COLUMNS = ("source_id", "section", "shard", "line_no", "rule")


class RejectedLinesError(RuntimeError):
    """Raised in ``fail`` mode when any line breaks a rule."""


class RateSelection:
    """Lazy frames of one run's selection over item and provider lines."""

    def __init__(
        self,
        network_lines: DataFrame,
        provider_lines: DataFrame,
        service_codes: DataFrame,
        item_facts_df: DataFrame | None = None,
        provider_facts_df: DataFrame | None = None,
        persist: bool = True,
    ):
        self.network_lines = network_lines
        self.provider_lines = provider_lines
        self.service_codes = service_codes
        self._item_facts = item_facts_df
        self._provider_facts = provider_facts_df
        self._persist = persist
        self._persisted: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """``df``, computed once for all its uses until :meth:`release`."""
        if not self._persist:
            return df
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(df)
        return df

    def release(self) -> None:
        """Drop the persisted frames of this selection."""
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    @cached_property
    def item_facts(self) -> DataFrame:
        """Item line facts; the variant is kept only on lines that are kept."""
        if self._item_facts is not None:
            return self._item_facts
        facts = item_facts(self.network_lines, self.service_codes)
        kept = F.col("listed") & (F.size("rules") == 0)
        # Listed lines that a rule rejects (rare) keep the ids their rates
        # refer to, which the missing-fields report needs once the parse is gone.
        slim = facts.withColumn(
            "rejected_ref_ids", F.when(F.col("listed") & ~kept, F.expr(rate_reference_ids("v")))
        ).withColumn("v", F.when(kept, F.col("v")))
        return self.keep(slim)

    @cached_property
    def provider_facts(self) -> DataFrame:
        if self._provider_facts is not None:
            return self._provider_facts
        return self.keep(provider_facts(self.provider_lines))

    def staged(self) -> "RateSelection":
        """A selection whose parsed item and provider facts are checkpointed once.

        ``DataFrame.checkpoint`` writes to the shared ``spark.checkpoint.dir``
        (reliable storage), so a lost executor does not force a re-parse of
        the JSON, and every branch of the job reads the same parsed rows.
        """
        return RateSelection(
            self.network_lines,
            self.provider_lines,
            self.service_codes,
            item_facts_df=self.item_facts.checkpoint(eager=True),
            provider_facts_df=self.provider_facts.checkpoint(eager=True),
            persist=False,
        )

    # Items -------------------------------------------------------------
    @cached_property
    def kept(self) -> DataFrame:
        return kept_items(self.item_facts)

    @cached_property
    def rates(self) -> DataFrame:
        return flatten.rate_rows(self.kept)

    @cached_property
    def listed_items(self) -> DataFrame:
        return flatten.listed_items(self.kept)

    @cached_property
    def bundle_components(self) -> DataFrame:
        return flatten.bundle_components(self.kept)

    @cached_property
    def listed_rates(self) -> DataFrame:
        return flatten.listed_rates(self.rates)

    @cached_property
    def listed_prices(self) -> DataFrame:
        return flatten.price_rows(self.rates)

    @cached_property
    def priced(self) -> DataFrame:
        """Listed prices with their item's code type, code and arrangement and their rate's provider ids.

        The item and rate members travel through the explode, so no join back
        to the items or rates is needed.
        """
        carried = self.kept.select(
            "source_id",
            "shard",
            "line_no",
            "v",
            F.col("code_type").alias("in_billing_code_type"),
            F.col("code").alias("in_billing_code"),
            F.expr(text(get("v", "negotiation_arrangement"))).alias("in_negotiation_arrangement"),
        )
        item_cols = ("in_billing_code_type", "in_billing_code", "in_negotiation_arrangement")
        rate_cols = ("provider_form", "in_nr_provider_references")
        return flatten.price_rows(flatten.rate_rows(carried, carry=item_cols), carry=(*item_cols, *rate_cols))

    # Providers ---------------------------------------------------------
    @cached_property
    def referenced_ids(self) -> DataFrame:
        return flatten.referenced_group_ids(self.rates)

    @cached_property
    def listed_ids(self) -> DataFrame:
        """Distinct (source_id, provider_group_id) referenced by any listed item, kept or not."""
        rejected = self.item_facts.select(
            "source_id", F.explode("rejected_ref_ids").alias("provider_group_id")
        )
        return self.referenced_ids.unionByName(rejected).distinct()

    @cached_property
    def checked_providers(self) -> DataFrame:
        return checked_providers(self.provider_facts, self.referenced_ids)

    @cached_property
    def referenced_groups(self) -> DataFrame:
        return flatten.referenced_groups(self.checked_providers)

    @cached_property
    def group_providers(self) -> DataFrame:
        groups = flatten.group_entries(self.referenced_groups).drop("provider_group_id")
        return flatten.inline_entries(self.rates).unionByName(groups)

    # Checks --------------------------------------------------------------
    @cached_property
    def validation_report(self) -> DataFrame:
        items = self.item_facts.select(
            "source_id", F.lit("in_network").alias("section"), "shard", "line_no", F.explode("rules").alias("rule")
        )
        providers = self.checked_providers.select(
            "source_id",
            F.lit("provider_references").alias("section"),
            "shard",
            "line_no",
            F.explode("rules").alias("rule"),
        )
        return items.unionByName(providers)

    def enforce(self, on_error: str = "fail") -> DataFrame:
        """Run the checks before anything is written.

        ``fail`` raises :class:`RejectedLinesError` if any line breaks a rule;
        ``quarantine`` returns the rejects for the caller to store while the
        selection already leaves those lines out.
        """
        if on_error not in ("fail", "quarantine"):
            raise ValueError("on_error must be 'fail' or 'quarantine'")
        report = self.validation_report
        if on_error == "fail":
            sample = report.limit(5).collect()
            if sample:
                shown = ", ".join(f"{r.source_id}/{r.shard}:{r.line_no} {r.rule}" for r in sample)
                raise RejectedLinesError(f"lines break rules, for example: {shown}")
        return report
