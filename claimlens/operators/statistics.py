"""Scoring statistics that each new export is merged into, without reading earlier exports again.

Every group keeps counts, the sum of its ratios, and two KLL sketches. All of them can be added up, so the
statistics of several exports equal those of one export holding all their lines: counts and means exactly,
medians within the sketches' rank error. A group's sketch stops growing at a few thousand values, and
aggregates combine before the shuffle, so a provider with a third of all lines costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.operators.features import capped_inflation_ratio

#: Size of the sketches: ranks are off by a quarter of a percent of the values at most, with rare exceptions.
SKETCH_SIZE = 2_000
#: What lines are grouped by, and the column that names the group.
GROUPS = {"provider": "provider_name", "member": "hash_membership_no", "benefit": "benefit_code"}
KEYS = ["kind", "group_key"]
COUNTS = ["lines", "ratios", "invoices", "ratio_sum"]
SKETCHES = ["ratio_sketch", "invoice_sketch"]


def export_statistics(cleaned: DataFrame) -> DataFrame:
    """One row for all lines of an export, and one per provider, member and benefit code; null keys form no group."""
    groups = [F.struct(F.lit("all").alias("kind"), F.lit("").alias("group_key"))]
    groups += [F.struct(F.lit(kind).alias("kind"), F.col(column).alias("group_key")) for kind, column in GROUPS.items()]
    lines = cleaned.select(capped_inflation_ratio().alias("ratio"), F.col("invoice_amount").alias("invoice"),
                           F.explode(F.array(*groups)).alias("g")).select("g.*", "ratio", "invoice")
    return lines.filter("group_key is not null").groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("lines"), F.count("ratio").alias("ratios"), F.count("invoice").alias("invoices"),
        F.coalesce(F.sum("ratio"), F.lit(0.0)).alias("ratio_sum"),
        F.kll_sketch_agg_double("ratio", SKETCH_SIZE).alias("ratio_sketch"),
        F.kll_sketch_agg_double("invoice", SKETCH_SIZE).alias("invoice_sketch"))


def merge_statistics(saved: DataFrame, more: DataFrame) -> DataFrame:
    """The statistics of all lines that either table was made from.

    Each table has a group once. A group that only one of them has is taken over without opening its sketches.
    """
    added = more.select(*KEYS, *[F.col(c).alias(f"more_{c}") for c in COUNTS + SKETCHES])
    counts = [(F.coalesce(c, F.lit(0)) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in COUNTS]
    sketches = [F.coalesce(F.kll_sketch_merge_double(c, f"more_{c}"), c, f"more_{c}").alias(c) for c in SKETCHES]
    return saved.join(added, KEYS, "full_outer").select(*KEYS, *counts, *sketches)


def _median(sketch: str, values: str) -> Column:
    return F.when(F.col(values) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(0.5)))


def readable_statistics(saved: DataFrame) -> DataFrame:
    """Counts, means and medians per group; groups without values have neither mean nor median."""
    return saved.select(*KEYS, "lines", "ratios", F.try_divide("ratio_sum", "ratios").alias("mean_ratio"),
                        _median("ratio_sketch", "ratios").alias("median_ratio"),
                        _median("invoice_sketch", "invoices").alias("median_invoice"))


def lookup_tables(saved: DataFrame) -> dict[str, DataFrame]:
    """The statistics in the form in which scoring looks them up."""
    shown = readable_statistics(saved)

    def of(kind: str, **columns: str) -> DataFrame:
        rows = shown.filter(F.col("kind") == kind)
        return rows.select(F.col("group_key").alias(GROUPS[kind]), *[F.col(c).alias(name) for name, c in columns.items()])

    return {"provider": of("provider", provider_avg_inflation="mean_ratio", provider_claim_count="lines"),
            "member": of("member", member_claim_count="lines"), "benefit": of("benefit", benchmark="median_invoice")}
