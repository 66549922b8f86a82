"""Audits of the rules, the providers, the reviewers' backlog and the privacy of published claims."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.quantiles import join_null_safe
from claimlens.model.forest import IsolationForestModel, decision_column
from claimlens.operators.events import clean_events, rule_columns, rule_fields
from claimlens.operators.features import benefit_benchmarks
from claimlens.operators.scoring import scaled_columns
from claimlens.schemas import RULES, UNKNOWN_HASH

#: Stands for "not yet" where days are compared.
NEVER = dt.date(9999, 12, 31)


def rule_flag_history(events: DataFrame) -> DataFrame:
    """Periods in which a claim's saves broke the same rules, with the rules that each period cleared.

    Saves are ordered by their own time and id; replayed ones count once.
    """
    saves = rule_fields(clean_events(events).dropDuplicates(["claim_id", "event_id"]))
    saves = saves.select("claim_id", "updated_at", "event_id", rule_columns()["fired_rule_names"].alias("fired_rule_names"))
    order = Window.partitionBy("claim_id").orderBy("updated_at", "event_id")
    begins = F.when(F.col("fired_rule_names") == F.lag("fired_rule_names").over(order), 0).otherwise(1)
    periods = (saves.withColumn("begins", begins).withColumn("period", F.sum("begins").over(order).cast("int"))
               .groupBy("claim_id", "period", "fired_rule_names")
               .agg(F.count(F.lit(1)).alias("saves"), F.min("updated_at").alias("valid_from")))
    around = Window.partitionBy("claim_id").orderBy("period")
    before = F.coalesce(F.lag("fired_rule_names").over(around), F.array().cast("array<string>"))
    return periods.select("claim_id", "period", "fired_rule_names",
                          F.array_except(before, "fired_rule_names").alias("cleared_rule_names"), "saves", "valid_from",
                          F.lead("valid_from").over(around).alias("valid_to"))


def rule_backtest(full: DataFrame, model: IsolationForestModel, label: str = "is_suspicious") -> DataFrame:
    """How well each rule finds the suspicious lines of the feature table, and how many of them the model misses."""
    claim = {"claimed_amount": F.col("invoice_amount"), "approved_amount": F.col("settled_amount"),
             "date_from": F.to_date("service_date"), "date_claimed": F.to_date("claim_date"),
             "claim_audit_date": F.to_date("claim_audit_date")}
    lines = rule_fields(full.withColumns(claim))
    lines = lines.select(rule_columns()["fired_rule_names"].alias("fired"), F.coalesce(F.col(label) == 1, F.lit(False)).alias("bad"),
                         (decision_column(model, scaled_columns(model)) < 0).alias("seen"))
    signals = [(name, F.array_contains("fired", name)) for name, _ in RULES] + [("any rule", F.size("fired") > 0)]
    bad = F.col("bad")
    counts = [F.struct(F.lit(name).alias("signal"), F.count_if(hit).alias("flagged"), F.count_if(hit & bad).alias("caught"),
                       F.count_if(hit & bad & ~F.col("seen")).alias("missed_by_model")) for name, hit in signals]
    rows = lines.agg(F.array(*counts).alias("rows"), F.count_if(bad).alias("all_bad")).select(F.inline("rows"), "all_bad")

    def share(part, whole):
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    return rows.select("signal", "flagged", "caught", share(F.col("caught"), F.col("flagged")).alias("precision"),
                       share(F.col("caught"), F.col("all_bad")).alias("recall"),
                       share(2 * F.col("caught"), F.col("flagged") + F.col("all_bad")).alias("f1"), "missed_by_model")


def provider_upcoding(cleaned: DataFrame, unknown: str = "UNKNOWN") -> DataFrame:
    """What each provider's kinds of service usually cost, against what others bill for the same diagnoses.

    Lines are counted per provider, diagnosis and benefit before any join, so the joins see no claim lines.
    """
    cases = (cleaned.filter(F.col("provider_name").isNotNull() & (F.col("icd_code") != unknown))
             .groupBy("provider_name", "icd_code", "benefit_code").agg(F.count(F.lit(1)).alias("lines")))
    priced = (cases.join(benefit_benchmarks(cleaned), "benefit_code").groupBy("provider_name", "icd_code")
              .agg(F.sum("lines").alias("lines"), F.sum(F.col("lines") * F.col("benchmark")).alias("billed")))
    usual = priced.groupBy("icd_code").agg((F.sum("billed") / F.sum("lines")).alias("usual"))
    sums = priced.join(usual, "icd_code").groupBy("provider_name").agg(
        F.sum("lines").alias("lines"), F.sum("billed").alias("billed_price"),
        F.sum(F.col("lines") * F.col("usual")).alias("expected_price"))
    # Prices are rounded far below a cent, so that the order of adding does not show.
    return sums.select("provider_name", "lines", F.round("billed_price", 6).alias("billed_price"), "expected_price",
                       F.try_divide("billed_price", "expected_price").alias("upcoding_index"))


def review_backlog(flags: DataFrame, overrides: DataFrame) -> DataFrame:
    """Per calendar day: claims that entered and left the review queue, those waiting, and since when the oldest waits.

    Only tables with one row per day are ordered as a whole.
    """
    decided = (overrides.filter(F.col("reviewer_decision").isin("APPROVE", "REJECT")).groupBy("claim_id")
               .agg(F.to_date(F.min("created_at")).alias("decided")))
    entered = flags.filter("overall_risk_level <> 'LOW'").select("claim_id", F.to_date("created_at").alias("entry"))
    stays = (entered.join(decided, "claim_id", "left").withColumn("leaving", F.greatest("entry", F.coalesce("decided", F.lit(NEVER))))
             .groupBy("entry", "leaving").agg(F.count(F.lit(1)).alias("claims")))
    came = stays.groupBy("entry").agg(F.sum("claims").alias("entered"), F.max("leaving").alias("empty"))
    went = stays.groupBy("leaving").agg(F.sum("claims").alias("left_queue"))
    last = F.greatest(F.max("entry"), F.max(F.when(F.col("leaving") < F.lit(NEVER), F.col("leaving"))))
    days = stays.agg(F.min("entry").alias("first"), last.alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("day"), "last")
    # An entry day is the oldest from when all earlier ones are done until its own last claim leaves.
    earlier = Window.orderBy("entry").rowsBetween(Window.unboundedPreceding, -1)
    oldest = came.withColumn("since", F.greatest("entry", F.max("empty").over(earlier))).filter("since < empty")
    joined = (days.join(came.select(F.col("entry").alias("day"), "entered"), "day", "left")
              .join(went.withColumnRenamed("leaving", "day"), "day", "left")
              .join(oldest.select(F.col("since").alias("day"), F.col("entry").alias("oldest"), "empty"), "day", "left"))
    upto = Window.orderBy("day")
    came_in, left = (F.coalesce(c, F.lit(0)).cast("long") for c in ("entered", "left_queue"))
    waiting = F.sum(came_in - left).over(upto)
    current = F.last("oldest", ignorenulls=True).over(upto)
    return joined.select("day", came_in.alias("entered"), left.alias("left_queue"), waiting.alias("waiting"),
                         F.when(waiting > 0, current).alias("oldest_entry"))


def reidentification_risk(cleaned: DataFrame) -> DataFrame:
    """How many members share provider, month of service and employer with how many others."""
    outside = ["provider_name", "month", "group_name"]
    known = cleaned.filter((F.col("hash_membership_no") != UNKNOWN_HASH) & F.col("provider_name").isNotNull()
                           & F.col("service_date").isNotNull())
    members = (known.groupBy("provider_name", F.trunc("service_date", "month").alias("month"), "group_name", "hash_membership_no")
               .agg(F.count(F.lit(1)).alias("lines")))
    groups = members.groupBy(*outside).agg(F.count(F.lit(1)).alias("group_size"), F.sum("lines").alias("lines"))
    sizes = groups.groupBy("group_size").agg(F.count(F.lit(1)).alias("groups"), F.sum("lines").alias("lines"))
    sized = join_null_safe(members.drop("lines"), groups.drop("lines"), outside, "inner")
    people = sized.select("group_size", "hash_membership_no").distinct().groupBy("group_size").agg(F.count(F.lit(1)).alias("members"))
    return sizes.join(people, "group_size").select("group_size", "groups", "lines", "members")
