"""Claim saves: the current state of each claim, and the five audit rules over it.

Saves arrive out of order and some are replayed. The state of a claim is the save with the
greatest (updated_at, event_id); arrival time plays no part, so any order of arrival and any
number of replays give the same state. The collapse is one aggregate keyed by claim, which
combines map-side, so a claim with very many saves still costs one small row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.columns import nan_to_null
from claimlens.schemas import EVENT_COLUMNS, HIGH_VALUE_VAGUE_CODES, RULES, VAGUE_ICD_CODES

STATE_COLUMNS = EVENT_COLUMNS + ["saves", "first_saved"]


def clean_events(events: DataFrame) -> DataFrame:
    """Event columns with NaN amounts turned into nulls."""
    return (events.select(*EVENT_COLUMNS)
                  .withColumn("claimed_amount", nan_to_null(F.col("claimed_amount")))
                  .withColumn("approved_amount", nan_to_null(F.col("approved_amount"))))


def latest_claim_state(events: DataFrame) -> DataFrame:
    """One row per claim: the winning save's columns, the number of distinct saves, the first save time."""
    ev = clean_events(events)
    rest = [c for c in EVENT_COLUMNS if c != "claim_id"]
    state = ev.groupBy("claim_id").agg(
        F.max_by(F.struct(*rest), F.struct("updated_at", "event_id")).alias("_w"),
        F.count_distinct("event_id").cast(T.LongType()).alias("saves"),
        F.min("updated_at").alias("first_saved"))
    return state.select(*[F.col(f"_w.{c}").alias(c) if c != "claim_id" else F.col("claim_id")
                          for c in EVENT_COLUMNS], "saves", "first_saved")


def merge_claim_states(current: DataFrame, batch_states: DataFrame) -> DataFrame:
    """Combine two state tables: the newer save wins, save counts add, first save is the least.

    Used by the streaming job, whose micro-batches hold disjoint sets of new saves.
    """
    both = current.select(*STATE_COLUMNS).unionByName(batch_states.select(*STATE_COLUMNS))
    rest = [c for c in EVENT_COLUMNS if c != "claim_id"]
    merged = both.groupBy("claim_id").agg(
        F.max_by(F.struct(*rest), F.struct("updated_at", "event_id")).alias("_w"),
        F.sum("saves").cast(T.LongType()).alias("saves"),
        F.min("first_saved").alias("first_saved"))
    return merged.select(*[F.col(f"_w.{c}").alias(c) if c != "claim_id" else F.col("claim_id")
                           for c in EVENT_COLUMNS], "saves", "first_saved")


def rule_fields(state: DataFrame) -> DataFrame:
    """The rule inputs of a claim state: missing or NaN amounts count as 0."""
    return (state.withColumn("claimed_amount", F.coalesce(nan_to_null(F.col("claimed_amount")), F.lit(0.0)))
                 .withColumn("approved_amount", F.coalesce(nan_to_null(F.col("approved_amount")), F.lit(0.0))))


def rule_late_claim(days: int = 90) -> Column:
    """Filed more than ``days`` days after the service started; a missing date gives lag 0."""
    lag = F.coalesce(F.datediff(F.col("date_claimed"), F.col("date_from")), F.lit(0))
    return lag > days


def rule_inflation(ratio: float = 3.0) -> Column:
    """Claimed over approved (claimed itself when approved is 0) above ``ratio``, strictly."""
    base = F.when(F.col("approved_amount") != 0, F.col("approved_amount")).otherwise(F.col("claimed_amount"))
    inflation = F.when(base == 0, F.lit(1.0)).otherwise(F.try_divide(F.col("claimed_amount"), base))
    return F.coalesce(inflation > ratio, F.lit(False))


def rule_vague_code(codes=VAGUE_ICD_CODES) -> Column:
    """The ICD code is one of the catch-all codes, exactly."""
    return F.coalesce(F.col("icd_code").isin(list(codes)), F.lit(False))


def rule_after_audit() -> Column:
    """Filed after the audit date, both dates present."""
    return F.coalesce(F.col("date_claimed") > F.col("claim_audit_date"), F.lit(False))


def rule_high_value_vague(amount: float = 20000.0, codes=HIGH_VALUE_VAGUE_CODES) -> Column:
    """Claimed above ``amount`` with one of the three high-value catch-all codes."""
    return F.coalesce((F.col("claimed_amount") > F.lit(amount)) & F.col("icd_code").isin(list(codes)), F.lit(False))


def rule_predicates(lag_days: int = 90, ratio: float = 3.0, high_value: float = 20000.0) -> list[Column]:
    """The five rules as null-safe boolean columns over claim fields, in rule order."""
    return [rule_late_claim(lag_days), rule_inflation(ratio), rule_vague_code(), rule_after_audit(),
            rule_high_value_vague(high_value)]


def rule_columns(rules=RULES, predicates: list[Column] | None = None) -> dict[str, Column]:
    """The rule results as columns over ``rule_fields``: is_flagged, fired rule names, and (name, description) structs."""
    preds = predicates or rule_predicates()
    names = F.array_compact(F.array(*[F.when(p, F.lit(n)) for p, (n, _) in zip(preds, rules)]))
    reasons = F.array_compact(F.array(*[
        F.when(p, F.struct(F.lit(n).alias("name"), F.lit(d).alias("description")))
        for p, (n, d) in zip(preds, rules)]))
    return {"is_flagged": F.size(names) > 0, "fired_rule_names": names, "rule_flag_reasons": reasons}


def evaluate_rules(state: DataFrame, rules=RULES, predicates: list[Column] | None = None) -> DataFrame:
    """Per claim: ``is_flagged``, the fired rule names and the fired (name, description) structs."""
    results = rule_columns(rules, predicates)
    return rule_fields(state).select("claim_id", *[c.alias(name) for name, c in results.items()])


def rule_hit_counts(evaluated: DataFrame, rules=RULES) -> DataFrame:
    """Claims each rule flags and their share of all claims, plus an 'any rule' row."""
    aggs = [F.count(F.lit(1)).alias("_all"), F.count_if(F.col("is_flagged")).alias("_any")]
    aggs += [F.count_if(F.array_contains("fired_rule_names", n)).alias(f"_r{i}") for i, (n, _) in enumerate(rules)]
    row = evaluated.agg(*aggs)
    items = [F.struct(F.lit(0).alias("rule_order"), F.lit("any rule").alias("rule_name"), F.col("_any").alias("claims_fired"))]
    items += [F.struct(F.lit(i + 1).alias("rule_order"), F.lit(n).alias("rule_name"), F.col(f"_r{i}").alias("claims_fired"))
              for i, (n, _) in enumerate(rules)]
    out = row.select(F.explode(F.array(*items)).alias("_p"), "_all")
    return out.select(F.col("_p.rule_order").cast(T.IntegerType()).alias("rule_order"), "_p.rule_name",
                      F.col("_p.claims_fired").cast(T.LongType()).alias("claims_fired"),
                      F.when(F.col("_all") > 0, F.col("_p.claims_fired") / F.col("_all")).alias("share"))
