"""Scoring new claims: model features from saved training statistics, rules held as data,
and the combined flag row (rules, anomaly score, risk level) per claim.

Group statistics (provider mean ratio and line count, member line count, benefit median
invoice) describe the training claims and are saved with the model; scoring only looks them
up, so a micro-batch of new claims never changes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.columns import short_sha256
from claimlens.functions.joins import sized_broadcast
from claimlens.model.forest import IsolationForestModel, decision_column
from claimlens.operators.events import rule_columns, rule_fields
from claimlens.operators.features import benchmark_ratio, cap_above, icd_is_vague_expr
from claimlens.operators.review import risk_level
from claimlens.schemas import FULL_FEATURES

SCORING_COLUMNS = ["claim_id"] + FULL_FEATURES


def scoring_features(states: DataFrame, stats: dict[str, DataFrame], ratio_cap: float = 10.0,
                     keep: Sequence[str] = ()) -> DataFrame:
    """The nine model features of each claim state, from the saved training statistics, and the columns named in ``keep``.

    Missing amounts count as 0. Unmatched providers and members get 1, an unmatched benefit
    code a benchmark ratio of 1.0; the two audit flags are 0 for claims being scored.
    """
    f = rule_fields(states)
    claimed, approved = F.col("claimed_amount"), F.col("approved_amount")
    base = F.when(approved != 0, approved).when(claimed != 0, claimed).otherwise(F.lit(1.0))
    ratio = cap_above(F.when(base > 0, F.try_divide(claimed, base)).otherwise(F.lit(1.0)), ratio_cap)
    lag = F.coalesce(F.datediff("date_claimed", "date_from"), F.lit(0))
    rows = f.select("claim_id", "provider_name", "benefit_code", "claimed_amount", "icd_code",
                    short_sha256(F.col("member_no")).alias("hash_membership_no"),
                    ratio.cast(T.DoubleType()).alias("invoice_inflation_ratio"),
                    F.when(lag < 0, 0).otherwise(lag).cast(T.DoubleType()).alias("claim_lag_days"),
                    icd_is_vague_expr().alias("icd_is_vague"), *keep)
    rows = rows.join(sized_broadcast(stats["provider"]), "provider_name", "left")
    rows = rows.join(sized_broadcast(stats["member"]), "hash_membership_no", "left")
    rows = rows.join(sized_broadcast(stats["benefit"]), "benefit_code", "left")
    return rows.select(
        "claim_id", "invoice_inflation_ratio", "claim_lag_days", "icd_is_vague",
        F.coalesce("provider_avg_inflation", F.lit(1.0)).cast(T.DoubleType()).alias("provider_avg_inflation"),
        F.coalesce("provider_claim_count", F.lit(1)).cast(T.LongType()).alias("provider_claim_count"),
        F.coalesce("member_claim_count", F.lit(1)).cast(T.LongType()).alias("member_claim_count"),
        benchmark_ratio(F.col("claimed_amount"), F.col("benchmark")).alias("amount_vs_benchmark"),
        F.lit(0).cast(T.IntegerType()).alias("had_pre_audit_adjustment"),
        F.lit(0).cast(T.IntegerType()).alias("icd_code_missing"),
        "claimed_amount", "icd_code", *keep)


def scaled_columns(model: IsolationForestModel) -> list[Column]:
    s = model.scaler
    return [((F.col(f).cast("double") - F.lit(m)) / F.lit(sd)) for f, m, sd in zip(s.features, s.means, s.sds)]


def checked_claims(states: DataFrame, stats: dict[str, DataFrame], more: DataFrame | None = None) -> DataFrame:
    """Rule results and model features of each claim state, from one pass over the states.

    ``more`` (claim_id and further features) serves models that were trained with them.
    """
    results = rule_columns()
    checked = rule_fields(states).withColumns(results)
    rows = scoring_features(checked, stats, keep=list(results))
    return rows if more is None else rows.join(more, "claim_id")


def score_claims(states: DataFrame, model: IsolationForestModel, stats: dict[str, DataFrame],
                 threshold: float = -0.1, more: DataFrame | None = None) -> DataFrame:
    """One flag row per claim: rules, anomaly score, model flag and risk level."""
    score = decision_column(model, scaled_columns(model)).alias("anomaly_score")
    out = checked_claims(states, stats, more).select("claim_id", "is_flagged", "fired_rule_names", "rule_flag_reasons", score)
    is_ml = F.col("anomaly_score") < 0
    return out.select(
        "claim_id", F.col("is_flagged").alias("is_rule_flagged"), "fired_rule_names", "rule_flag_reasons",
        "anomaly_score", is_ml.alias("is_ml_anomaly"),
        risk_level(F.col("is_flagged"), is_ml, F.col("anomaly_score"), threshold).alias("overall_risk_level"))


def model_change_impact(states: DataFrame, active: IsolationForestModel, candidate: IsolationForestModel,
                        stats: dict[str, DataFrame], threshold: float = -0.1) -> DataFrame:
    """Score and risk level of each claim under two models, from one set of features."""
    models = {"active": active, "candidate": candidate}
    scores = {f"{name}_score": decision_column(model, scaled_columns(model)) for name, model in models.items()}
    rows = checked_claims(states, stats).select("claim_id", F.col("is_flagged").alias("is_rule_flagged"),
                                                *[c.alias(name) for name, c in scores.items()])
    levels = [risk_level(F.col("is_rule_flagged"), F.col(name) < 0, F.col(name), threshold).alias(name.replace("score", "level"))
              for name in scores]
    return rows.select("*", *levels)


SUPPORTED_OPERATORS = ("greater_than", "in_list")


def compile_rule_settings(settings: list[dict], fields: list[str], numeric: set[str]) -> tuple[list[tuple], list[dict]]:
    """Rule rows (enabled, by rule_id) -> [(rule_name, Column)] and the rules that cannot run."""
    compiled, errors = [], []
    for rule in sorted(settings, key=lambda r: r["rule_id"]):
        if not rule.get("enabled"):
            continue
        field, op = rule["field"], rule["operator"]
        if field not in fields:
            errors.append({"rule_id": rule["rule_id"], "rule_name": rule["rule_name"],
                           "reason": f"unknown field '{field}'"})
            continue
        if op == "greater_than":
            if field not in numeric:
                errors.append({"rule_id": rule["rule_id"], "rule_name": rule["rule_name"],
                               "reason": f"greater_than needs a number, '{field}' is none"})
                continue
            if rule.get("threshold") is None:
                errors.append({"rule_id": rule["rule_id"], "rule_name": rule["rule_name"],
                               "reason": "greater_than rule without a threshold"})
                continue
            pred = F.coalesce(F.col(field) > F.lit(float(rule["threshold"])), F.lit(False))
        elif op == "in_list":
            values = list(rule.get("list_values") or [])
            pred = F.coalesce(F.col(field).cast("string").isin(values), F.lit(False))
        else:
            errors.append({"rule_id": rule["rule_id"], "rule_name": rule["rule_name"],
                           "reason": f"unsupported operator '{op}'"})
            continue
        compiled.append((rule["rule_name"], pred))
    return compiled, errors


def apply_rule_config(fields_df: DataFrame, settings: list[dict]) -> tuple[DataFrame, list[dict]]:
    """Evaluate rules held as data; returns the per-claim result and the rules that errored."""
    fields = [c for c in fields_df.columns if c != "claim_id"]
    numeric = {f.name for f in fields_df.schema.fields if isinstance(f.dataType, T.NumericType)}
    compiled, errors = compile_rule_settings(settings, fields, numeric)
    names = F.array_compact(F.array(*[F.when(p, F.lit(n)) for n, p in compiled])) if compiled \
        else F.array().cast(T.ArrayType(T.StringType()))
    out = fields_df.select("claim_id", names.alias("fired_rules"))
    return out.select("claim_id", (F.size("fired_rules") > 0).alias("is_flagged"), "fired_rules"), errors
