"""Flags, risk levels and the human review loop, as whole-table operators.

The flag table holds one row per claim. Reviewers' decisions become override records; the
approvals of HIGH and MEDIUM claims are the model's false alarms, fed back to retraining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.ranking import global_positions
from claimlens.schemas import FLAG_COLUMNS, REVIEW_DECISIONS
from claimlens.session import stored


def risk_level(rule_flag: Column, ml_flag: Column, score: Column, threshold: float = -0.1) -> Column:
    """HIGH when rule and model both flag; MEDIUM when either does or the score is below the
    threshold; else LOW. A null score is never below the threshold."""
    rule = F.coalesce(rule_flag, F.lit(False))
    ml = F.coalesce(ml_flag, F.lit(False))
    low_score = F.coalesce(score < F.lit(threshold), F.lit(False))
    return (F.when(rule & ml, F.lit("HIGH"))
             .when(rule | ml | low_score, F.lit("MEDIUM"))
             .otherwise(F.lit("LOW")))


def compute_risk_level(flags: DataFrame, threshold: float = -0.1) -> DataFrame:
    """Stored and recomputed risk level per claim."""
    return flags.select("claim_id", F.col("overall_risk_level").alias("stored"),
                        risk_level(F.col("is_rule_flagged"), F.col("is_ml_anomaly"),
                                   F.col("anomaly_score"), threshold).alias("risk_level"))


def query_flags(flags: DataFrame, claim_id: int | None = None, risk_level_filter: str | None = None,
                skip: int = 0, first: int = 100) -> DataFrame:
    """Flags matching the filters, newest first, positions ``skip + 1`` to ``skip + first``."""
    df = flags
    if claim_id is not None:
        df = df.filter(F.col("claim_id") == F.lit(claim_id))
    if risk_level_filter is not None:
        df = df.filter(F.col("overall_risk_level") == F.lit(risk_level_filter))
    order = [F.desc("created_at"), F.desc("claim_id")]
    page = df.orderBy(*order).offset(skip).limit(first) if skip else df.orderBy(*order).limit(first)
    w = Window.orderBy(*order)
    return page.select((F.row_number().over(w) + F.lit(skip)).cast(T.LongType()).alias("position"), *FLAG_COLUMNS)


def score_text_3dp(score: Column) -> Column:
    """The score's decimal value rounded half away from zero to three places, as text.

    A small negative score keeps its sign ('-0.000'), as a reviewer's display shows it.
    """
    rounded = F.round(score.cast(T.DecimalType(38, 12)), 3)
    text = rounded.cast(T.DecimalType(38, 3)).cast(T.StringType())
    return F.when((score < 0) & (rounded == 0), F.lit("-0.000")).otherwise(text)


def explain_flags(flags: DataFrame) -> DataFrame:
    """One-line reason per flag: the broken rules joined by '; ', else the score to 3 places."""
    names = F.transform("rule_flag_reasons", lambda r: r["name"])
    score_text = F.when(F.col("anomaly_score").isNotNull(),
                        F.concat(F.lit("Anomaly score: "), score_text_3dp(F.col("anomaly_score"))))
    explanation = F.when(F.size(names) > 0, F.array_join(names, "; ")).otherwise(score_text)
    return flags.select("claim_id", explanation.alias("explanation"))


def review_queue(flags: DataFrame) -> DataFrame:
    """Clean claims to automatic clearance, the rest to review, most urgent first."""
    route = F.when(F.col("overall_risk_level") == "LOW", F.lit("auto_clear")).otherwise(F.lit("review"))
    base = flags.select("claim_id", "overall_risk_level", "anomaly_score", route.alias("route"))
    level = (F.when(F.col("overall_risk_level") == "HIGH", 0)
              .when(F.col("overall_risk_level") == "MEDIUM", 1).otherwise(2))
    review = base.filter(F.col("route") == "review").withColumn("_level", level)
    ranked = global_positions(review, [F.asc("_level"), F.asc_nulls_last("anomaly_score"), F.asc("claim_id")],
                              "queue_position")
    cleared = base.filter(F.col("route") == "auto_clear").withColumn("queue_position", F.lit(None).cast(T.LongType()))
    cols = ["claim_id", "overall_risk_level", "route", "queue_position"]
    return ranked.select(*cols).unionByName(cleared.select(*cols))


def record_overrides(decisions: DataFrame, flags: DataFrame,
                     valid=REVIEW_DECISIONS) -> tuple[DataFrame, DataFrame]:
    """Accepted override records, and refused submissions with their reason.

    A decision must be exactly one of ``valid``; its claim must have a flag row. Exact
    repeated submissions count once.
    """
    distinct = decisions.dropDuplicates()
    levels = flags.select("claim_id", F.col("overall_risk_level").alias("original_risk_level"))
    joined = distinct.join(levels, "claim_id", "left")
    valid_decision = F.coalesce(F.col("decision").isin(list(valid)), F.lit(False))
    known = F.col("original_risk_level").isNotNull()
    accepted = joined.filter(valid_decision & known).select(
        "decision_id", "claim_id", "original_risk_level", F.col("decision").alias("reviewer_decision"),
        "reviewer_id", "notes", F.col("decided_at").alias("created_at"))
    reason = F.when(~valid_decision, F.lit("invalid decision")).otherwise(F.lit("unknown claim"))
    refused = joined.filter(~(valid_decision & known)).select(
        "decision_id", "claim_id", "reviewer_id", "decision", "notes", "decided_at", reason.alias("reason"))
    return accepted, refused


def false_positive_feedback(overrides: DataFrame, flags: DataFrame) -> DataFrame:
    """Approved overrides of HIGH or MEDIUM claims, with the claim's score and rule flag."""
    fp = overrides.filter((F.col("reviewer_decision") == "APPROVE") &
                          F.col("original_risk_level").isin("HIGH", "MEDIUM"))
    return (fp.join(flags.select("claim_id", "anomaly_score", "is_rule_flagged"), "claim_id", "left")
              .select("decision_id", "claim_id", "original_risk_level", "anomaly_score", "is_rule_flagged"))


def review_outcomes(overrides: DataFrame) -> DataFrame:
    """Counts and within-level shares of each decision per original risk level."""
    counts = overrides.groupBy("original_risk_level", "reviewer_decision").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("overrides"))
    w = Window.partitionBy("original_risk_level")
    return counts.withColumn("share", F.col("overrides") / F.sum("overrides").over(w))


def provider_risk_summary(flags: DataFrame, states: DataFrame) -> DataFrame:
    """Risk levels of flagged claims per provider (claims present in both tables)."""
    providers = states.select("claim_id", "provider_name").filter(F.col("provider_name").isNotNull())
    joined = flags.join(providers, "claim_id", "inner")
    out = joined.groupBy("provider_name").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("flagged_claims"),
        F.count_if(F.col("overall_risk_level") == "HIGH").cast(T.LongType()).alias("high"),
        F.count_if(F.col("overall_risk_level") == "MEDIUM").cast(T.LongType()).alias("medium"),
        F.count_if(F.col("overall_risk_level") == "LOW").cast(T.LongType()).alias("low"),
        F.count_if(F.col("is_rule_flagged")).cast(T.LongType()).alias("rule_flagged"),
        F.count_if(F.col("is_ml_anomaly")).cast(T.LongType()).alias("ml_anomalies"))
    return out.withColumn("high_share", F.col("high") / F.col("flagged_claims"))


def pending_rescoring(states: DataFrame, flags: DataFrame) -> DataFrame:
    """Claims with saves but no flag, or whose latest save is newer than their flag."""
    joined = states.select("claim_id", F.col("updated_at").alias("last_save")).join(
        flags.select("claim_id", F.col("updated_at").alias("flag_updated_at")), "claim_id", "left")
    reason = (F.when(F.col("flag_updated_at").isNull(), F.lit("no flag"))
               .when(F.col("last_save") > F.col("flag_updated_at"), F.lit("newer save")))
    return (joined.withColumn("reason", reason).filter(F.col("reason").isNotNull())
                  .select("claim_id", "last_save", "flag_updated_at", "reason"))


def upsert_flags(current: DataFrame, updates: DataFrame, check: bool = True) -> DataFrame:
    """One row per claim: an update replaces the claim's row but keeps its first creation time.

    Exact repeated update rows count once; two different update rows for one claim are an
    error (checked with one aggregate when ``check`` is set). The updates are written before
    the check, so that claims are scored once and not again for the merge.
    """
    upd = updates.select(*FLAG_COLUMNS).dropDuplicates()
    if check:
        upd = stored(upd, "flag-updates")
        clash = upd.groupBy("claim_id").count().filter(F.col("count") > 1).limit(1).collect()
        if clash:
            raise ValueError(f"claim {clash[0]['claim_id']} has two different update rows")
    cur = current.select(*[F.col(c).alias("_c_" + c) for c in FLAG_COLUMNS])
    joined = cur.join(upd, F.col("_c_claim_id") == F.col("claim_id"), "full_outer")
    has_update = F.col("claim_id").isNotNull()
    cols = []
    for c in FLAG_COLUMNS:
        if c == "created_at":
            value = F.when(has_update, F.coalesce(F.col("_c_created_at"), F.col("created_at"))).otherwise(F.col("_c_created_at"))
        else:
            value = F.when(has_update, F.col(c)).otherwise(F.col("_c_" + c))
        cols.append(value.alias(c))
    return joined.select(*cols)


def flags_from_scores(scored: DataFrame, run_time: Column) -> DataFrame:
    """Flag rows from scored claims, stamped with the run time."""
    return scored.select("claim_id", "is_rule_flagged", "rule_flag_reasons", "anomaly_score", "is_ml_anomaly",
                         "overall_risk_level", run_time.cast(T.TimestampNTZType()).alias("created_at"),
                         run_time.cast(T.TimestampNTZType()).alias("updated_at"))


def fhir_extensions(claim_ids: DataFrame, flags: DataFrame, base: str) -> DataFrame:
    """Per claim: JSON list of the three fraud extensions, '[]' when the claim has no flag."""
    names = F.transform("rule_flag_reasons", lambda r: r["name"])
    rules = F.when(F.size(names) > 0, F.array_join(names, "; ")).otherwise(F.lit("None"))
    score = F.to_json(F.struct(F.lit(base + "fraud-score").alias("url"),
                               F.bround("anomaly_score", 4).alias("valueDecimal")), {"ignoreNullFields": "false"})
    level = F.to_json(F.struct(F.lit(base + "fraud-risk-level").alias("url"),
                               F.col("overall_risk_level").alias("valueString")), {"ignoreNullFields": "false"})
    fired = F.to_json(F.struct(F.lit(base + "fraud-rules-fired").alias("url"), rules.alias("valueString")),
                      {"ignoreNullFields": "false"})
    text = F.concat(F.lit("["), F.concat_ws(",", score, level, fired), F.lit("]"))
    joined = claim_ids.join(flags.withColumn("_ext", text).select("claim_id", "_ext"), "claim_id", "left")
    return joined.select("claim_id", F.coalesce(F.col("_ext"), F.lit("[]")).alias("extensions"))
