"""Audit rules, risk levels, flag upserts, overrides and exports on hand-built claims."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from claimlens.operators import events as EV
from claimlens.operators import review as RV
from claimlens.operators.scoring import apply_rule_config
from claimlens.schemas import EVENT_COLUMNS, EVENT_SCHEMA, FLAG_SCHEMA

D = dt.date


def claim(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = {c: None for c in EVENT_COLUMNS}
        base.update({"event_id": i + 1, "claim_id": i + 1, "op": "insert", "updated_at": dt.datetime(2025, 7, 1),
                     "received_at": dt.datetime(2025, 7, 1), "claimed_amount": 860.0, "approved_amount": 820.0,
                     "date_from": D(2024, 10, 7), "date_claimed": D(2024, 10, 21), "icd_code": "M54.5"})
        base.update(r)
        full.append(tuple(base[c] for c in EVENT_COLUMNS))
    return spark.createDataFrame(full, EVENT_SCHEMA)


def fired(spark, **change):
    out = EV.evaluate_rules(EV.latest_claim_state(claim(spark, [change]))).first()
    return out["is_flagged"], out["fired_rule_names"]


LATE, INFLATED, VAGUE = "Claim lag exceeds 90 days", "Invoice inflation above 3x", "Vague ICD code used"


@pytest.mark.parametrize("change, names", [
    ({}, []),
    ({"date_claimed": D(2025, 1, 5)}, []),  # 90 days after the service
    ({"date_claimed": D(2025, 1, 6)}, [LATE]),
    ({"claimed_amount": 2460.0}, []),  # exactly three times the approved amount
    ({"claimed_amount": 2461.0}, [INFLATED]),
    ({"icd_code": "Z53.9"}, [VAGUE]),
    ({"claim_audit_date": D(2024, 10, 20)}, ["Claim filed after audit date"]),
    ({"icd_code": "Z76.9", "claimed_amount": 64000.0, "approved_amount": 410.0, "date_claimed": D(2025, 8, 1)},
     [LATE, INFLATED, VAGUE, "High-value claim with vague diagnosis"]),
    ({"date_from": None, "date_claimed": None}, []),
    ({"approved_amount": float("nan")}, []),
    ({"approved_amount": 0.0}, []),
])
def test_rule_cases(spark, change, names):
    assert fired(spark, **change) == (bool(names), names)


def test_latest_state_ignores_arrival_order_and_replays(spark):
    t = dt.datetime
    rows = [
        {"event_id": 1, "claim_id": 9, "updated_at": t(2025, 7, 1), "received_at": t(2025, 7, 1), "claimed_amount": 1.0},
        {"event_id": 3, "claim_id": 9, "updated_at": t(2025, 7, 3), "received_at": t(2025, 7, 2), "claimed_amount": 3.0},
        {"event_id": 2, "claim_id": 9, "updated_at": t(2025, 7, 3), "received_at": t(2025, 7, 9), "claimed_amount": 2.0},
        {"event_id": 3, "claim_id": 9, "updated_at": t(2025, 7, 3), "received_at": t(2025, 7, 2), "claimed_amount": 3.0},
    ]
    state = EV.latest_claim_state(claim(spark, rows)).first()
    assert (state["event_id"], state["claimed_amount"], state["saves"], state["first_saved"]) == (3, 3.0, 3, t(2025, 7, 1))


def flags_frame(spark, rows):
    return spark.createDataFrame(rows, FLAG_SCHEMA)


def flag(cid, rule=False, ml=False, score=0.1, level="LOW", reasons=None, created=dt.datetime(2025, 1, 1),
         updated=dt.datetime(2025, 1, 2)):
    return (cid, rule, reasons or [], score, ml, level, created, updated)


def test_risk_levels(spark):
    df = flags_frame(spark, [flag(1, True, True, -0.5), flag(2, False, False, 0.3), flag(3, False, False, -0.2),
                             flag(4, True, False, 0.2), flag(5, False, False, None)])
    got = {r["claim_id"]: r["risk_level"] for r in RV.compute_risk_level(df).collect()}
    assert got == {1: "HIGH", 2: "LOW", 3: "MEDIUM", 4: "MEDIUM", 5: "LOW"}


def test_explanations(spark):
    reasons = [{"name": "Vague ICD code used", "description": "x"}, {"name": "Claim lag exceeds 90 days", "description": "y"}]
    df = flags_frame(spark, [flag(1, reasons=reasons), flag(2, score=-0.1234), flag(3, score=None), flag(4, score=-0.0004)])
    got = {r["claim_id"]: r["explanation"] for r in RV.explain_flags(df).collect()}
    assert got == {1: "Vague ICD code used; Claim lag exceeds 90 days", 2: "Anomaly score: -0.123", 3: None,
                   4: "Anomaly score: -0.000"}


def test_review_queue_order(spark):
    df = flags_frame(spark, [flag(1, level="LOW"), flag(2, level="MEDIUM", score=-0.3), flag(3, level="HIGH", score=0.2),
                             flag(4, level="HIGH", score=None), flag(5, level="MEDIUM", score=-0.3), flag(6, level="ODD")])
    got = {r["claim_id"]: (r["route"], r["queue_position"]) for r in RV.review_queue(df.repartition(3)).collect()}
    assert got == {1: ("auto_clear", None), 3: ("review", 1), 4: ("review", 2), 2: ("review", 3),
                   5: ("review", 4), 6: ("review", 5)}


def test_upsert_keeps_creation_time_and_is_idempotent(spark):
    current = flags_frame(spark, [flag(1, created=dt.datetime(2024, 1, 1)), flag(2)])
    updates = flags_frame(spark, [flag(1, True, True, -0.4, "HIGH", created=dt.datetime(2025, 9, 1), updated=dt.datetime(2025, 9, 1)),
                                  flag(3, created=dt.datetime(2025, 9, 1), updated=dt.datetime(2025, 9, 1))] * 2)
    once = RV.upsert_flags(current, updates)
    twice = RV.upsert_flags(once, updates)
    rows = {r["claim_id"]: r for r in once.collect()}
    assert rows[1]["created_at"] == dt.datetime(2024, 1, 1) and rows[1]["overall_risk_level"] == "HIGH"
    assert rows[2]["overall_risk_level"] == "LOW" and rows[3]["created_at"] == dt.datetime(2025, 9, 1)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    clash = flags_frame(spark, [flag(1, score=0.1), flag(1, score=0.2)])
    with pytest.raises(ValueError):
        RV.upsert_flags(current, clash)


def test_upsert_scores_each_update_once(spark):
    scored = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(claim_id):
        scored.add(1)
        return float(claim_id)

    updates = flags_frame(spark, [flag(i) for i in range(5)]).withColumn("anomaly_score", score("claim_id"))
    rows = RV.upsert_flags(flags_frame(spark, [flag(7)]), updates).collect()
    assert {r["claim_id"]: r["anomaly_score"] for r in rows if r["claim_id"] < 5} == {i: float(i) for i in range(5)}
    assert scored.value == 5


def test_record_overrides(spark):
    flags = flags_frame(spark, [flag(1, level="HIGH"), flag(2, level="MEDIUM")])
    t = dt.datetime(2025, 3, 1)
    # Reviewer ids, decisions and notes are made up for the test, including the malformed ones.
    decisions = spark.createDataFrame(
        [(10, 1, 7, "APPROVE", None, t), (10, 1, 7, "APPROVE", None, t), (11, 2, 7, "approve", "n", t),
         (12, 3, 8, "REJECT", None, t), (13, 2, 8, None, None, t), (14, 2, 9, "ESCALATE ", None, t)],
        "decision_id long, claim_id long, reviewer_id int, decision string, notes string, decided_at timestamp_ntz")
    accepted, refused = RV.record_overrides(decisions, flags)
    assert [(r["decision_id"], r["original_risk_level"]) for r in accepted.collect()] == [(10, "HIGH")]
    reasons = {r["decision_id"]: r["reason"] for r in refused.collect()}
    assert reasons == {11: "invalid decision", 12: "unknown claim", 13: "invalid decision", 14: "invalid decision"}
    fp = RV.false_positive_feedback(accepted, flags).collect()
    assert [r["decision_id"] for r in fp] == [10]


def test_fhir_extensions(spark):
    flags = flags_frame(spark, [flag(1, score=0.123456, level="LOW"),
                                flag(2, rule=True, level="MEDIUM", score=None,
                                     reasons=[{"name": "Vague ICD code used", "description": "x"}])])
    ids = spark.createDataFrame([(1,), (2,), (3,)], "claim_id long")
    got = {r["claim_id"]: json.loads(r["extensions"]) for r in RV.fhir_extensions(ids, flags, "https://x/").collect()}
    assert got[3] == []
    assert got[1] == [{"url": "https://x/fraud-score", "valueDecimal": 0.1235},
                      {"url": "https://x/fraud-risk-level", "valueString": "LOW"},
                      {"url": "https://x/fraud-rules-fired", "valueString": "None"}]
    assert got[2][0]["valueDecimal"] is None and got[2][2]["valueString"] == "Vague ICD code used"


def test_rules_as_data_report_unusable_rules(spark):
    fields = spark.createDataFrame([(1, 95.0, "Z51.9", 10.0), (2, 5.0, "A01", 1.0)],
                                   "claim_id long, claim_lag_days double, icd_code string, amount_vs_benchmark double")
    settings = [
        {"rule_id": 2, "rule_name": "vague", "field": "icd_code", "operator": "in_list", "threshold": None,
         "list_values": ["Z51.9"], "enabled": True},
        {"rule_id": 1, "rule_name": "late", "field": "claim_lag_days", "operator": "greater_than", "threshold": 90.0,
         "list_values": None, "enabled": True},
        {"rule_id": 3, "rule_name": "off", "field": "claim_lag_days", "operator": "greater_than", "threshold": 0.0,
         "list_values": None, "enabled": False},
        {"rule_id": 4, "rule_name": "between", "field": "claim_lag_days", "operator": "between", "threshold": 1.0,
         "list_values": None, "enabled": True},
        {"rule_id": 5, "rule_name": "ward", "field": "days_in_ward", "operator": "greater_than", "threshold": 1.0,
         "list_values": None, "enabled": True},
    ]
    settings.append(settings[1] | {"rule_id": 6, "rule_name": "text", "field": "icd_code"})
    out, errors = apply_rule_config(fields, settings)
    got = {r["claim_id"]: r["fired_rules"] for r in out.collect()}
    assert got == {1: ["late", "vague"], 2: []}
    assert sorted(e["rule_name"] for e in errors) == ["between", "text", "ward"]


def test_rule_hit_counts_cover_every_rule(spark):
    evaluated = EV.evaluate_rules(EV.latest_claim_state(claim(spark, [{"icd_code": "Z51.9"}, {}])))
    got = {r["rule_order"]: (r["claims_fired"], r["share"]) for r in EV.rule_hit_counts(evaluated).collect()}
    assert got[0] == (1, 0.5) and got[3] == (1, 0.5) and got[1] == (0, 0.0) and len(got) == 6


def test_query_flags_pages_and_lookup(spark):
    rows = [flag(i, level="HIGH" if i % 2 else "LOW", created=dt.datetime(2025, 1, 1 + i)) for i in range(1, 10)]
    df = flags_frame(spark, rows)
    page = [(r["position"], r["claim_id"]) for r in RV.query_flags(df, risk_level_filter="HIGH", skip=1, first=2).collect()]
    assert page == [(2, 7), (3, 5)]
    one = RV.query_flags(df, claim_id=4).collect()
    assert [(r["position"], r["claim_id"]) for r in one] == [(1, 4)]
    assert RV.query_flags(df, claim_id=99).collect() == []
