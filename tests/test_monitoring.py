"""Monitoring reports on small tables made up for these tests, and the incremental scoring run."""

from __future__ import annotations

import datetime as dt
import os
import random

from claimlens.operators import monitoring as M
from claimlens.plans import inputs, monitoring, review

MONEY = "provider_name string, claim_date timestamp_ntz, invoice_amount double, settled_amount double"


def test_streaks_cross_the_year_and_end_at_a_gap(spark):
    def line(year, month, settled):
        return "Lakeside Clinic", dt.datetime(year, month, 9), 100.0, settled

    rows = [line(2023, 12, 50.0), line(2024, 1, 79.0), line(2024, 2, 80.0), line(2024, 4, 10.0), (None, None, 5.0, 1.0)]
    found = M.overbilling_streaks(spark.createDataFrame(rows, MONEY)).orderBy("first_month").collect()
    assert [(r["first_month"], r["last_month"], r["months"]) for r in found] == [
        (dt.date(2023, 12, 1), dt.date(2024, 1, 1), 2), (dt.date(2024, 4, 1), dt.date(2024, 4, 1), 1)]
    assert M.overbilling_streaks(spark.createDataFrame([], MONEY)).isEmpty()


def test_lines_of_one_claim_are_no_same_day_claims(spark):
    at = dt.datetime(2024, 5, 2, 8)
    rows = [("m1", "c1", at, 0, "A", 10.0), ("m1", "c1", at, 0, "A", 10.0), ("m2", "c2", at, 0, "A", 10.0),
            ("m2", "c3", at.replace(hour=20), 0, "B", None), ("m2", "c3", at, 0, None, 5.0)]
    df = spark.createDataFrame(rows, "hash_membership_no string, hash_claim_no string, service_date timestamp_ntz, "
                                     "service_date_invalid int, provider_name string, invoice_amount double")
    assert [tuple(r) for r in M.same_day_claims(df).collect()] == [("m2", dt.date(2024, 5, 2), 2, 3, 2, False, 15.0)]


def test_a_snapshot_has_no_changes_against_itself(spark, data_root):
    flags = inputs.fraud_flags(spark, os.path.join(data_root, "sf0.001"))
    assert M.flag_table_changes(flags, flags).isEmpty()


def test_rescoring_leaves_nothing_pending(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    before = {r["claim_id"]: r for r in inputs.fraud_flags(spark, folder).collect()}
    pending = {r["claim_id"] for r in review.claims_to_rescore(spark, folder).collect()}
    after = monitoring.flags_after_rescoring(spark, folder)
    rows = {r["claim_id"]: r for r in after.collect()}
    assert pending and rows.keys() == before.keys() | pending
    assert all(rows[c] == before[c] for c in before.keys() - pending)
    assert all(rows[c]["created_at"] == before[c]["created_at"] for c in before.keys() & pending)
    assert review.RV.pending_rescoring(review.current_claim_states(spark, folder), after).isEmpty()


def test_drift_is_the_largest_gap_between_distributions(spark):
    rng = random.Random(5)
    old = [(float(v), rng.gauss(0, 1)) for v in (0, 0, 1, 1)] + [(0.5, rng.gauss(0, 1)) for _ in range(300)]
    new = [(float(v), rng.gauss(0.4, 1)) for v in (0, 0, 0, 1)] + [(0.5, rng.gauss(0.4, 1)) for _ in range(170)]

    def drift(one, two):
        frames = [spark.createDataFrame(rows, "a double, b double") for rows in (one, two)]
        return {r["feature"]: r for r in M.feature_drift(*frames, features=["a", "b"]).collect()}

    def expected(k):
        one, two = [[round(r[k], 6) for r in rows] for rows in (old, new)]
        return max(abs(sum(v <= x for v in one) / len(one) - sum(v <= x for v in two) / len(two)) for x in one + two)

    found, swapped = drift(old, new), drift(new, old)
    for k, name in enumerate("ab"):
        assert abs(found[name]["drift"] - expected(k)) < 1e-12 and found[name]["drift"] == swapped[name]["drift"]
        assert abs(found[name]["training_mean"] - sum(r[k] for r in old) / len(old)) < 1e-5
    assert drift(old[:4], new[:4])["a"]["drift"] == 0.25
    assert drift(old, old * 2)["b"]["drift"] == 0
    alone = drift(old, [])["a"]
    assert alone["training_mean"] is not None and alone["scored_mean"] is None and alone["drift"] is None


def test_last_verdict_of_each_reviewed_claim_joins_the_training_set(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = monitoring.next_training_set(spark, folder).collect()
    last = {}
    for r in sorted(review.accepted_overrides(spark, folder).collect(), key=lambda r: (r["created_at"], r["decision_id"])):
        last[r["claim_id"]] = r["reviewer_decision"]
    saved = {r["claim_id"] for r in review.current_claim_states(spark, folder).collect()}
    assert {r["claim_id"]: r["label"] for r in rows if r["source"] == "review"} == {
        c: int(d == "REJECT") for c, d in last.items() if d != "ESCALATE" and c in saved}
    assert sum(r["source"] == "export" for r in rows) == inputs.feature_table(spark, folder).count()
    assert all(v is not None for r in rows for k, v in r.asDict().items() if k != "claim_id")
