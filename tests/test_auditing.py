"""Audit jobs against plain Python over the same tables, and on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
import os
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from claimlens.operators import auditing as AU
from claimlens.operators import statistics as ST
from claimlens.operators.frequency import claims_up_to
from claimlens.operators.members import DICTIONARY_SCHEMA, extend_dictionary, members_sharing_a_hash
from claimlens.plans import auditing, features, inputs, training
from claimlens.schemas import FEATURE_SETS
from claimlens.sources.snapshots import write_snapshot


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_root, request):
    return os.path.join(data_root, request.param)


def test_merged_exports_equal_one_export(spark, folder, scratch):
    lines = inputs.cleaned_table(spark, folder)
    for part in range(3):
        saved = auditing.refresh_statistics(spark, lines.filter(F.pmod(F.xxhash64("hash_invoice_no"), F.lit(3)) == part),
                                            os.path.join(scratch, "statistics"))
    found = {(r["kind"], r["group_key"]): r for r in ST.readable_statistics(saved).collect()}
    groups = defaultdict(lambda: ([], [], []))
    for r in lines.select(*ST.GROUPS.values(), "invoice_amount", ST.capped_inflation_ratio().alias("ratio")).collect():
        for key in [("all", ""), *((kind, r[c]) for kind, c in ST.GROUPS.items() if r[c] is not None)]:
            for values, value in zip(groups[key], (1, r["ratio"], r["invoice_amount"])):
                values += [value] if value is not None else []
    assert found.keys() == groups.keys()
    for key, (every, ratios, invoices) in groups.items():
        row = found[key]
        assert (row["lines"], row["ratios"]) == (len(every), len(ratios))
        assert row["mean_ratio"] == (pytest.approx(sum(ratios) / len(ratios)) if ratios else None)
        for values, median in ((ratios, row["median_ratio"]), (invoices, row["median_invoice"])):
            assert (median is None) == (not values)
            if values:
                values.sort()
                assert bisect_left(values, median) <= 0.51 * len(values) and bisect_right(values, median) >= int(0.49 * len(values))
    assert ST.lookup_tables(saved)["member"].columns == ["hash_membership_no", "member_claim_count"]


def test_groups_of_one_export_keep_their_sketches(spark):
    columns = "provider_name string, hash_membership_no string, benefit_code string, invoice_amount double, settled_amount double"
    saved, more = (ST.export_statistics(spark.createDataFrame(rows, columns)) for rows in (
        [("a", "m1", "x", 10.0, 5.0), ("a", "m2", None, None, 5.0)], [("a", "m3", "x", 30.0, 10.0), (None, "m3", "y", 8.0, 0.0)]))
    merged = ST.merge_statistics(saved, more)
    # Opening and writing the sketches of every group anew, at each export, takes far longer than the export itself.
    assert "kll_merge_agg" not in merged._jdf.queryExecution().optimizedPlan().toString()
    found = {(r["kind"], r["group_key"]): tuple(r)[2:] for r in ST.readable_statistics(merged).collect()}
    assert found == {
        ("all", ""): (4, 2, 2.5, 2.0, 10.0), ("provider", "a"): (3, 2, 2.5, 2.0, 10.0),
        ("member", "m1"): (1, 1, 2.0, 2.0, 10.0), ("member", "m2"): (1, 0, None, None, None),
        ("member", "m3"): (2, 1, 3.0, 3.0, 8.0), ("benefit", "x"): (2, 2, 2.5, 2.0, 10.0), ("benefit", "y"): (1, 0, None, None, 8.0)}


def test_members_keep_their_numbers(spark, folder, scratch):
    root = os.path.join(scratch, "members")
    full = {r["member_no"]: r for r in auditing.run_member_dictionary(spark, folder, root).collect()}
    again = {r["member_no"]: r for r in auditing.run_member_dictionary(spark, folder, root).collect()}
    export = {r[0] for r in inputs.raw_claims(spark, folder).select("membership_no").distinct().collect()} - {None}
    events = {r[0] for r in inputs.claim_events(spark, folder).select("member_no").distinct().collect()} - {None}
    assert full == again and full.keys() == export | events
    assert len({r["member_key"] for r in full.values()}) == len(full)
    assert {m for m, r in full.items() if r["first_source"] == "export"} == export
    alone = extend_dictionary(spark.createDataFrame([], DICTIONARY_SCHEMA),
                              inputs.raw_claims(spark, folder).select(F.col("membership_no").alias("member_no")), "export")
    assert {r["member_no"]: r["member_key"] for r in alone.collect()} == {m: full[m]["member_key"] for m in export}


def test_shared_hashes_are_reported(spark):
    rows = [("a", 1, "export", "x"), ("b", 2, "export", "x"), ("c", 3, "export", "y")]
    assert {r["member_no"] for r in members_sharing_a_hash(spark.createDataFrame(rows, DICTIONARY_SCHEMA)).collect()} == {"a", "b"}


def test_a_claim_filed_again_counts_once_in_a_span(spark):
    day = dt.date(2024, 1, 1)
    claims = [("m", "c1", day), ("m", "c1", day + dt.timedelta(5)), ("m", "c2", day + dt.timedelta(4)), ("m", "c2", None)]
    points = [("m", day + dt.timedelta(k)) for k in (0, 5, 5, 9, 13, 14, 15)] + [("n", day)]
    found = claims_up_to(spark.createDataFrame(points, "member string, day date"),
                         spark.createDataFrame(claims, "member string, claim string, day date"), days=10).collect()
    assert {(r["member"], (r["day"] - day).days): r["claims"] for r in found} == {
        ("m", 0): 1, ("m", 5): 2, ("m", 9): 2, ("m", 13): 2, ("m", 14): 1, ("m", 15): 0, ("n", 0): 0}


def test_rules_on_past_claims(spark, folder):
    rows = {r["signal"]: r for r in auditing.rule_quality(spark, folder).collect()}
    lines = inputs.feature_table(spark, folder)
    vague = lines.filter("icd_is_vague = 1")
    bad = lines.filter("is_suspicious = 1").count()
    one = rows["Vague ICD code used"]
    assert len(rows) == 6 and one["flagged"] == vague.count() and one["caught"] == vague.filter("is_suspicious = 1").count()
    assert one["recall"] == pytest.approx(one["caught"] / bad)
    assert all(r["missed_by_model"] <= r["caught"] <= r["flagged"] <= rows["any rule"]["flagged"] for r in rows.values())


def test_empty_queue_has_no_backlog(spark, folder):
    flags = inputs.fraud_flags(spark, folder).filter("overall_risk_level = 'LOW'")
    overrides = auditing.accepted_overrides(spark, folder)
    assert AU.review_backlog(flags, overrides).isEmpty()


def test_a_model_compared_with_itself_changes_nothing(spark, folder):
    rows = auditing.impact_of_retraining(spark, folder)
    assert {r["active_version"] for r in rows.collect()} == {"full"}
    assert rows.count() == inputs.claim_events(spark, folder).select("claim_id").distinct().count()
    model, statistics = auditing.saved_model(spark, folder)
    same = auditing.model_change_impact(auditing.current_claim_states(spark, folder), model, model, statistics)
    assert same.filter("active_score <> candidate_score or active_level <> candidate_level").isEmpty()


def test_responses_are_valid_and_name_no_member(spark, folder, scratch):
    auditing.run_response_export(spark, folder, os.path.join(scratch, "responses"))
    states = {str(r["claim_id"]): r for r in auditing.current_claim_states(spark, folder).collect()}
    written = [json.loads(r[0]) for r in spark.read.text(os.path.join(scratch, "responses")).collect()]
    assert len(written) == len(states) and {r["id"] for r in written} == states.keys()

    def values(node):
        if isinstance(node, (dict, list)):
            assert node  # neither empty objects nor empty lists
            for below in node.values() if isinstance(node, dict) else node:
                yield from values(below)
        else:
            yield node

    for resource in written:
        state = states[resource["id"]]
        found = list(values(resource))
        assert None not in found and (state["member_no"] is None or state["member_no"] not in found)
        amounts = {i["category"]["coding"][0]["code"]: i["amount"]["value"] for i in resource.get("adjudication", [])}
        assert amounts == {k: v for k, v in (("submitted", state["claimed_amount"]), ("benefit", state["approved_amount"]))
                           if v is not None}
        assert (resource["outcome"] == "queued") == (state["approved_amount"] is None)


def test_training_on_written_features_and_scoring_with_frequency(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    features.save_features(inputs.feature_table(spark, folder), os.path.join(scratch, "features"))
    reports = training.run_training_on_features(spark, os.path.join(scratch, "features"), os.path.join(scratch, "models"),
                                                ("full", "with_frequency"))
    known = training.train_variant(spark, folder, "full").report
    assert {k: reports[0][k] for k in ("n_train", "n_test", "contamination")} == {
        k: known[k] for k in ("n_train", "n_test", "contamination")}
    assert set(reports[1]["importances"]) == set(FEATURE_SETS["with_frequency"])
    scored = auditing.scores_with_frequency(spark, folder, os.path.join(scratch, "models", "model_with_frequency"))
    assert scored.filter("anomaly_score is null").isEmpty()
    assert scored.count() == auditing.current_claim_states(spark, folder).count()
    with pytest.raises(ValueError, match="expects 10 features"):
        auditing.saved_model(spark, folder, os.path.join(scratch, "models", "model_with_frequency"))


def test_every_line_is_predicted(spark, folder):
    rows = training.predicted_anomalies(spark, folder)
    assert rows.count() == inputs.feature_table(spark, folder).count()
    assert rows.filter("(anomaly_score < 0) <> (is_anomaly = 1) or (prediction = -1) <> (is_anomaly = 1)").isEmpty()


def test_looking_up_one_claim_skips_other_files(spark, scratch):
    flags = spark.range(200_000).select(F.xxhash64("id").alias("claim_id"), F.lit("LOW").alias("overall_risk_level"))
    path = write_snapshot(flags.repartition(8), scratch, lookup="claim_id")
    wanted = flags.first()["claim_id"]
    found = spark.read.parquet(path).filter(F.col("claim_id") == wanted)
    assert len(found.collect()) == 1
    node = found._jdf.queryExecution().executedPlan()
    while not node.children().isEmpty():
        node = node.children().head()
    assert node.metrics().apply("numOutputRows").value() <= 200_000 / 4
