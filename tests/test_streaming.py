"""Streaming jobs: any micro-batch split and any restart give the batch result."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from claimlens.operators.events import STATE_COLUMNS, evaluate_rules, latest_claim_state
from claimlens.plans import training as TR
from claimlens.plans.training import saved_statistics
from claimlens.streaming import state as ST
from claimlens.streaming.jobs import current_flags, current_states, run_claim_state_stream, run_score_stream


def split_events(source: str, target: str, parts: int) -> list[str]:
    """Write the saves as ``parts`` files in arrival order, plus replayed copies in the last one."""
    table = pq.read_table(source).sort_by("received_at")
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    os.makedirs(target, exist_ok=True)
    paths = []
    for i in range(parts):
        piece = table.slice(bounds[i], bounds[i + 1] - bounds[i])
        if i == parts - 1:
            import pyarrow as pa
            piece = pa.concat_tables([piece, table.slice(0, min(50, n))])  # replays of early saves
        path = os.path.join(target, f"part-{i:03d}.parquet")
        pq.write_table(piece, path)
        paths.append(path)
    return paths


def deliver(paths, source):
    """Copy files into ``source`` a second apart by their names: a stream reads files of the same time in any order."""
    for p in paths:
        at = 1_700_000_000 + int(os.path.basename(p)[5:8])
        os.utime(shutil.copy(p, source), (at, at))


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def events_path(data_root):
    return os.path.join(data_root, "sf0.01", "claim_events.parquet")


def test_snapshot_replay_uses_previous_base(spark, scratch):
    df = spark.createDataFrame([(1,)], "x int")
    root = os.path.join(scratch, "t")
    assert ST.base_snapshot_id(spark, root, 0) is None
    ST.commit_snapshot({"t": df}, root, 0)
    assert ST.base_snapshot_id(spark, root, 1) == 0
    ST.commit_snapshot({"t": df}, root, 1)
    assert ST.base_snapshot_id(spark, root, 1) == 0  # a replay of batch 1 rebuilds from batch 0
    assert ST.base_snapshot_id(spark, root, 2) == 1


def test_state_stream_equals_batch_across_batches_and_restart(spark, scratch, events_path):
    source = os.path.join(scratch, "in")
    staged = os.path.join(scratch, "staged")
    paths = split_events(events_path, staged, 4)
    os.makedirs(source)
    deliver(paths[:2], source)
    root, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    run_claim_state_stream(spark, source, root, ckpt, max_files_per_trigger=1)
    deliver(paths[2:], source)
    run_claim_state_stream(spark, source, root, ckpt, max_files_per_trigger=1)
    expected = latest_claim_state(spark.read.parquet(events_path))
    assert rows(current_states(spark, root), STATE_COLUMNS) == rows(expected, STATE_COLUMNS)


def test_score_stream_matches_batch_rules(spark, scratch, events_path, data_root):
    folder = os.path.join(data_root, "sf0.01")
    model = TR.train_variant(spark, folder, "full").model
    stats = saved_statistics(spark, folder)
    flags = spark.read.parquet(os.path.join(folder, "fraud_flags.parquet"))
    source = os.path.join(scratch, "in")
    paths = split_events(events_path, os.path.join(scratch, "staged"), 3)
    os.makedirs(source)
    deliver(paths, source)
    root, ckpt = os.path.join(scratch, "flags"), os.path.join(scratch, "ckpt")
    run_score_stream(spark, source, flags, model, stats, root, ckpt, max_files_per_trigger=1)
    out = {r["claim_id"]: r for r in current_flags(spark, root).collect()}
    states = latest_claim_state(spark.read.parquet(events_path))
    known = {r["claim_id"]: r["updated_at"] for r in flags.collect()}
    assert set(out) == set(known) | {r["claim_id"] for r in states.select("claim_id").collect()}
    batch = {r["claim_id"]: r for r in evaluate_rules(states).collect()}
    latest = {r["claim_id"]: r["updated_at"] for r in states.collect()}
    scored = [c for c in latest if c not in known or latest[c] >= known[c]]
    assert scored
    for c in scored:
        assert out[c]["is_rule_flagged"] == batch[c]["is_flagged"]
        assert [x["name"] for x in out[c]["rule_flag_reasons"]] == batch[c]["fired_rule_names"]
        assert out[c]["updated_at"] == latest[c]
    untouched = [c for c in known if c not in latest]
    flag_rows = {r["claim_id"]: r for r in flags.collect()}
    for c in untouched[:50]:
        assert tuple(out[c]) == tuple(flag_rows[c])


def test_missing_commit_records_are_an_error(spark, scratch):
    with pytest.raises(RuntimeError, match="missing"):
        ST.base_snapshot_id(spark, os.path.join(scratch, "none"), 3)
    root = os.path.join(scratch, "t")
    ST.commit_snapshot({"t": spark.createDataFrame([(1,)], "x int")}, root, 4)
    with pytest.raises(ValueError, match="another checkpoint"):
        ST.base_snapshot_id(spark, root, 0)


def test_stream_reads_a_table_written_as_a_folder(spark, scratch, events_path):
    folder = os.path.join(scratch, "claim_events.parquet")
    split_events(events_path, folder, 2)
    root = os.path.join(scratch, "state")
    run_claim_state_stream(spark, folder, root, os.path.join(scratch, "ckpt"))
    assert rows(current_states(spark, root), STATE_COLUMNS) == rows(latest_claim_state(spark.read.parquet(events_path)), STATE_COLUMNS)


def test_flag_creation_time_does_not_depend_on_batches(spark, scratch, events_path, data_root):
    """One batch and several give the same flags, late saves included."""
    data = os.path.join(data_root, "sf0.01")
    model, stats = TR.saved_model(spark, data)
    flags = spark.read.parquet(os.path.join(data, "fraud_flags.parquet"))
    source = os.path.join(scratch, "in")
    split_events(events_path, source, 3)
    seen = []
    for files in (1, None):
        root = os.path.join(scratch, f"flags-{files}")
        run_score_stream(spark, source, flags, model, stats, root, f"{root}-ckpt", max_files_per_trigger=files)
        seen.append(rows(current_flags(spark, root), ["claim_id", "created_at"]))
    assert seen[0] == seen[1]


def stored_files(root):
    return {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names
            if name.endswith(".parquet") and "commits" not in folder}


def test_a_batch_writes_only_the_buckets_it_touches(spark, scratch, events_path):
    """One more claim save rewrites one bucket; all other files stay, and the table equals the batch query."""
    table = pq.read_table(events_path).sort_by("received_at")
    source, root, ckpt = (os.path.join(scratch, name) for name in ("in", "state", "ckpt"))
    os.makedirs(source)
    pq.write_table(table.slice(0, table.num_rows - 1), os.path.join(source, "a.parquet"))
    run_claim_state_stream(spark, source, root, ckpt)
    before = {path: os.path.getmtime(path) for path in stored_files(root)}
    assert len(before) > 10
    pq.write_table(table.slice(table.num_rows - 1), os.path.join(source, "b.parquet"))
    run_claim_state_stream(spark, source, root, ckpt)
    after = stored_files(root)
    assert len(after - set(before)) == 1
    assert all(os.path.getmtime(path) == changed for path, changed in before.items())
    expected = latest_claim_state(spark.read.parquet(events_path))
    assert rows(current_states(spark, root), STATE_COLUMNS) == rows(expected, STATE_COLUMNS)


def test_duplicate_state_stays_bounded_and_late_replays_change_nothing(spark, scratch, events_path):
    """Ids are forgotten after the replay time; a replay from before it is still ignored."""
    import pyarrow as pa

    table = pq.read_table(events_path).sort_by("received_at")
    source, root, ckpt = (os.path.join(scratch, name) for name in ("in", "state", "ckpt"))
    os.makedirs(source)
    parts, remembered = 8, []
    for i in range(parts):
        low, high = (round(k * table.num_rows / parts) for k in (i, i + 1))
        piece = pa.concat_tables([table.slice(low, high - low), table.slice(0, 20)])  # old saves, sent again each time
        pq.write_table(piece, os.path.join(source, f"{i}.parquet"))
        query = run_claim_state_stream(spark, source, root, ckpt)
        remembered.append(max(o["numRowsTotal"] for p in query.recentProgress for o in p["stateOperators"]))
    # After the first batches the state no longer grows, however many follow.
    assert max(remembered[3:]) <= 1.1 * remembered[2], remembered
    expected = latest_claim_state(spark.read.parquet(events_path))
    assert rows(current_states(spark, root), STATE_COLUMNS) == rows(expected, STATE_COLUMNS)
