"""Streaming jobs over claim saves.

Both jobs read the saves with the file stream source, drop replays by ``event_id``, and merge each
micro-batch into bucketed tables with ``foreachBatch``, rewriting only the buckets that the batch touches.

Saves arrive in the order of ``received_at``, and a replay keeps the time of its first delivery. Ids are
therefore remembered for ``REPLAY_TIME`` of arrival time only: a replay within it meets its id, and a later one
is recognised as late by its old time. The state holds the ids of that time, however long the stream runs.

Merging is order-independent (the save
with the greatest (updated_at, event_id) wins, save counts add, first save is the least), so
late and out-of-order saves never overwrite a newer state, and any micro-batch split gives the
same final tables. The checkpoint records which files each batch read; a restarted query
resumes after the last committed batch, and a replayed batch rebuilds the same snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.model.forest import IsolationForestModel, decision_column
from claimlens.operators.events import STATE_COLUMNS, latest_claim_state, merge_claim_states
from claimlens.operators.review import risk_level, upsert_flags
from claimlens.operators.events import evaluate_rules
from claimlens.operators.scoring import scaled_columns, scoring_features
from claimlens.schemas import EVENT_SCHEMA, FLAG_COLUMNS, FLAG_SCHEMA
from claimlens.sources.snapshots import path_status
from claimlens.streaming.state import (
    base_snapshot_id,
    commit_snapshot,
    latest_table,
    read_snapshot_table,
    touched_buckets,
)

#: How far behind the newest arrival a save may still come, and how long its id is remembered.
REPLAY_TIME = "7 days"

STATE_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("saves", T.LongType()),
                                                   T.StructField("first_saved", T.TimestampNTZType())])
#: Flags with the creation time that a claim's flag had before the stream began, if any.
STREAM_FLAG_SCHEMA = T.StructType(FLAG_SCHEMA.fields + [T.StructField("initially_created", T.TimestampNTZType())])


def claim_event_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                       replay_time: str = REPLAY_TIME) -> DataFrame:
    """Claim saves as a stream from the Parquet files of folder ``source``, each ``event_id`` once.

    ``source`` may also name one Parquet file: the stream then watches its folder for files
    of that name.
    """
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    folder = source.rstrip("/")
    status = path_status(spark, folder)
    if status is not None and status.isFile():
        folder, name = folder.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    saves = reader.parquet(folder).select(*EVENT_SCHEMA.fieldNames(), F.col("received_at").cast("timestamp_ltz").alias("_arrival"))
    return saves.withWatermark("_arrival", replay_time).dropDuplicatesWithinWatermark(["event_id"]).drop("_arrival")


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_claim_state_stream(spark: SparkSession, source: str, state_root: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep ``state_root`` (one row per claim, its newest save) current from the saves."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        base_id = base_snapshot_id(spark, state_root, batch_id)
        merged = latest_claim_state(batch)
        if base_id is not None:
            touched = touched_buckets(merged, state_root, base_id)
            merged = merge_claim_states(
                read_snapshot_table(spark, state_root, base_id, "states", STATE_SCHEMA, touched), merged)
        commit_snapshot({"states": merged.select(*STATE_COLUMNS)}, state_root, batch_id, base_id, key="claim_id")

    return _run(claim_event_stream(spark, source, max_files_per_trigger), upsert, checkpoint, available_now)


def current_states(spark: SparkSession, state_root: str) -> DataFrame | None:
    return latest_table(spark, state_root, "states", STATE_SCHEMA)


def _changed_winners(prev: DataFrame | None, merged: DataFrame) -> DataFrame:
    """Claims whose winning save differs from the previous state's."""
    if prev is None:
        return merged
    p = prev.select("claim_id", F.col("updated_at").alias("_pu"), F.col("event_id").alias("_pe"))
    joined = merged.join(p, "claim_id", "left")
    changed = F.col("_pu").isNull() | (F.col("_pu") != F.col("updated_at")) | (F.col("_pe") != F.col("event_id"))
    return joined.filter(changed).drop("_pu", "_pe")


def flag_updates(changed: DataFrame, flags: DataFrame, score: Column, threshold: float = -0.1,
                 stats: dict | None = None) -> DataFrame:
    """Flag rows for claims whose newest save is not older than their current flag.

    ``created_at`` is the claim's first save (the existing flag's value is kept by the upsert);
    ``updated_at`` is the scored save's time, so reruns and restarts stamp identically.
    """
    current = flags.select("claim_id", F.col("updated_at").alias("_flag_at"))
    todo = changed.join(current, "claim_id", "left").filter(
        F.col("_flag_at").isNull() | (F.col("updated_at") >= F.col("_flag_at"))).drop("_flag_at")
    rules = evaluate_rules(todo)
    feats = scoring_features(todo, stats).select("claim_id", score.alias("anomaly_score"))
    times = todo.select("claim_id", F.col("first_saved").alias("created_at"), F.col("updated_at"))
    out = rules.join(feats, "claim_id").join(times, "claim_id")
    is_ml = F.col("anomaly_score") < 0
    return out.select("claim_id", F.col("is_flagged").alias("is_rule_flagged"), "rule_flag_reasons",
                      "anomaly_score", is_ml.alias("is_ml_anomaly"),
                      risk_level(F.col("is_flagged"), is_ml, F.col("anomaly_score"), threshold).alias("overall_risk_level"),
                      "created_at", "updated_at")


def with_first_saves(flags: DataFrame, previous: DataFrame, states: DataFrame) -> DataFrame:
    """Flags whose ``created_at`` does not depend on how saves fell into micro-batches: the value from before the
    stream began, else the claim's first save known so far, however late it arrived."""
    known = previous.select("claim_id", "initially_created")
    first = states.select("claim_id", "first_saved")
    created = F.coalesce("initially_created", "first_saved", "created_at").alias("created_at")
    return (flags.join(known, "claim_id", "left").join(first, "claim_id", "left")
            .select(*[created if c == "created_at" else c for c in STREAM_FLAG_SCHEMA.fieldNames()]))


def run_score_stream(spark: SparkSession, source: str, initial_flags: DataFrame, model: IsolationForestModel,
                     stats: dict[str, DataFrame], root: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    """Score each inserted or updated claim and keep the flag table upserted, per micro-batch.

    The model is loaded by the caller once; its node arrays are broadcast once here and the
    same scoring expression serves every micro-batch.
    """
    score = decision_column(model, scaled_columns(model))
    start = initial_flags.select(*FLAG_COLUMNS, F.col("created_at").alias("initially_created"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        base_id = base_snapshot_id(spark, root, batch_id)
        batch_states = latest_claim_state(batch)
        if base_id is None:  # the first batch writes all flags there are
            prev_states, prev_flags, merged = None, start, batch_states
        else:
            touched = touched_buckets(batch_states, root, base_id)
            prev_states = read_snapshot_table(spark, root, base_id, "states", STATE_SCHEMA, touched)
            prev_flags = read_snapshot_table(spark, root, base_id, "flags", STREAM_FLAG_SCHEMA, touched)
            merged = merge_claim_states(prev_states, batch_states)
        merged = merged.select(*STATE_COLUMNS).cache()
        changed = _changed_winners(prev_states, merged)
        updates = flag_updates(changed, prev_flags, score, stats=stats)
        flags = with_first_saves(upsert_flags(prev_flags, updates, check=False), prev_flags, merged)
        commit_snapshot({"states": merged, "flags": flags}, root, batch_id, base_id, key="claim_id")
        merged.unpersist()

    return _run(claim_event_stream(spark, source, max_files_per_trigger), upsert, checkpoint, available_now)


def current_flags(spark: SparkSession, root: str) -> DataFrame | None:
    flags = latest_table(spark, root, "flags", STREAM_FLAG_SCHEMA)
    return None if flags is None else flags.select(*FLAG_COLUMNS)
