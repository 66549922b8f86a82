"""Streaming jobs run to completion over the saves present in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.plans.inputs import fraud_flags, table_path
from claimlens.plans.training import saved_model
from claimlens.session import unique_subdir, work_dir
from claimlens.streaming.jobs import current_flags, current_states, run_claim_state_stream, run_score_stream


def claim_states_from_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the claim-state stream over the folder's saves until caught up; the final state table."""
    root = unique_subdir(f"{work_dir(spark)}/streams", "claim-state")
    run_claim_state_stream(spark, table_path(data_dir, "claim_events"), f"{root}/table", f"{root}/checkpoint",
                           max_files_per_trigger)
    return current_states(spark, f"{root}/table")


def flags_from_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                      model_path: str | None = None) -> DataFrame:
    """Run the scoring stream from fraud_flags over the folder's saves; the final flag table."""
    model, stats = saved_model(spark, data_dir, model_path)
    root = unique_subdir(f"{work_dir(spark)}/streams", "flags")
    run_score_stream(spark, table_path(data_dir, "claim_events"), fraud_flags(spark, data_dir), model, stats,
                     f"{root}/table", f"{root}/checkpoint", max_files_per_trigger)
    return current_flags(spark, f"{root}/table")
