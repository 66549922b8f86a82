"""Jobs in which the anomaly model learns from reviewers, and explains itself to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.model.persistence import save_model
from claimlens.model.verdicts import learn_from_verdicts
from claimlens.operators.explanations import explain_model_flags
from claimlens.operators.scoring import score_claims, scoring_features
from claimlens.plans.inputs import feature_table
from claimlens.plans.monitoring import next_training_set
from claimlens.plans.review import current_claim_states
from claimlens.plans.scoring import retrain_on_all_rows, run_registration, version_record
from claimlens.plans.training import saved_model, saved_statistics
from claimlens.schemas import FULL_FEATURES
from claimlens.session import unique_subdir, work_dir


def run_verdict_learning(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Retrain the model, teach it the reviewers' verdicts, save it and make it the active version.

    The model goes to ``<out_dir>/model`` and the registry to ``<out_dir>/registry``, from which ``run_scoring`` loads it.
    Returns every reviewed claim with its score before, and after learning from other claims' verdicts.
    """
    rows = next_training_set(spark, data_dir, f"{out_dir}/training-set")
    reviewed = rows.filter("source = 'review'").fillna(0, subset=FULL_FEATURES)
    model, _ = retrain_on_all_rows(spark, data_dir)
    learned, scores = learn_from_verdicts(model, reviewed)
    path = save_model(spark, learned, unique_subdir(out_dir, "model"), stats=saved_statistics(spark, data_dir))
    run_registration(spark, data_dir, f"{out_dir}/registry", version_record(spark, "reviewed", path, None))
    return scores


def scores_after_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a model that learned from other claims' verdicts scores each reviewed claim."""
    return run_verdict_learning(spark, data_dir, unique_subdir(work_dir(spark), "verdicts"))


def model_flag_reasons(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Which features made the model flag the claims that break no rule."""
    model, statistics = saved_model(spark, data_dir, model_path)
    states = current_claim_states(spark, data_dir)
    # A missing or undefined amount counts as 0.
    states = states.withColumns({c: F.nanvl(c, F.lit(0.0)) for c in ("claimed_amount", "approved_amount")})
    return explain_model_flags(score_claims(states, model, statistics), scoring_features(states, statistics),
                               feature_table(spark, data_dir), model)
