"""Jobs that need the same trained model, started together in one session."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from claimlens.plans import scoring, training


def test_jobs_started_together_share_one_model(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    jobs = [training.forest_nodes, training.scored_feature_rows, training.feature_importances, scoring.claim_scores,
            training.evaluation_report]
    with ThreadPoolExecutor(len(jobs)) as pool:
        counts = list(pool.map(lambda job: job(spark, folder).count(), jobs))
    assert all(counts) and counts[2] == 9 and counts[4] == 1
