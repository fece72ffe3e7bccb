"""Evaluate the model training jobs on held-out cases and against each other."""

import math

import numpy as np
import pytest
from caseload.plans import stored_model
from caseload.sources.workspace import Workspace
from caseload.streaming.cases import stream_high_risk_cases
from tests.compare import assert_dataframes_equal
from tests.tables import values


def weighted_log_loss(labels, margins) -> float:
    losses = np.logaddexp(0, np.where(labels, -margins, margins))
    return np.average(losses, weights=np.where(labels, 5, 1))


def test_summaries_in_same_workspace_reuse_attributions(spark, awkward_dir, tmp_path):
    for job in (stored_model.shapley_importance, stored_model.shapley_dependence_chart):
        assert_dataframes_equal(
            job(spark, awkward_dir, tmp_path), job(spark, awkward_dir)
        )
    assert (
        Workspace(spark, tmp_path).table(stored_model.COHORT_ATTRIBUTIONS).next_number()
        == 1
    )
