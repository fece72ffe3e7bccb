"""Tests for the physical plan properties that the jobs rely on at scale."""

import contextlib
import io
import re

import pytest

from caseload.plans import cohort, inputs, quality, stages, stored_model
from caseload.runtime import temporary_settings


def get_query_plan(df, mode: str = "formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_query_plan(cohort.known_outcome_rates(spark, sample_dir))
    assert "EqualTo(current_status,Laboratory-confirmed case)" in plan
    scanned_columns = re.findall(
        r"(\w+):string", re.search("ReadSchema: (.*)", plan)[1]
    )
    assert scanned_columns == [
        "current_status",
        "hosp_yn",
        "icu_yn",
        "mechvent_yn",
        "death_yn",
    ]


@pytest.mark.parametrize(
    "job",
    [
        cohort.cohort_attrition,
        cohort.symptom_frequency,
        quality.missing_profile,
        quality.missing_kind_correlation,
        quality.retention_curve,
    ],
)
def test_profile_scans_once_and_aggregates_before_shuffle(spark, sample_dir, job):
    operators = get_plan_operators(job(spark, sample_dir))
    assert operators.count("Scan") == 1
    assert operators.index("HashAggregate") < operators.index("Exchange")


def test_enrichment_uses_broadcast_joins_without_shuffle(spark, sample_dir):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        operators = get_plan_operators(inputs.read_enriched_outcomes(spark, sample_dir))
    assert operators.count("BroadcastHashJoin") == 2 and "Exchange" not in operators


@pytest.mark.parametrize(
    "job",
    [
        cohort.coded_cohort,
        quality.complete_case_bias,
        quality.gaps_to_null,
        quality.retention_curve,
        stages.feature_statistics,
        stored_model.shapley_importance,
    ],
)
def test_wide_plan_codegen_stays_under_jit_method_size_limit(spark, awkward_dir, job):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)",
            get_query_plan(job(spark, awkward_dir), "codegen"),
        )
    assert max(map(int, method_sizes)) < 8000
