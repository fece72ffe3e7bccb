"""Test recovery from executor loss, which drops cached blocks and part of every shuffle's output."""

import pytest

from caseload.llm import jobs
from caseload.llm.url_filter import classify_captures
from tests.llm.corpora import sort_rows, needs_tokenizers


def judged_pages(spark, data_dir):
    """Classify all pages against a synthetic blocklist that blocks even page IDs at fetch time."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").repartition(4, "page_id")
    captures = pages.selectExpr(
        "page_id", "url", "timestamp_seconds(page_id) AS fetched_at"
    )
    blocklist_changes = captures.filter("page_id % 2 = 0").selectExpr(
        "'takedowns' AS list_name",
        "url AS pattern",
        "'block' AS action",
        "fetched_at AS effective_at",
    )
    return classify_captures(captures, blocklist_changes)


JOBS = [
    jobs.near_duplicates,
    pytest.param(jobs.document_token_counts, marks=needs_tokenizers),
    jobs.page_texts,
    jobs.nearest_embeddings,
    judged_pages,
    pytest.param(jobs.document_quality, marks=needs_tokenizers),
    jobs.repeated_passages,
    jobs.language_model_scores,
    pytest.param(jobs.encoded_documents, marks=needs_tokenizers),
    jobs.source_mix,
]


def get_map_output_tracker(spark):
    return spark.sparkContext._jsc.sc().env().mapOutputTracker()


def get_shuffle_statuses(spark) -> dict:
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    return dict(
        spark._jvm.java.util.HashMap(
            as_java(get_map_output_tracker(spark).shuffleStatuses())
        )
    )


def simulate_executor_loss(spark, excluded_shuffle_ids: set[int]) -> int:
    """Drop all cached blocks and half the map outputs of each non-excluded shuffle.

    Return the number of map outputs dropped.
    """
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist()
    lost_outputs = [
        (shuffle_id, map_index, output.location())
        for shuffle_id, status in get_shuffle_statuses(spark).items()
        if shuffle_id not in excluded_shuffle_ids
        for map_index, output in enumerate(status.mapStatuses())
        if map_index % 2 == 0 and output is not None
    ]
    for output in lost_outputs:
        get_map_output_tracker(spark).unregisterMapOutput(*output)
    return len(lost_outputs)


def up_to_rounding(value):
    return pytest.approx(value, rel=1e-12) if isinstance(value, float) else value


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_results_are_unchanged_after_executor_loss(spark, sample_dir, job):
    existing_shuffle_ids = set(get_shuffle_statuses(spark))
    result_df = job(spark, sample_dir)
    expected = sort_rows(result_df.collect())
    assert expected and simulate_executor_loss(spark, existing_shuffle_ids) > 0
    assert sort_rows(result_df.collect()) == [
        tuple(map(up_to_rounding, row)) for row in expected
    ]
