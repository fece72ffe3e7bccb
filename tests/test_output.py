import csv
import os
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from caseload.errors import DataError, SchemaError
from caseload.runtime import create_local_df
from caseload.schema import enforce_schema
from caseload.sources import folders
from caseload.sources.folders import ensure_checkpoint_dir, fingerprint
from caseload.sources.output import OutputTable
from caseload.sources.workspace import Workspace
from tests.tables import values


def make_key_amount_df(spark, *rows):
    return create_local_df(spark, rows, {"key": "string", "amount": "int"}).coalesce(1)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    def fail_validation(_):
        raise DataError("refused")

    table = OutputTable(spark, tmp_path)
    table.replace(spark.range(3))
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        table.replace(spark.range(0, 100, 1, 4).selectExpr("100 DIV (id - 80) AS id"))
    with pytest.raises(DataError):
        table.replace(spark.range(9), check=fail_validation)
    assert values(table.read(), "id") == [0, 1, 2]


def test_table_can_be_overwritten_from_its_own_data(spark, tmp_path):
    table = OutputTable(spark, tmp_path)
    assert not table.exists()
    previous_df = table.replace(spark.range(3), {"note": "first"})
    table.replace(table.read().selectExpr("id + 10 AS id"), {"note": "second"})
    assert values(table.read(), "id") == [10, 11, 12]
    assert table.details() == {"note": "second"}
    assert values(previous_df, "id") == [0, 1, 2]
    assert len(table.superseded_folders()) == 1


def test_append_is_idempotent_per_batch(spark, tmp_path):
    table = OutputTable(spark, tmp_path)
    for batch_id in (0, 1, 1, 0):
        table.append(make_key_amount_df(spark, ("a", batch_id)), batch_id)
    assert values(table.read(), "amount") == [0, 1]


def test_append_continues_after_compaction(spark, tmp_path):
    table = OutputTable(spark, tmp_path)
    table.compact()
    for batch_id in range(3):
        table.append(make_key_amount_df(spark, ("a", batch_id)), batch_id)
    table.compact()
    table.compact()
    assert len(table.superseded_folders()) == 3
    assert all("/snapshot-" in path for path in table.read().inputFiles())
    for batch_id in (2, 3):
        table.append(make_key_amount_df(spark, ("a", batch_id)), batch_id)
    assert values(table.read(), "amount") == [0, 1, 2, 3]

    table.append(make_key_amount_df(spark, ("a", 5)), 5)
    with pytest.raises(DataError, match="do not follow"):
        table.compact()


def test_upsert_keeps_latest_row_per_key_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("caseload.sources.output._BATCHES_PER_SNAPSHOT", 3)
    table, expected = OutputTable(spark, tmp_path), {}
    for batch_id, key in enumerate([None, "a", None, "b", "a"]):
        table.upsert(make_key_amount_df(spark, (key, batch_id)), batch_id, ["key"])
        table.upsert(make_key_amount_df(spark, ("replayed", 0)), 0, ["key"])
        expected[key] = batch_id
        assert sorted(table.read().collect(), key=lambda row: row[1]) == sorted(
            expected.items(), key=lambda row: row[1]
        )
    assert table.superseded_folders()


def test_upsert_can_delete_and_later_reinsert_keys(spark, tmp_path):
    table = OutputTable(spark, tmp_path)
    table.replace(make_key_amount_df(spark, ("a", 1), ("b", 1), ("c", 1)))
    table.upsert(
        make_key_amount_df(spark, ("a", 2)),
        1,
        ["key"],
        deleted=make_key_amount_df(spark, ("b", 0), ("c", 0)),
    )
    table.upsert(make_key_amount_df(spark, ("c", 3)), 2, ["key"])
    assert values(table.read(), *table.read().columns) == [("a", 2), ("c", 3)]


def test_upsert_does_not_list_all_previous_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("caseload.sources.output._BATCHES_PER_SNAPSHOT", 2)
    table = OutputTable(spark, tmp_path)
    glob_patterns = []
    original_matching_paths = folders.matching_paths
    for batch_id in range(5):
        table.upsert(make_key_amount_df(spark, ("a", batch_id)), batch_id, ["key"])
    monkeypatch.setattr(
        folders,
        "matching_paths",
        lambda *args: glob_patterns.append(args[1]) or original_matching_paths(*args),
    )
    for batch_id in (5, 6):
        table.upsert(make_key_amount_df(spark, ("b", batch_id)), batch_id, ["key"])
    assert glob_patterns and not any(
        "[0-9]*" in pattern or "0000000003" in pattern for pattern in glob_patterns
    )
    assert values(table.read(), "key", "amount") == [("a", 4), ("b", 6)]


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    rows = [
        (None, 0),
        ("", 1),
        (" a ", None),
        ('"x", y', 3),
        ("two\nlines", 4),
        ("NA", 5),
    ]
    rows += [
        ("\\N", 6),
        ("a\rb", 7),
        ("c\r\n", 8),
        ("#", 9),
        ('""', 10),
        ("ends\\", 11),
    ]
    table = OutputTable(spark, tmp_path, "csv")
    table.replace(make_key_amount_df(spark, *rows))
    assert [tuple(row) for row in table.read().collect()] == rows
    [csv_path] = tmp_path.rglob("*.csv")
    assert csv_path.read_bytes().startswith(
        b'key,amount\n,0\n"",1\n a ,\n"""x"", y",3\n'
    )
    with csv_path.open(newline="") as csv_file:
        assert [fields[0] for fields in csv.reader(csv_file)] == [
            "key",
            *(key or "" for key, _ in rows),
        ]


def test_stage_reruns_only_when_dependencies_change(spark, tmp_path):
    runs = []

    def write_numbers(workspace, size):
        runs.append(size)
        workspace.write("numbers", spark.range(size))

    for size in (2, 2, 3, 2):
        stage_df = (
            Workspace(spark, tmp_path)
            .depending_on(size)
            .stage("numbers", write_numbers, size)
        )
        assert stage_df.count() == size
    assert runs == [2, 3, 2]


def test_new_or_modified_file_changes_fingerprint(spark, tmp_path):
    (tmp_path / "march").mkdir()
    initial_fingerprint = fingerprint(spark, tmp_path)
    assert fingerprint(spark, tmp_path) == initial_fingerprint
    (tmp_path / "march" / "a.csv").write_text("a")
    os.utime(tmp_path / "march" / "a.csv", (0, 0))
    assert (new_fingerprint := fingerprint(spark, tmp_path)) != initial_fingerprint
    (tmp_path / "march" / "a.csv").write_text("b")
    assert fingerprint(spark, tmp_path) != new_fingerprint


def test_default_workspace_is_unique_path_under_checkpoint_dir(spark):
    assert Workspace(spark).root.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert Workspace(spark).root != Workspace(spark).root


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_enforce_schema_widens_types_and_rejects_mismatches(spark):
    df = make_key_amount_df(spark, ("a", 1))
    assert enforce_schema(df, {"amount": "bigint"}, "pairs").dtypes == [
        ("amount", "bigint")
    ]
    with pytest.raises(SchemaError, match="lacks the columns day"):
        enforce_schema(df, {"key": "string", "day": "string"}, "pairs")
    with pytest.raises(SchemaError, match="key is string, not int"):
        enforce_schema(df, {"key": "int"}, "pairs")
