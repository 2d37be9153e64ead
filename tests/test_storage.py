from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, raise_error, when

from tests.made_up import make_dataframe
from tillhouse.periods import Period
from tillhouse.schemas import BILLS_HEAD
from tillhouse.storage.filesystem import glob_paths
from tillhouse.storage.scratch import (
    materialize,
    materialize_all,
    get_shared_folder,
    short_lived_scratch,
)

DAYS = [date(2021, 1, day) for day in (1, 2, 3)]
ROWS = [(1, "A", DAYS[0]), (2, "A", DAYS[1]), (3, "A", DAYS[2]), (4, "A", None)]


def bills(table) -> list[int]:
    return sorted(row.billnum for row in table.read().collect())


@pytest.fixture(
    params=[BILLS_HEAD, BILLS_HEAD.companion("flat")], ids=["by day", "flat"]
)
def table(request, spark, warehouse):
    table = warehouse.table(request.param)
    assert table.append(make_dataframe(spark, BILLS_HEAD, ROWS)) == 4
    return table


def test_unwritten_table_is_empty_with_declared_schema(warehouse):
    df = warehouse.read(BILLS_HEAD)
    assert df.schema == BILLS_HEAD.schema and df.isEmpty()


def test_replace_window_clears_days_without_new_rows_and_preserves_existing_files(
    spark, table
):
    mtimes = {
        path: path.stat().st_mtime_ns for path in Path(table.path).rglob("*.parquet")
    }
    table.replace_window(
        make_dataframe(spark, BILLS_HEAD, [(9, "A", DAYS[1]), (8, "A", DAYS[0])]),
        Period(DAYS[1], DAYS[2]),
    )
    table.append(make_dataframe(spark, BILLS_HEAD, [(5, "A", DAYS[2])]))
    assert bills(table) == [1, 4, 5, 9]
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items())
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression for path in mtimes
    } == {"ZSTD"}


def test_failed_write_leaves_table_unchanged(table):
    failing_col = when(col("billnum") < 3, col("plant")).otherwise(
        raise_error("made-up failure")
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(table.read().withColumn("plant", failing_col))
    assert bills(table) == [1, 2, 3, 4]
    table.replace(table.read().filter("billnum > 2"))
    assert bills(table) == [3, 4]
    replaced_dir, *failed_dirs = table.superseded_folders()
    assert table.spark.read.parquet(replaced_dir).count() == 4
    assert failed_dirs == [
        str(load)
        for load in Path(table.path).iterdir()
        if not (load / "_SUCCESS").exists()
    ]


def assert_no_superseded_files_read(table) -> None:
    files = [Path(urlparse(file).path) for file in table.read().inputFiles()]
    assert not any(
        file.is_relative_to(folder)
        for file in files
        for folder in table.superseded_folders()
    )


def test_reloads_supersede_fully_overwritten_loads(spark, table):
    for start, end in ((0, 1), (0, 1), (0, 0), (1, 1), (1, 1)):
        table.replace_window(
            make_dataframe(spark, BILLS_HEAD, ROWS), Period(DAYS[start], DAYS[end])
        )
    assert bills(table) == [1, 2, 3, 4]
    assert [int(load.number) for load in table.current_loads()] == [1, 4, 6]
    assert len(table.superseded_folders()) == (5 if table.spec.by_day else 3)
    assert_no_superseded_files_read(table)


def test_cleared_day_stays_empty_after_rest_of_window_is_reloaded(spark, table):
    table.replace_window(
        make_dataframe(spark, BILLS_HEAD, ROWS[:1]), Period(DAYS[0], DAYS[1])
    )
    table.replace_window(
        make_dataframe(spark, BILLS_HEAD, ROWS[:1]), Period(DAYS[0], DAYS[0])
    )
    assert bills(table) == [1, 3, 4] and len(table.current_loads()) == 3


def test_compaction_limits_load_count_and_keeps_replays_idempotent(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tillhouse.storage.table.COMPACT_AFTER", 3)
    table = warehouse.table(BILLS_HEAD.companion("flat"))
    for batch in [*range(10), 0, 9]:
        table.compact_if_due()
        table.append(
            make_dataframe(spark, BILLS_HEAD, [(batch, "A", None)]), f"batch_{batch}"
        )
        assert len(table.current_loads()) <= 3
    assert bills(table) == list(range(10))
    assert any(0 < load.first_number < int(load.number) for load in table.loads())
    assert_no_superseded_files_read(table)


def test_labelled_append_is_idempotent_until_table_is_recreated(spark, table):
    batch_df = make_dataframe(spark, BILLS_HEAD, ROWS[:1])
    assert [table.append(batch_df, "first"), table.append(batch_df, "first")] == [1, 1]
    assert bills(table) == [1, 1, 2, 3, 4]
    table.recreate()
    table.append(batch_df, "first")
    assert bills(table) == [1]


def test_append_rejects_missing_column(spark, warehouse):
    with pytest.raises(AnalysisException):
        warehouse.table(BILLS_HEAD).append(
            make_dataframe(spark, BILLS_HEAD, ROWS).drop("plant")
        )


def test_scratch_uses_shared_folder_and_scope_cleans_up_only_its_own_files(spark):
    def get_scratch_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_dir = get_scratch_dir(materialize(spark.range(3)))
    with short_lived_scratch(spark):
        scoped_dir = get_scratch_dir(materialize(spark.range(3)))
    assert outer_dir.is_relative_to(urlparse(get_shared_folder(spark)).path)
    assert outer_dir.exists() and not scoped_dir.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_scope_cleans_up_concurrent_materializations(spark):
    with short_lived_scratch(spark):
        materialized = materialize_all(one=spark.range(1), other=spark.range(2))
        files = [file for df in materialized.values() for file in df.inputFiles()]
        assert files and all(glob_paths(spark, file) for file in files)
    assert not any(glob_paths(spark, file) for file in files)
