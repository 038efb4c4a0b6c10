import threading
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.rows import at, list_data_files, event, frame, append_data_file, minute
from watchtide.schemas import EVENT_SCHEMA, GOLD
from watchtide.sources.files import Location
from watchtide.sources.scratch import Workspace, materialize, create_scratch_dir
from watchtide.sources.tables import WINDOW_ROW_KEY, Table, TableLayoutError
from watchtide.streaming.silver import start_silver

MINUTES_PER_DAY = 1440


def minutes(spark, *offsets):
    return frame(spark, [minute(offset) for offset in offsets], GOLD)


def assert_window_starts(table: Table, *offsets):
    assert_rows(table.read(GOLD), [(at(offset),) for offset in offsets], "window_start")


@pytest.mark.parametrize("table_format", ["parquet", "orc", "json"])
def test_replace_dates_overwrites_or_clears_only_target_partitions(
    spark, tmp_path, table_format
):
    table = Table(spark, str(tmp_path / "table"), table_format)
    table.replace(
        minutes(spark, -MINUTES_PER_DAY, 0, 1, MINUTES_PER_DAY), dated_by="window_start"
    )
    untouched_files = set((tmp_path / "table" / "event_date=2025-01-19").iterdir())

    table.replace_dates(
        minutes(spark, 5), "window_start", [date(2025, 1, 20), date(2025, 1, 21)]
    )
    assert_window_starts(table, -MINUTES_PER_DAY, 5)
    assert all(path.exists() for path in untouched_files)


def test_failed_partition_overwrite_leaves_table_unchanged(spark, lake):
    lake.gold.replace(minutes(spark, 0, MINUTES_PER_DAY), dated_by="window_start")
    failing_df = lake.gold.read(GOLD).withColumn(
        "feature", F.raise_error("lost").cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        lake.gold.replace_dates(failing_df, "window_start", [date(2025, 1, 20)])
    assert_window_starts(lake.gold, 0, MINUTES_PER_DAY)


def test_append_follows_existing_partition_layout(spark, lake):
    unpartitioned, date_partitioned, batch_partitioned = (
        lake.table(name) for name in ("flat", "dated", "batched")
    )
    unpartitioned.replace(minutes(spark, 0))
    date_partitioned.replace(minutes(spark, 0), dated_by="window_start")
    batch_partitioned.append_batch(minutes(spark, 0), 0)
    for table in (unpartitioned, date_partitioned, batch_partitioned):
        table.append(minutes(spark, MINUTES_PER_DAY), "window_start")
        files = list_data_files(table.path)
        table.append(minutes(spark), "window_start")
        assert_window_starts(table, 0, MINUTES_PER_DAY)
        assert list_data_files(table.path) == files


def test_append_does_not_commit_orphan_files_from_killed_write(spark, lake):
    append_data_file(
        lake.table("gold/_temporary/0/task_202501200000_0001_m_000000"),
        [minute(0)],
        GOLD,
    )
    lake.gold.append(minutes(spark, 0), "window_start")
    assert_window_starts(lake.gold, 0)


def test_append_is_isolated_from_concurrent_successful_and_failed_appends(
    spark, lake, monkeypatch
):
    staged = threading.Event()
    commit_allowed = threading.Event()
    original_merge_into = Location.merge_into

    def block_first_commit(staging, target):
        if not staged.is_set():
            staged.set()
            commit_allowed.wait()
        original_merge_into(staging, target)

    monkeypatch.setattr(Location, "merge_into", block_first_commit)
    with ThreadPoolExecutor() as pool:
        blocked_append = pool.submit(
            lake.gold.append, minutes(spark, 0), "window_start"
        )
        try:
            assert staged.wait(120)
            lake.gold.append(minutes(spark, 1), "window_start")
            unwritable_df = minutes(spark, 2).withColumn(
                "extra", F.expr("make_interval(1, 1, 1)")
            )
            with pytest.raises(Exception, match="(?i)interval"):
                lake.gold.append(unwritable_df, "window_start")
            assert_window_starts(lake.gold, 1)
        finally:
            commit_allowed.set()
    blocked_append.result()
    assert_window_starts(lake.gold, 0, 1)
    assert not lake.gold.location.names("_pending*")


def test_retried_batch_keeps_files_already_visible_to_readers(spark, lake):
    lake.gold.append_batch(minutes(spark, 0), 0)
    files = list_data_files(lake.gold.path)
    lake.gold.append_batch(minutes(spark, 0), 0)
    assert list_data_files(lake.gold.path) == files


def test_corrections_upsert_and_delete_rows_and_override_later_appends(spark, lake):
    def apply_corrections(*rows) -> int:
        return lake.gold.correct(
            WINDOW_ROW_KEY, frame(spark, list(rows), GOLD), lake.gold.read(GOLD)
        )

    lake.gold.append_batch(
        frame(spark, [minute(0), minute(1, region=None), minute(2)], GOLD), 0
    )
    corrected_rows = minute(0), minute(1, 99, region=None), minute(3)
    assert [apply_corrections(*corrected_rows) for _ in range(2)] == [3, 0]
    lake.gold.append_batch(frame(spark, [minute(3, 1)], GOLD), 1)
    assert_rows(
        lake.gold.read(GOLD),
        [(at(0), 10), (at(1), 99), (at(3), 10)],
        "window_start",
        "events_count",
    )
    assert apply_corrections(minute(2)) == 4
    assert_window_starts(lake.gold, 2)


def test_workspace_deletes_scratch_tables_on_advance_and_exit(spark):
    def input_files_exist(df) -> bool:
        return all(Path(uri.removeprefix("file:")).exists() for uri in df.inputFiles())

    with Workspace() as workspace:
        first_df = workspace.keep(spark.range(3))
        second_df = workspace.advance(first_df.where("id > 0"))
        assert (input_files_exist(first_df), second_df.count()) == (False, 2)
    assert not input_files_exist(second_df)


def test_new_checkpoint_does_not_overwrite_existing_batches(spark, lake):
    for batch_id in (0, 0, 1):
        lake.gold.append_batch(minutes(spark, batch_id), batch_id)
    with pytest.raises(TableLayoutError, match="another checkpoint"):
        lake.gold.append_batch(minutes(spark, 9), 0)
    assert_window_starts(lake.gold, 0, 1)


def test_read_dates_prunes_partitions(spark, lake):
    lake.gold.replace(
        minutes(spark, -1, 0, MINUTES_PER_DAY - 1, MINUTES_PER_DAY),
        dated_by="window_start",
    )
    for path in list_data_files(f"{lake.gold.path}/event_date=2025-01-21"):
        path.write_text("corrupted for the test, to prove that it is not read")
    single_day_df = lake.gold.read_dates(
        GOLD, "window_start", date(2025, 1, 20), date(2025, 1, 20)
    )
    assert_rows(single_day_df, [(at(0),), (at(MINUTES_PER_DAY - 1),)], "window_start")


def test_replace_rejects_non_table_path(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(TableLayoutError):
            Table(spark, str(path)).replace(minutes(spark, 0))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_replace_rejects_input_read_from_target_table(spark, lake):
    lake.gold.replace(minutes(spark, 0))
    with pytest.raises(TableLayoutError):
        lake.gold.replace(lake.gold.read(GOLD), dated_by="window_start")
    assert_window_starts(lake.gold, 0)


def test_rejects_writes_that_would_be_invisible_to_readers(spark, lake):
    lake.gold.replace(minutes(spark, 0))
    with pytest.raises(TableLayoutError, match="folders by event_date"):
        lake.gold.replace_dates(minutes(spark, 1), "window_start")

    append_data_file(lake.bronze, [event("a", at())], EVENT_SCHEMA)
    start_silver(lake.bronze, lake.silver, lake.checkpoint("silver")).awaitTermination()
    with pytest.raises(TableLayoutError, match="belongs to a stream"):
        lake.silver.append(frame(spark, [event("b", at())], EVENT_SCHEMA), "event_time")


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(minutes(spark, 0))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        str(Path(checkpoint_dir.removeprefix("file:"))) in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=cluster_context))
