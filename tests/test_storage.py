"""Tests for table storage: partition pruning, overwrites, upserts and crash recovery."""

from contextlib import contextmanager
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, raise_error

from ordertide.catalog import discover_reports
from ordertide.plans.compaction import compact
from ordertide.sources.commits import CommitTable
from ordertide.sources.dated import DatePartitionedTable
from ordertide.sources.keyed import KeyedTable
from ordertide.sources.paths import StoragePath
from ordertide.sources.workspace import materialize, materialized, get_shared_dir
from tests.builders import get_data_file_mtimes, make_dataframe
from tests.compare import assert_rows, to_sorted_tuples

DAYS = [date(2024, 1, day) for day in (1, 2, 3)]
DATED_SCHEMA = "value bigint, date date"
KEYED_SCHEMA = "key string, value bigint"
STORED_ROWS = list(enumerate(DAYS))


def inject_failure(df):
    """Return a DataFrame with the same columns that raises an error when evaluated."""
    return df.withColumn("value", raise_error("interrupted").cast("bigint"))


def make_large_df(spark):
    return (
        spark.range(50_000)
        .select(format_string("key %d", "id"), "id")
        .toDF("key", "value")
    )


@contextmanager
def interrupted_after(monkeypatch, num_moves):
    """Make StoragePath.move_to fail after `num_moves` calls and assert that the block raises."""
    original_move_to = StoragePath.move_to
    allowed_moves = iter(range(num_moves))

    def failing_move_to(self, target):
        if next(allowed_moves, None) is None:
            raise OSError("interrupted")
        original_move_to(self, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="interrupted"):
        patch.setattr(StoragePath, "move_to", failing_move_to)
        yield


@pytest.fixture
def dated(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path / "table"), DATED_SCHEMA)
    table.append(make_dataframe(spark, STORED_ROWS, DATED_SCHEMA))
    return table


@pytest.fixture
def fragmented(spark, dated):
    df = (
        spark.range(3, 3000, numPartitions=6)
        .toDF("value")
        .withColumn("date", lit(DAYS[0]))
    )
    df.write.mode("append").partitionBy("date").parquet(str(dated.path))
    return dated


def test_read_range_prunes_other_partitions(dated):
    for file in Path(str(dated.path)).glob("date=2024-01-01/*.parquet"):
        file.write_text("corrupted on purpose")
    assert_rows(dated.read_range(DAYS[1], DAYS[2]), STORED_ROWS[1:])


def test_replace_dates_does_not_rewrite_other_partitions(spark, dated):
    mtimes_before = get_data_file_mtimes(dated.path)
    dated.replace_dates(make_dataframe(spark, [(9, DAYS[0])], DATED_SCHEMA))
    assert_rows(dated.read(), [(9, DAYS[0]), *STORED_ROWS[1:]])
    assert len(mtimes_before.items() & get_data_file_mtimes(dated.path).items()) == 2


def test_replace_all_drops_other_partitions_without_deleting_files(spark, dated):
    dated.replace_all(make_dataframe(spark, [(9, DAYS[0])], DATED_SCHEMA))
    assert_rows(spark.read.parquet(str(dated.path)), [(9, DAYS[0])])
    assert len(list(Path(str(dated.path)).glob("_retired/*/date=*/*.parquet"))) == len(
        DAYS
    )


def test_failed_overwrite_preserves_existing_rows(spark, dated):
    with pytest.raises(PySparkException, match="interrupted"):
        dated.replace_all(
            inject_failure(make_dataframe(spark, STORED_ROWS, DATED_SCHEMA))
        )
    assert_rows(dated.read(), STORED_ROWS)


@pytest.mark.parametrize("moves_done", range(5))
def test_interrupted_partition_overwrite_is_atomic(
    spark, dated, monkeypatch, moves_done
):
    new_rows = [(8, DAYS[0]), (9, DAYS[1])]
    with interrupted_after(monkeypatch, moves_done):
        dated.replace_dates(make_dataframe(spark, new_rows, DATED_SCHEMA))
    expected = [*new_rows, STORED_ROWS[2]] if moves_done else STORED_ROWS
    assert_rows(dated.read(), expected)
    assert_rows(
        dated.inventory().select("date", "row_count"), [(day, 1) for day in DAYS]
    )
    dated.recover()
    assert_rows(spark.read.parquet(str(dated.path)), expected)


@pytest.mark.parametrize("moves_done", range(4))
def test_interrupted_batch_is_appended_exactly_once_on_retry(
    spark, dated, monkeypatch, moves_done
):
    new_rows = [(8, DAYS[0]), (9, date(2024, 2, 1))]
    with interrupted_after(monkeypatch, moves_done):
        dated.append_batch(5, make_dataframe(spark, new_rows, DATED_SCHEMA))
    assert_rows(dated.read(), STORED_ROWS + new_rows * bool(moves_done))
    dated.append_batch(5, make_dataframe(spark, new_rows, DATED_SCHEMA))
    assert_rows(spark.read.parquet(str(dated.path)), STORED_ROWS + new_rows)


def test_compaction_preserves_rows_and_skips_unfragmented_partitions(fragmented):
    rows_before = to_sorted_tuples(fragmented.read())
    mtimes_before = get_data_file_mtimes(fragmented.path)
    report_df = compact(fragmented, sort_by=["value"]).select(
        "date", "files_before", "files_after"
    )
    assert_rows(report_df, [(DAYS[0], 7, 1), (DAYS[1], 1, 1), (DAYS[2], 1, 1)])
    assert_rows(fragmented.read(), rows_before)
    assert (
        len(mtimes_before.items() & get_data_file_mtimes(fragmented.path).items()) == 2
    )


def test_compaction_splits_partition_exceeding_target_file_size(fragmented):
    max_partition_bytes = fragmented.inventory().agg(F.max("total_bytes")).first()[0]
    report_df = compact(
        fragmented, target_bytes=max_partition_bytes // 3 + 1, sort_by=["value"]
    )
    assert report_df.filter(col("date") == DAYS[0]).first().files_after == 3


def test_compaction_aborts_if_rows_would_be_lost(fragmented, monkeypatch):
    mtimes_before = get_data_file_mtimes(fragmented.path)
    monkeypatch.setattr(
        "ordertide.plans.compaction._spread_over_files", lambda df, _: df.limit(5)
    )
    with pytest.raises(RuntimeError, match="changed during compaction"):
        compact(fragmented, sort_by=["value"])
    assert get_data_file_mtimes(fragmented.path) == mtimes_before


def test_commit_is_atomic_and_idempotent(spark, tmp_path):
    table = CommitTable(spark, str(tmp_path), KEYED_SCHEMA)
    with pytest.raises(PySparkException, match="interrupted"):
        table.commit(0, inject_failure(make_dataframe(spark, [("a", 0)], KEYED_SCHEMA)))
    assert_rows(table.read(), [])
    table.commit(0, make_dataframe(spark, [("a", 1)], KEYED_SCHEMA))
    table.commit(0, make_dataframe(spark, [("a", 2)], KEYED_SCHEMA))
    assert_rows(CommitTable(spark, str(tmp_path), KEYED_SCHEMA).read(), [("a", 1)])
    assert table.next_number() == 1


def test_upserts_and_deletes_persist_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEYED_SCHEMA, ["key"], fold_every=2)
    batches = [
        {"a": 1, None: 1},
        {"b": 2},
        {"a": 0},
        {None: 4},
        {"a": 5, "b": 0},
        {"c": 6},
    ]
    expected = {}
    for commit_number, batch in enumerate(batches):
        table.upsert(
            commit_number,
            make_dataframe(spark, batch.items(), KEYED_SCHEMA),
            remove=col("value") == 0,
        )
        expected |= batch
        assert_rows(
            table.read(), [(key, value) for key, value in expected.items() if value]
        )
    assert len(table.log.commits()) < len(batches)


def test_minor_compaction_skips_base_data_and_retains_tombstones(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEYED_SCHEMA, ["key"], fold_every=3, buckets=1
    )
    table.upsert(
        0,
        make_large_df(spark).union(
            make_dataframe(spark, [("a", 0), ("b", 1), ("c", 2)], KEYED_SCHEMA)
        ),
    )
    for commit_number, key in enumerate("ade", start=3):
        updates_df = make_dataframe(spark, [(key, commit_number)], KEYED_SCHEMA)
        table.upsert(commit_number, updates_df, remove=col("value") == 3)
    assert_rows(
        table.log.read([table.log.find(5)]).select("key"), [("a",), ("d",), ("e",)]
    )

    reopened_table = KeyedTable(
        spark, str(tmp_path), KEYED_SCHEMA, ["key"], fold_every=3
    )
    reopened_table.upsert(0, make_dataframe(spark, [("a", 0)], KEYED_SCHEMA))
    assert_rows(
        reopened_table.read().exceptAll(make_large_df(spark)),
        [("b", 1), ("c", 2), ("d", 4), ("e", 5)],
    )


def test_small_upsert_avoids_full_table_scan_and_rewrite(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEYED_SCHEMA, ["key"], fold_every=3, buckets=16
    )
    table.upsert(0, make_large_df(spark))
    updates_df = make_dataframe(spark, [("key 7", 1)], KEYED_SCHEMA)
    for commit_number in range(1, 9):
        assert table.versions(near=updates_df).count() < 4000
        table.upsert(commit_number, table.plus(updates_df, lambda stored: stored))
        assert table.log.read([table.log.find(commit_number)]).count() == 1
    assert_rows(table.read().exceptAll(make_large_df(spark)), [("key 7", 15)])


def test_date_keyed_table_reads_only_affected_dates(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), DATED_SCHEMA, ["date"])
    table.upsert(0, make_dataframe(spark, STORED_ROWS, DATED_SCHEMA))
    assert_rows(
        table.versions(make_dataframe(spark, STORED_ROWS[:1], DATED_SCHEMA)).select(
            "date"
        ),
        [(DAYS[0],)],
    )


def test_superseded_commits_from_previous_runs_are_retired(spark, tmp_path):
    for commit_number in range(8):
        table = KeyedTable(spark, str(tmp_path), KEYED_SCHEMA, ["key"], fold_every=2)
        table.upsert(
            commit_number, make_dataframe(spark, [("a", commit_number)], KEYED_SCHEMA)
        )
    assert_rows(table.read(), [("a", 7)])
    assert len(list(tmp_path.glob("commit=*"))) == 2
    assert len(list(tmp_path.glob("_retired/commit=*"))) == 6


def test_upsert_ignores_older_or_equal_versions(spark, tmp_path):
    schema = f"{KEYED_SCHEMA}, source string"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], newest_by="value")
    table.upsert(0, make_dataframe(spark, [(key, 5, "old") for key in "abc"], schema))
    table.upsert(
        1,
        make_dataframe(
            spark, [("a", 4, "new"), ("b", 5, "new"), ("c", 6, "new")], schema
        ),
    )
    assert_rows(table.read(), [("a", 5, "old"), ("b", 5, "old"), ("c", 6, "new")])


def test_intermediate_results_are_materialized_in_shared_dir(spark):
    shared_dir_uri = f"file://{spark.conf.get('spark.checkpoint.dir')}/"
    assert all(
        file.startswith(shared_dir_uri)
        for file in materialize(spark.range(9)).inputFiles()
    )
    with materialized(spark.range(9)) as df:
        files = [StoragePath(spark, file) for file in df.inputFiles()]
    assert files and not any(file.exists() for file in files)


@pytest.mark.parametrize(
    "name", ["linked_customers", "frequent_product_sets", "duplicate_report"]
)
def test_multi_step_job_cleans_up_intermediate_results(spark, shop_data, name):
    count_before = len(get_shared_dir(spark).glob("*"))
    assert discover_reports()[name](spark, shop_data).count()
    assert len(get_shared_dir(spark).glob("*")) == count_before + 1


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
