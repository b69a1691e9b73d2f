"""Tests for readers, tables and stores. All file contents, including the corrupt ones, are synthetic."""

import io
from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hazeline.sources.experiments import ExperimentStore, ModelStore
from hazeline.sources.filesystem import Folder
from hazeline.sources.incremental import BatchTable, UpsertTable, CompactingTable
from hazeline.sources.legacy import read_legacy_dataset
from hazeline.sources.tables import read_table, overwrite_partitions, write_table
from hazeline.sources.workspace import materialize, scratch_tables, get_shared_dir
from tests.support import create_df, collect_sorted_rows


def test_legacy_reader_converts_to_current_schema_units_and_local_time(spark, tmp_path):
    hour = datetime(2015, 3, 8, 2)
    weather = {
        "WindDir": 90.0,
        "WindSpeed": 10 / 0.5144,
        "Temperature": 5.0,
        "Pressure": 1e5,
        "RelHum": 40.0,
    }
    row = {
        "SiteCode": "A_B_1.0",
        "LocalDate": hour.replace(tzinfo=timezone.utc),
        **weather,
        "PM2.5 - Local": 7.0,
    }
    pq.write_table(pa.Table.from_pylist([row]), tmp_path / "old.parquet")
    expected = ("88101", "A_B_1.0", hour, 90, pytest.approx(5.144), 5, 1e5, 40, 7)
    assert (
        tuple(read_legacy_dataset(spark, f"{tmp_path}/old.parquet", "88101").first())
        == expected
    )


def test_tables_support_partition_overwrite_and_empty_full_overwrite(spark, tmp_path):
    df = create_df(spark, [("007", 1), ("42", 2)], "pollutant string, x int")
    path = tmp_path / "table"
    write_table(df, path, ["pollutant"])
    overwrite_partitions(
        create_df(spark, [("42", 3)], "pollutant string, x int"), path, ["pollutant"]
    )
    assert collect_sorted_rows(read_table(spark, path)) == [("007", 1), ("42", 3)]
    write_table(df.limit(0), path, ["pollutant"])
    assert (
        read_table(spark, path).dtypes == df.dtypes
        and read_table(spark, path).count() == 0
    )


def test_special_partition_values_round_trip_through_all_writers(spark, tmp_path):
    keys = ["", "~", "~~x", "__HIVE_DEFAULT_PARTITION__", None, "007"]
    df = create_df(
        spark,
        [("m", key, "s") for key in keys],
        "model string, pollutant string, site_code string",
    )
    batch_table = BatchTable(spark, tmp_path / "log", ["pollutant"])
    store = ExperimentStore(spark, tmp_path)
    batch_table.write(df, 0)
    store.save(df, "results", "m")
    write_table(df, tmp_path / "table", ["pollutant"])
    scratch_df = materialize(df, ["pollutant"])
    for stored_df in (
        read_table(spark, tmp_path / "table"),
        scratch_df,
        batch_table.read(),
        store.load("results"),
    ):
        assert collect_sorted_rows(stored_df) == collect_sorted_rows(df)
    assert collect_sorted_rows(store.load("results", "m", "")) == [("m", "", "s")]


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as write_scratch:
        files = [
            Path(path.removeprefix("file://"))
            for path in write_scratch(spark.range(3)).inputFiles()
        ]
        assert all(path.exists() for path in files)
    assert not any(path.exists() for path in files)


@pytest.mark.parametrize("target", ["mine", "mine/notes.txt"])
def test_write_table_does_not_overwrite_non_table_paths(spark, tmp_path, target):
    (tmp_path / "mine").mkdir()
    (tmp_path / "mine/notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), tmp_path / target)
    assert (tmp_path / "mine/notes.txt").read_text() == "keep"


def test_materialize_writes_to_shared_dir(spark):
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_uncommitted_batch_is_ignored_and_overwritten(spark, tmp_path):
    table = BatchTable(spark, tmp_path / "log")
    for batch_id in (0, 1):
        table.write(spark.range(batch_id, batch_id + 1), batch_id)
    (tmp_path / "log/batch=1/_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == [(0,)]
    table.write(spark.range(5, 6), table.next_batch())
    assert collect_sorted_rows(table.read_with_batch()) == [(0, 0), (5, 1)]
    with pytest.raises(ValueError, match="past batch 0"):
        table.write(spark.range(1), 0)


def test_upsert_table_merges_across_compactions_and_replays(spark, tmp_path):
    table = UpsertTable(spark, tmp_path / "sums", ["key"], cluster_by=["key"])
    table.FAN_IN = 2
    for batch_id, keys in [
        (0, "ab"),
        (1, "b"),
        (2, "c"),
        (3, "ab"),
        (3, "ab"),
        (4, "d"),
        (5, "c"),
    ]:
        table.merge(
            create_df(spark, [(key, 1) for key in keys], "key string, n int"),
            batch_id,
            {"n": "n + stored.n"},
        )
    assert collect_sorted_rows(table.read()) == [("a", 2), ("b", 3), ("c", 2), ("d", 1)]
    assert collect_sorted_rows(table.read_with_batch([5])) == [("c", 2, 5), ("d", 1, 5)]
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch=3",
        "batch=5",
    }
    assert table.superseded() == [
        f"{tmp_path}/sums/batch={batch_id}" for batch_id in (0, 1, 2)
    ]


def test_compacting_table_limits_directory_listings_and_input_files(
    spark, tmp_path, monkeypatch
):
    table = CompactingTable(spark, tmp_path / "log")
    listings = []
    glob = Folder.glob
    file_counts = []
    monkeypatch.setattr(
        Folder,
        "glob",
        lambda folder, pattern: listings.append(pattern) or glob(folder, pattern),
    )
    for batch_id in range(50):
        table.write(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        file_counts.append(len(table.read(before=batch_id + 1).inputFiles()))
    assert (
        max(file_counts) <= 17
        and file_counts[-1] == 5
        and listings.count("batch=*/_SUCCESS") <= 2
    )
    assert collect_sorted_rows(
        table.lookup(spark.range(3, 60, 45), ["id"], before=50)
    ) == [(3,), (48,)]
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(spark.range(50))


def test_experiment_store_overwrites_all_artifacts_of_saved_model_only(spark, tmp_path):
    store = ExperimentStore(spark, tmp_path)
    schema = "model string, pollutant string, site_code string"
    df = create_df(
        spark,
        [
            (model, pollutant, "s")
            for model in ("a/b", "A/B")
            for pollutant in ("01", "02")
        ],
        schema,
    )
    store.save_all(df, "predictions")
    store.save(
        create_df(spark, [("a/b", "01", "t"), ("a/b", "01", "u")], schema),
        "predictions",
        "a/b",
    )
    unchanged = [("A/B", "01", "s"), ("A/B", "02", "s")]
    saved = [("a/b", "01", "t"), ("a/b", "01", "u")]
    assert collect_sorted_rows(store.load("predictions")) == unchanged + saved
    assert collect_sorted_rows(store.load("predictions", "a/b", "01", "u")) == [
        ("a/b", "01", "u")
    ]


def test_model_store_overwrites_only_matching_series(spark, tmp_path):
    store = ModelStore(spark, tmp_path / "models")
    schema = "pollutant string, site_code string, tree_no int"
    store.save(
        create_df(
            spark, [("01", site, tree) for site in "ab" for tree in (1, 2)], schema
        )
    )
    store.save(create_df(spark, [("01", "a", 9)], schema))
    assert collect_sorted_rows(store.load()) == [
        ("01", "a", 9),
        ("01", "b", 1),
        ("01", "b", 2),
    ]
    assert collect_sorted_rows(store.load("01", "a")) == [("01", "a", 9)]
