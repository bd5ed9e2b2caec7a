"""Tests for lake and catalog writes and the supported file formats."""

import json
import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from tallyhouse.errors import (
    ConcurrentWriteError,
    InvalidKeysError,
    LoadError,
    MissingColumnsError,
)
from tallyhouse.sources.catalog import CatalogSchema
from tallyhouse.sources.dataset import MAX_FRAGMENTS
from tallyhouse.sources.files import Folder
from tallyhouse.sources.formats import FORMATS
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.lake import dataset_path
from tallyhouse.workspace import ScratchSpace, materialize, get_shared_root
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    to_multiset,
    inject_task_failure,
    create_dataframe,
    settings,
    stopping,
)

LEDGER_SCHEMA = "order_id string, position int, amount int"
KEY_COLUMNS = ["order_id", "position"]
EXISTING_ROWS = [("o1", 1, 10), ("o1", 2, 5), ("o2", 1, 20)]


@pytest.fixture(params=["lake", "catalog", "database"])
def target(request, spark, lake):
    if request.param == "database":
        return request.getfixturevalue("database").table("ledger")
    if request.param == "catalog":
        return CatalogSchema.scratch(spark).table("ledger")
    return lake.dataset("warehouse", "ledger")


@pytest.fixture
def keyed(spark, lake):
    table = lake.keyed_table("warehouse", "ledger", KEY_COLUMNS)
    table.replace(create_dataframe(spark, LEDGER_SCHEMA, EXISTING_ROWS))
    return table


def test_dataset_path_strips_layer_prefix_and_rejects_unsafe_names():
    assert dataset_path("bronze", "bronze_order_items") == "bronze/ecom/order_items"
    for name in ("../orders", "a/b", "", "*"):
        with pytest.raises(ValueError):
            dataset_path("bronze", name)


def test_unpublished_dataset_cannot_be_read(spark, lake):
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        lake.dataset("bronze", "ledger").replace(
            inject_task_failure(create_dataframe(spark, LEDGER_SCHEMA, EXISTING_ROWS))
        )
    with pytest.raises(FileNotFoundError):
        lake.dataset("bronze", "ledger").read()


def test_append_with_missing_column_writes_nothing(spark, lake):
    dataset = lake.dataset("bronze", "ledger")
    dataset.append(create_dataframe(spark, LEDGER_SCHEMA, EXISTING_ROWS))
    with pytest.raises(MissingColumnsError):
        dataset.append(
            create_dataframe(spark, LEDGER_SCHEMA, EXISTING_ROWS).drop("amount")
        )
    dataset.append(
        create_dataframe(spark, LEDGER_SCHEMA, EXISTING_ROWS).selectExpr(
            "amount", "position", "order_id", "1 AS extra"
        )
    )
    assert to_multiset(dataset.read()) == to_multiset(EXISTING_ROWS * 2)
    assert dataset.superseded() == []


def test_replaces_only_specified_partitions(spark, lake):
    day1, day2, day3 = (date(2017, 1, day) for day in (1, 2, 3))
    dataset = lake.dataset("bronze", "days", partition_by="day")
    dataset.replace(
        create_dataframe(
            spark, "day date, n int", [(day1, 1), (day2, 2), (day3, 3), (None, 4)]
        )
    )
    files_before = dataset.read([day3]).inputFiles()
    dataset.replace_partitions(
        create_dataframe(spark, "day date, n int", [(day1, 10), (None, 40)]),
        [day1, day2, None],
    )
    with pytest.raises(LoadError, match="outside"):
        dataset.replace_partitions(
            create_dataframe(spark, "day date, n int", [(day3, 30)]), [day1]
        )
    assert to_multiset(dataset.read()) == to_multiset(
        [(day1, 10), (day3, 3), (None, 40)]
    )
    assert dataset.read([day3]).inputFiles() == files_before


def test_compaction_rewrites_only_fragmented_partitions_and_keeps_commit_metadata(
    spark, lake
):
    dataset = lake.dataset("bronze", "ledger", partition_by="position")
    dataset.append(
        create_dataframe(spark, LEDGER_SCHEMA, EXISTING_ROWS), {"progress": 1}
    )
    dataset.append(create_dataframe(spark, LEDGER_SCHEMA, EXISTING_ROWS[:1]))
    files_before = dataset.read([2]).inputFiles()
    assert [lake.open("bronze", "ledger").compact() for _ in range(2)] == [3, 0]
    assert to_multiset(dataset.read()) == to_multiset(EXISTING_ROWS + EXISTING_ROWS[:1])
    assert len(dataset.read([1]).inputFiles()) == 1
    assert (dataset.read([2]).inputFiles(), dataset.note) == (
        files_before,
        {"progress": 1},
    )


def test_keyed_table_cannot_be_read_as_plain_dataset(spark, lake, keyed):
    keyed.upsert(create_dataframe(spark, LEDGER_SCHEMA, EXISTING_ROWS[:1]))
    with pytest.raises(LoadError, match="was published as"):
        lake.dataset("warehouse", "ledger").read()
    assert to_multiset(lake.open("warehouse", "ledger").read()) == to_multiset(
        EXISTING_ROWS
    )


def test_replace_does_not_drop_managed_table(spark):
    table = CatalogSchema.scratch(spark).table("ledger")
    spark.range(3).write.saveAsTable(table.name)
    with pytest.raises(LoadError, match="not an external table"):
        table.replace(create_dataframe(spark, LEDGER_SCHEMA, EXISTING_ROWS))
    assert table.read().count() == 3


def test_old_versions_stay_readable_and_are_listed_for_retention(spark, lake):
    dataset = lake.dataset("bronze", "ledger")
    dataset.replace(create_dataframe(spark, LEDGER_SCHEMA, EXISTING_ROWS))
    dataset.replace(create_dataframe(spark, LEDGER_SCHEMA, []))
    assert to_multiset(spark.read.parquet(*dataset.superseded())) == to_multiset(
        EXISTING_ROWS
    )


@pytest.mark.parametrize("file_format", FORMATS)
def test_direct_path_read_returns_exactly_the_committed_rows(spark, lake, file_format):
    dataset = lake.dataset("exports", "ledger", file_format=file_format)
    df = create_dataframe(spark, LEDGER_SCHEMA, EXISTING_ROWS)

    def read_from_path():
        return to_multiset(
            spark.read.load(dataset.path, file_format, LEDGER_SCHEMA, header=True)
        )

    dataset.replace(df)
    dataset.replace(dataset.read().filter("amount > 5"))
    assert read_from_path() == to_multiset(EXISTING_ROWS[::2])
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        dataset.replace(inject_task_failure(df))
    with stopping(Folder, "create_json"):
        dataset.replace(df)
    assert read_from_path() == to_multiset(EXISTING_ROWS[::2])
    dataset.append(df)
    assert read_from_path() == to_multiset(EXISTING_ROWS[::2] + EXISTING_ROWS)


def test_next_write_hides_stale_partition_left_by_interrupted_write(spark, lake):
    dataset = lake.dataset("bronze", "ledger", partition_by="position")
    dataset.replace(create_dataframe(spark, LEDGER_SCHEMA, EXISTING_ROWS))
    with stopping(dataset, "_retire"):
        dataset.replace_partitions(
            create_dataframe(spark, LEDGER_SCHEMA, [("o3", 1, 0)])
        )
    dataset.append(create_dataframe(spark, LEDGER_SCHEMA, []))
    direct_read_df = spark.read.parquet(dataset.path).select(dataset.read().columns)
    assert (
        to_multiset(direct_read_df)
        == to_multiset(dataset.read())
        == to_multiset([EXISTING_ROWS[1], ("o3", 1, 0)])
    )


def test_repeated_appends_limit_fragment_count_without_rewriting_large_files(
    spark, lake
):
    dataset = lake.dataset("bronze", "parts", partition_by="part")
    dataset.append(spark.range(10_000).selectExpr("id", "int(id % 2) AS part"))
    large_files = set(dataset.read().inputFiles())
    for _ in range(2 * MAX_FRAGMENTS):
        dataset.append(spark.range(2).selectExpr("id", "int(id) AS part"))
        assert len(dataset.last_commit().folders) <= 2 * MAX_FRAGMENTS
    assert (
        dataset.read().count()
        == spark.read.parquet(dataset.path).count()
        == 10_000 + 4 * MAX_FRAGMENTS
    )
    assert large_files < set(dataset.read().inputFiles())


def test_invalid_schema_leaves_existing_catalog_table_unchanged(spark):
    table = CatalogSchema.scratch(spark).table("ledger")
    table.replace(create_dataframe(spark, LEDGER_SCHEMA, EXISTING_ROWS))
    with pytest.raises(AnalysisException):
        table.point_at(table.folder, StructType.fromDDL("twice int, twice int"))
    assert to_multiset(table.read()) == to_multiset(EXISTING_ROWS)


def test_concurrent_write_conflict_rejects_slower_writer(spark, lake, monkeypatch):
    slow_writer = lake.dataset("bronze", "ledger")
    fast_writer = lake.dataset("bronze", "ledger")
    original_write = slow_writer._write

    def write_after_concurrent_commit(*args):
        fast_writer.append(create_dataframe(spark, LEDGER_SCHEMA, EXISTING_ROWS))
        return original_write(*args)

    monkeypatch.setattr(slow_writer, "_write", write_after_concurrent_commit)
    with pytest.raises(ConcurrentWriteError):
        slow_writer.append(create_dataframe(spark, LEDGER_SCHEMA, [("o9", 1, 1)]))
    assert to_multiset(slow_writer.read()) == to_multiset(EXISTING_ROWS)


def test_upsert_replaces_whole_rows_and_is_idempotent(spark, keyed):
    batch_df = create_dataframe(spark, LEDGER_SCHEMA, [("o1", 2, None), ("o3", 1, 9)])
    for df in (batch_df, batch_df, create_dataframe(spark, LEDGER_SCHEMA, [])):
        keyed.upsert(df)
        assert to_multiset(keyed.read()) == to_multiset(
            [("o1", 1, 10), ("o1", 2, None), ("o2", 1, 20), ("o3", 1, 9)]
        )


@pytest.mark.parametrize(
    "batch", [[("o3", 1, 9), ("o3", 1, 9)], [("o3", 1, 9), ("o4", None, 9)]]
)
def test_upsert_rejects_duplicate_or_null_keys_before_writing(spark, keyed, batch):
    paths_before = sorted(Path(keyed.path).iterdir())
    with pytest.raises(InvalidKeysError):
        keyed.upsert(create_dataframe(spark, LEDGER_SCHEMA, batch))
    assert sorted(Path(keyed.path).iterdir()) == paths_before
    assert to_multiset(keyed.read()) == to_multiset(EXISTING_ROWS)


@pytest.mark.parametrize("in_database", [False, True])
def test_upsert_rejects_keys_that_collide_after_cast_to_target_schema(
    spark, keyed, database, in_database
):
    table = database.table("ledger", key=KEY_COLUMNS) if in_database else keyed
    table.replace(create_dataframe(spark, LEDGER_SCHEMA, EXISTING_ROWS))
    with pytest.raises(InvalidKeysError):
        table.upsert(
            create_dataframe(
                spark,
                "order_id string, position string, amount int",
                [("z", "1", 1), ("z", "01", 2)],
            )
        )
    assert to_multiset(table.read()) == to_multiset(EXISTING_ROWS)


def test_keyed_table_matches_reference_dict_across_compactions_and_rewrites(
    spark, tmp_path
):
    rng, expected = random.Random(3), {key: 0 for key in range(30)}
    table = KeyedTable(spark, str(tmp_path), ["k"], max_increments=2, rewrite_share=0.6)
    table.replace(create_dataframe(spark, "k int, v int", expected.items()))
    snapshots = []
    for step in range(1, 13):
        batch = dict.fromkeys(rng.sample(range(36), 5), step)
        if step % 3:
            table.upsert(create_dataframe(spark, "k int, v int", batch.items()))
            expected |= batch
        else:
            assert table.delete(
                create_dataframe(spark, "k int, v int", batch.items())
            ) == len(batch.keys() & expected)
            expected = {
                key: value for key, value in expected.items() if key not in batch
            }
        assert to_multiset(
            KeyedTable(spark, str(tmp_path), ["k"]).read()
        ) == to_multiset(expected.items())
        assert len(table.last_commit().folders) <= 3
        snapshots.append(table.last_commit().folders[0])
    assert 1 < len(set(snapshots)) < 5


@pytest.mark.parametrize("file_format", FORMATS)
def test_strings_and_timestamps_round_trip_across_time_zones(spark, lake, file_format):
    rng = random.Random(5)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        "\\N",
        " ",
        "\t",
        "#",
        "a",
        "é",
        "😀",
        "null",
        "'",
        "\ufeff",
    ]

    def generate_text():
        return rng.choice([None, "".join(rng.choices(tokens, k=rng.randrange(5)))])

    timestamps = [
        None,
        "2017-10-15 00:30:00.000001",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31 23:59:59.999999",
    ]
    rows = [
        (generate_text(), generate_text(), rng.choice(timestamps), generate_text())
        for _ in range(4000)
    ] + [("a", "b", None, "c")]
    source_df = create_dataframe(
        spark, "a string, b string, at timestamp_ntz, c string", rows
    )
    dataset = lake.dataset("exports", "texts", file_format=file_format)
    dataset.replace(source_df)
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        actual, expected = (
            to_multiset(df.selectExpr("a", "b", "c", "string(at)"))
            for df in (dataset.read(), source_df)
        )
    assert not list(expected - actual)[:5] + list(actual - expected)[:5]


@pytest.mark.parametrize("file_format", FORMATS)
def test_row_count_falls_back_to_files_when_observation_is_missing(
    spark, lake, monkeypatch, file_format
):
    monkeypatch.setattr(
        "tallyhouse.sources.formats._is_reported", lambda observation: False
    )
    dataset = lake.dataset(
        "exports", "ledger", partition_by="position", file_format=file_format
    )
    assert dataset.replace(create_dataframe(spark, LEDGER_SCHEMA, EXISTING_ROWS)) == 3


def test_json_output_preserves_null_fields(spark, lake):
    dataset = lake.dataset("exports", "nulls", file_format="json")
    dataset.replace(
        create_dataframe(
            spark, "a int, b struct<c: int>", [(None, {"c": None})]
        ).coalesce(1)
    )
    (file,) = Path(dataset.path).glob("write_id=*.json")
    assert json.loads(file.read_text()) == {"a": None, "b": {"c": None}}


def test_intermediate_tables_use_checkpoint_dir_and_scratch_tables_are_cleaned_up(
    spark,
):
    root = spark.conf.get("spark.checkpoint.dir")
    assert all(root in file for file in materialize(spark.range(3)).inputFiles())
    with ScratchSpace(spark) as scratch:
        file = Path(scratch.store(spark.range(3)).inputFiles()[0].removeprefix("file:"))
        assert file.is_relative_to(root) and file.exists()
    assert not file.parent.exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
