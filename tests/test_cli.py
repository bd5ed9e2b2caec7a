"""Tests that each CLI command runs its job and writes to the location documented in the README."""

from datetime import datetime

import pytest

from tallyhouse.cli import main, discover_queries
from tallyhouse.tables import ORDER_CHANGES
from tests.example_shop import INNER_JOIN_MART, TABLES
from tests.support import to_multiset, create_dataframe, write_lines, write_parquet

COMMANDS = {
    "ingest --source {tables} --tables products": "bronze/ecom/products",
    "replicate --source {tables} --tables shop_orders": "warehouse/public/shop_orders",
    "upsert --source {tables} --tables order_items": "warehouse/public/order_items",
    "build --source {tables} --run-id nightly": "warehouse/gold/sales_values_by_category",
    "sync --source {tables} --tables order_payments": "warehouse/public/order_payments",
    "load-day --source {tables} --day 2017-11-24": "warehouse/public/shop_orders",
    "backfill --source {tables} --first 2017-11-01 --last 2017-11-30": "warehouse/public/shop_orders",
    "catch-up --source {tables} --last 2017-02-01": "logs/ecom/load_runs",
    "rerun --source {tables}": "warehouse/public/shop_orders",
    "refresh --source {tables}": "gold/ecom/monthly_category_totals",
    "stream --job status_counts --folder {tables}": "gold/ecom/status_counts",
    "train --model anomalies --source {tables}": "gold/scores/anomalies",
    "sample --source {tables} --rate 0.5": "sample/ecom/order_items",
}


@pytest.mark.parametrize("line", COMMANDS)
def test_command_populates_target_dataset(lake, folders, line):
    main([*line.format(tables=folders["awkward"]).split(), "--lake", lake.root])
    layer, schema, table = COMMANDS[line].split("/")
    assert not lake.open(layer, table, schema).read().isEmpty()


def test_csv_exports_replicate_to_database_via_lake(lake, database, tmp_path, capsys):
    write_lines(
        tmp_path / "drop" / "shop_orders.csv",
        "header",
        "o1,c1,delivered,2017-01-05,,,,",
    )
    main(
        f"load-csv --folder {tmp_path / 'drop'} --lake {lake.root} --database {database.url}".split()
    )
    for source in ("lake:source", database.url):
        main(
            f"replicate --source {source} --tables shop_orders --lake {lake.root} --warehouse {database.url}".split()
        )
        assert database.table("shop_orders", "public").read().first()[:4] == (
            "o1",
            "c1",
            "delivered",
            "2017-01-05",
        )
    capsys.readouterr()
    main(f"superseded bronze/ecom/shop_orders --lake {lake.root}".split())
    assert capsys.readouterr().out.startswith(
        f"{lake.root}/bronze/ecom/shop_orders/_retired/write_id=00000001-"
    )
    main(f"last-run layered_build --lake {lake.root}".split())
    assert "|warehouse|shop_orders|1 " in capsys.readouterr().out


def test_commands_run_end_to_end_on_shared_lake(spark, lake, tmp_path):
    # Update order o4 (one product, payment of 99) from canceled to delivered.
    changes = {
        ORDER_CHANGES: [
            (1, 1, "2018-09-03", "o4", "c3", "delivered", "2017-01-05 11:00:00")
        ]
    }
    for spec, rows in (TABLES | changes).items():
        write_parquet(tmp_path / f"{spec.name}.parquet", spec, rows)
    for command in (
        "replicate",
        "load-day --day 2017-01-05",
        "sync --tables shop_orders",
    ):
        main(f"{command} --source {tmp_path} --lake {lake.root}".split())
    main(f"models --source lake:warehouse --lake {lake.root} --schema together".split())
    assert to_multiset(spark.table("together.sales_by_category")) == to_multiset(
        [INNER_JOIN_MART[0], ("2017-01", "home", 164.0, 4, 41.0)]
    )


@pytest.mark.parametrize(("key", "expected"), [(["--key", "id"], [1, 2]), ([], [2])])
def test_load_query_upserts_with_key_and_overwrites_without_key(
    spark, lake, database, key, expected
):
    database.table("visits").replace(
        create_dataframe(
            spark, "id int, seen string", [(1, "2017-01-01"), (2, "2017-01-02")]
        )
    )
    for visit_id in (1, 2, 2):
        sql = f'SELECT * FROM "visits" WHERE "id" = {visit_id}'
        main(
            [
                "load-query",
                "visits",
                database.url,
                "--sql",
                sql,
                "--times",
                "seen",
                "--lake",
                lake.root,
                *key,
            ]
        )
    assert to_multiset(
        lake.open("warehouse", "visits", "public").read()
    ) == to_multiset((n, datetime(2017, 1, n)) for n in expected)


def test_put_and_get_round_trip_across_file_formats(lake, tmp_path):
    write_lines(
        tmp_path / "csv" / "codes.csv",
        "code,name\r",
        '007,"a, b"\r',
        '008,""\r',
        "009,",
    )
    for input_format, output_format in (
        ("csv", "json"),
        ("json", "parquet"),
        ("parquet", None),
    ):
        main(
            f"put files/misc/codes --lake {lake.root} --folder {tmp_path / input_format} --format {input_format}".split()
        )
        assert to_multiset(lake.open("files", "codes", "misc").read()) == to_multiset(
            [("007", "a, b"), ("008", ""), ("009", None)]
        )
        if output_format:
            main(
                f"get files/misc/codes {tmp_path / output_format} --lake {lake.root} --format {output_format}".split()
            )


def test_validation_failure_exits_with_error_message(lake, folders):
    with pytest.raises(SystemExit, match="refused: .*sales_by_category"):
        main(
            f"models --folder {folders['awkward']} --lake {lake.root} --schema strictly --strict".split()
        )


def test_lists_queries_and_saves_query_output(spark, folders, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    main(
        f"query check_string_width --folder {folders['awkward']} --output {tmp_path / 'out'}".split()
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 16


def test_mart_rerun_overwrites_table(lake, folders):
    for dataset_name in ("awkward", "empty"):
        main(
            f"query sales_by_category --folder {folders[dataset_name]} --lake-root {lake.root}".split()
        )
        assert lake.open("gold", "sales_by_category").read().isEmpty() == (
            dataset_name == "empty"
        )
