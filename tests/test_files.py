"""Loading CSV exports and JSON documents. All files, and the damage in them, are made up for the tests."""

import csv
import io
import random
from datetime import datetime
from decimal import Decimal

import pytest

from tallyhouse.errors import LoadError
from tallyhouse.plans import bulk_load
from tallyhouse.sources import exports
from tallyhouse.sources.documents import PROFILE_SCHEMA, parse_documents
from tallyhouse.tables import BASE_TABLES, ITEMS, PAYMENTS
from tallyhouse.workspace import materialize
from tests.support import to_multiset, create_dataframe, settings, write_lines

ALL_FILES = [bulk_load.export_name(spec) for spec in BASE_TABLES]

PAYMENT_LINES = {
    'o1,1,"a ""b"", c\\",007,-1.5\r': "loaded",
    "o1,01,voucher,1,2": "duplicate",
    "o1 ,1,,,": "loaded",
    f"o2,1,{'😀' * 17},1,1": "too_wide",
    f"o2,1,{'😀' * 16},2147483647,9999999999999999.99": "loaded",
    f'"",1,{"x" * 5000},1,1': "null_key",
    "o3,,voucher,1,1": "null_key",
    **dict.fromkeys(
        ["", "\r", "o4,1,voucher,1", "o4,1,voucher,1,1,", ",x,voucher,1,1"], "malformed"
    ),
    **dict.fromkeys(
        ['o4,1,"voucher,1,1', 'o4,1,"vou"cher,1,1', 'o4,1,vou"cher,1,1'], "malformed"
    ),
    **{
        f"o4,{number},voucher,1,1": "malformed"
        for number in ["+1", " 1", "1.0", "2147483648", "١", "-"]
    },
    **{
        f"o4,1,voucher,1,{amount}": "malformed"
        for amount in ["1.234", "1.", ".5", "1e2", "1\r\r", "1" + "0" * 16]
    },
}


def test_load_assigns_first_matching_outcome_and_is_idempotent(lake, tmp_path):
    landing_dir = tmp_path / "drop"
    write_lines(
        landing_dir / "a" / "order_payments.csv", "\ufeffheader", *PAYMENT_LINES
    )
    write_lines(
        landing_dir / "a" / "products.csv",
        "header",
        "p1,first,,,,,,,",
        f"p2,{'c' * 65},,,,,,,",
    )
    write_lines(landing_dir / "a-2" / "products.csv", "header", "p1,second,,,,,,,")
    write_lines(landing_dir / "b" / "shop_orders.csv", "", "o1,,,not a time,,,,")
    write_lines(
        landing_dir / "a" / "order_items.csv",
        "header",
        "o1,1,p1,s1,,,",
        "o1,2,p2,s1,,,",
        *["o9,1,p1,s1,,,"] * 2,
    )
    write_lines(landing_dir / "a" / "notes.csv", "header", "not,a,table")
    for _ in range(2):
        report_df = bulk_load.load_exports(
            lake,
            str(landing_dir),
            [*ALL_FILES, "notes.csv"],
            load_time=datetime(2018, 9, 3),
        )

    outcomes = list(PAYMENT_LINES.values())
    expected = [
        ("order_payments", outcome, outcomes.count(outcome))
        for outcome in set(outcomes)
    ]
    expected += [
        ("products", outcome, 1) for outcome in ("loaded", "too_wide", "duplicate")
    ]
    expected += [
        ("shop_orders", "loaded", 1),
        ("order_items", "loaded", 1),
        ("order_items", "orphan", 3),
    ]
    assert to_multiset(report_df) == to_multiset(expected)
    rejected_df = (
        lake.dataset("rejected", PAYMENTS.name)
        .read()
        .select("folder", "line_no", "line_text", "outcome")
    )
    assert to_multiset(rejected_df) == to_multiset(
        ("a", n, line.removesuffix("\r"), outcome)
        for n, (line, outcome) in enumerate(PAYMENT_LINES.items(), 2)
        if outcome != "loaded"
    )
    assert ("o1", 1, 'a "b", c\\', 7, Decimal("-1.5")) in to_multiset(
        lake.layer("source").read(PAYMENTS)
    )
    assert (
        lake.dataset("source", "products").read().first().product_category_name
        == "first"
    )
    assert lake.layer("source").read(ITEMS).first()[-2:] == (datetime(2018, 9, 3),) * 2


def test_line_numbers_are_correct_across_input_splits_and_part_files(spark, tmp_path):
    write_lines(tmp_path / "drop 1+%" / "big.csv", *map(str, range(1, 3001)))
    write_lines(tmp_path / "b" / "big.csv" / "part-0", "1", "2")
    write_lines(tmp_path / "b" / "big.csv" / "part-1", "1")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines_df = materialize(exports.read_lines(spark, str(tmp_path), ["big.csv"]))
    line_counts_df = (
        exports.with_line_numbers(lines_df).groupBy("folder").agg({"*": "count"})
    )
    assert lines_df.select("split_start").distinct().count() > 10
    assert (
        exports.with_line_numbers(lines_df)
        .filter("string(line_no) <> line_text")
        .isEmpty()
    )
    assert dict(line_counts_df.collect()) == {"drop 1+%": 3000, "b": 3}


def test_load_seed_uses_header_names_and_preserves_text(lake, tmp_path):
    rng, fragments = random.Random(2), [
        '"',
        '""',
        ",",
        "\\",
        " ",
        "\t",
        "#",
        "a",
        "É",
        "😀",
        "'",
        "null",
    ]
    rows = [
        tuple("".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(2))
        for _ in range(3000)
    ]
    rows.append(('"x' * 3000, "long"))
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows[:1500])
    csv.writer(buffer, quoting=csv.QUOTE_ALL).writerows(rows[1500:])
    write_lines(
        tmp_path / "category_translation.csv",
        "\ufeffname,english\r",
        "one field\r",
        buffer.getvalue()[:-2],
    )
    seed_df = bulk_load.load_seed(lake, str(tmp_path))
    actual = to_multiset(seed_df)
    expected = to_multiset((name or None, english or None) for name, english in rows)
    assert seed_df.columns == ["name", "english"]
    assert not list(expected - actual)[:5] + list(actual - expected)[:5]


def test_load_seed_rejects_invalid_header(lake, tmp_path):
    write_lines(tmp_path / "category_translation.csv", "name;english", "casa,home")
    with pytest.raises(LoadError, match="header"):
        bulk_load.load_seed(lake, str(tmp_path))


def test_load_undeclared_seed_infers_schema(lake, tmp_path):
    write_lines(
        tmp_path / "rates.csv", "\ufeffstate,days,rate\r", '"a ""b""",2,0.5\r', "c,,1"
    )
    seed_df = bulk_load.load_undeclared_seed(lake, str(tmp_path), "rates")
    assert seed_df.dtypes == [("state", "string"), ("days", "int"), ("rate", "double")]
    assert to_multiset(seed_df) == to_multiset([('a "b"', 2, 0.5), ("c", None, 1.0)])


def test_load_unchecked_preserves_exported_audit_values(lake, tmp_path):
    write_lines(
        tmp_path / "drop" / "order_items.csv",
        "header",
        *[",1,p1,s1,soon,,,2017-01-01 10:00:00.5,"] * 2,
    )
    loaded_df = bulk_load.load_unchecked(
        lake, str(tmp_path / "drop"), ITEMS, audited=True
    )
    assert to_multiset(loaded_df.select(*ITEMS.audit_columns)) == to_multiset(
        [(datetime(2017, 1, 1, 10, 0, 0, 500000), None)] * 2
    )


def test_parse_documents_requires_single_json_object_matching_schema(spark):
    valid_bodies = [
        " {}\n",
        '{"Age": "ignored", "nickname": [1], "age": -3}',
        '{"address": {"city": null, "extra": 1}, "children": [null, ""], "phone_numbers": [null, {}]}',
        '{"first_name": null, "is_alive": null, "address": null, "children": null}',
    ]
    malformed_bodies = [
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[{}]",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'age': 1}",
    ]
    malformed_bodies += [
        '{"a": 1,}',
        '{"a": NaN}',
        '{"age": 01}',
        '{"spouse": "line\nbreak"}',
    ]
    type_mismatches = [
        '"age": "7"',
        '"age": 7.5',
        '"age": ""',
        '"age": 9223372036854775808',
        '"is_alive": 1',
        '"spouse": 7',
    ]
    type_mismatches += [
        '"spouse": {}',
        '"address": ""',
        '"address": []',
        '"address": {"postal_code": 123}',
    ]
    type_mismatches += [
        '"children": "Ann"',
        '"children": [true]',
        '"phone_numbers": ["1"]',
        '"phone_numbers": [{"number": 1}]',
    ]
    type_mismatches += ['"phone_numbers": {}']
    bodies = [
        *valid_bodies,
        *malformed_bodies,
        *("{" + field + "}" for field in type_mismatches),
        None,
    ]
    parsed_df = parse_documents(
        create_dataframe(spark, "body string", [(body,) for body in bodies]),
        PROFILE_SCHEMA,
    )
    assert to_multiset(
        parsed_df.filter("problem IS NULL").select("body")
    ) == to_multiset((body,) for body in valid_bodies)
