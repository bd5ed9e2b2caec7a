from datetime import date, datetime

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from tallyhouse.functions.bands import BILL_BANDS, Bands
from tallyhouse.functions.money import safe_divide, round_to_cents
from tallyhouse.functions.text import quoted, string_literal
from tallyhouse.functions.times import (
    day_of,
    month_label,
    parse_time,
    parse_time_strict,
    within_days,
)
from tests.awkward import INVALID_TIMESTAMPS
from tests.support import create_dataframe, settings

PARSEABLE_TIMESTAMPS = {
    "2017-10-02": datetime(2017, 10, 2),
    "2016-02-29 23:59:59": datetime(2016, 2, 29, 23, 59, 59),
    "2017-10-15 00:30:00": datetime(2017, 10, 15, 0, 30),
    "1582-10-10 10:00:00": datetime(1582, 10, 10, 10),
    "0001-01-01 00:00:00": datetime(1, 1, 1),
    "9999-12-31 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
}


def evaluate(spark, data_type, values, expression):
    df = create_dataframe(spark, f"x {data_type}", [(value,) for value in values])
    return df.select(expression).toArrow().column(0).to_pylist()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_time_accepts_only_valid_timestamps_in_default_formats(spark, ansi):
    invalid_inputs = [None, "", *INVALID_TIMESTAMPS]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate(
            spark, "string", [*PARSEABLE_TIMESTAMPS, *invalid_inputs], parse_time("x")
        )
    assert parsed == [*PARSEABLE_TIMESTAMPS.values(), *[None] * len(invalid_inputs)]


def test_parse_time_accepts_custom_format(spark):
    inputs = ["31/01/2018 10:15", "31/02/2018 10:15", "2018-01-31", None]
    parsed = evaluate(spark, "string", inputs, parse_time("x", "dd/MM/yyyy HH:mm"))
    assert parsed == [datetime(2018, 1, 31, 10, 15), None, None, None]


def test_parse_time_strict_allows_missing_values_and_reports_invalid_value(spark):
    parsed = evaluate(spark, "string", ["", None, "2017-10-02"], parse_time_strict("x"))
    assert parsed == [None, None, datetime(2017, 10, 2)]
    with pytest.raises(PySparkException, match="unreadable time in x: soon"):
        evaluate(spark, "string", ["2017-10-02", "soon"], parse_time_strict("x"))


def test_day_and_month_handle_date_skipped_by_session_timezone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        assert evaluate(spark, "string", ["1994-12-31 12:00:00"], day_of("x")) == [
            date(1994, 12, 31)
        ]
        dates = [date(1994, 12, 31), date(7, 3, 1), None]
        assert evaluate(spark, "date", dates, month_label("x")) == [
            "1994-12",
            "0007-03",
            None,
        ]


def test_within_days_includes_start_of_day_and_excludes_next_midnight(spark):
    included = ["2017-11-24", "2017-11-24 00:00:00", "2017-11-24 23:59:59"]
    excluded = [
        "2017-11-23 23:59:59",
        "2017-11-25",
        "2017-11-24 10:61:00",
        "2017-11-24 ",
        None,
    ]
    actual = evaluate(
        spark,
        "string",
        included + excluded,
        within_days("x", date(2017, 11, 24), date(2017, 11, 24)),
    )
    assert actual == [True] * 3 + [False] * 5


def test_round_to_cents_matches_numpy(spark):
    rounded = evaluate(
        spark, "double", [0.125, 0.545, 1.005, 1.015, None], round_to_cents("x")
    )
    assert rounded == [0.12, 0.55, 1.0, 1.01, None]
    midpoints = np.arange(-2000, 2000) / 100 + 0.005
    assert (
        evaluate(spark, "double", midpoints.tolist(), round_to_cents("x"))
        == np.round(midpoints, 2).tolist()
    )


def test_safe_divide_uses_true_division_and_returns_null_for_zero_divisor(spark):
    df = create_dataframe(spark, "a int, b int", [(7, 2), (1, 0), (None, 1)])
    assert [value for (value,) in df.select(safe_divide("a", "b")).collect()] == [
        3.5,
        None,
        None,
    ]


def test_bill_bands_include_lower_bound_and_default_to_band_a(spark):
    labels = evaluate(
        spark,
        "int",
        [0, 99, 100, 199, 200, 299, 300, -1, None],
        BILL_BANDS.classify("x"),
    )
    assert "".join(labels) == "DDCCBBAAA"


@pytest.mark.parametrize(
    ("bounds", "labels"), [((0, 1), ()), ((0, 1), ("a", "b")), ((1, 1), ("a",))]
)
def test_bands_reject_invalid_bounds_or_labels(bounds, labels):
    with pytest.raises(ValueError):
        Bands(bounds, labels, "rest")


def test_quoting_escapes_special_characters_in_identifiers_and_literals(spark):
    text = 'it\'s `a` \\ "b".c\n'
    assert spark.range(1).select(
        expr(f"{string_literal(text)} AS {quoted(text)}")
    ).first().asDict() == {text: text}
