"""Tests for column expressions, compared with plain Python results for the same inputs."""

from datetime import date, timedelta
from urllib.parse import quote_plus
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgermill.days import DayRange, filter_by_day_range
from ledgermill.functions import big_integers
from ledgermill.functions.amounts import amount_error_reason, safe_amount, strict_amount
from ledgermill.functions.text import fill_template, form_encode, row_id
from ledgermill.functions.times import (
    format_local_time,
    day_key,
    hour_start,
    utc_day,
    utc_hour,
)
from tests.support import assert_rows, at, make_dataframe, session_settings

VALID_AMOUNTS = {
    "12": 12.0,
    " -1.5 ": -1.5,
    "+.5": 0.5,
    "5.": 5.0,
    "2E6": 2e6,
    "5" + "0" * 38: 5e38,
}
INVALID_AMOUNTS = {
    "missing": [None, "", "   "],
    "malformed": [*"NaN Infinity 0x1f 1d 1,000 ١٢ . 1e".split(), "12\n", "\t1", "- 1"],
    "out_of_range": ["6" + "0" * 38, "-6e38", "9" * 78, "1e999"],
}


@pytest.mark.parametrize("ansi", [True, False])
def test_safe_amount_is_null_only_for_invalid_input(spark, ansi):
    expected = [(text, amount, None) for text, amount in VALID_AMOUNTS.items()]
    expected += [
        (text, None, reason)
        for reason, texts in INVALID_AMOUNTS.items()
        for text in texts
    ]
    df = make_dataframe(spark, "text string", [row[:1] for row in expected])
    text_col = col("text")
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_rows(
            df.select(text_col, safe_amount(text_col), amount_error_reason(text_col)),
            expected,
        )


@pytest.mark.parametrize("text", ["n/a", "", "6e38"])
def test_strict_amount_raises_on_invalid_input(spark, text):
    with pytest.raises(PySparkException, match="malformed or out-of-range amount"):
        make_dataframe(spark, "text string", [(text,)]).select(
            strict_amount(col("text"))
        ).collect()


_near_power_of_ten = st.builds(
    lambda n, offset: 10**n - offset, st.integers(1, 77), st.integers(-1, 1)
)
_term = st.tuples(
    st.sampled_from([1, -1]), st.integers(0, 10**78 - 1) | _near_power_of_ten
)


@given(st.lists(st.lists(_term, min_size=1, max_size=5), min_size=25, max_size=25))
def test_sums_of_78_digit_amounts_are_exact(spark, groups):
    groups += [
        [(1, 10**77), (-1, 10**77)],
        [(-1, 10**78 - 1)] * 300,
        [(1, 10**36 - 1)] * 300,
    ]
    rows = [
        (n, sign, str(magnitude))
        for n, terms in enumerate(groups)
        for sign, magnitude in terms
    ]
    limb_sums = [
        F.sum(limb * col("sign"))
        for limb in big_integers.split_into_limbs(col("digits"))
    ]
    grouped = make_dataframe(spark, "n int, sign int, digits string", rows).groupBy("n")
    expected = enumerate(
        str(sum(sign * magnitude for sign, magnitude in terms)) for terms in groups
    )
    assert_rows(grouped.agg(big_integers.limbs_to_string(limb_sums)), expected)


def test_time_functions_ignore_session_time_zone(spark):
    texts = ["2023-12-17", "2023-12-17 23:59:59.999999", "1969-12-31 23:59:59.5"]
    timestamps = [*map(at, texts), at("2023-03-12 02:30"), at("1979-07-01 16:00")]
    result_df = make_dataframe(spark, "t timestamp", zip(timestamps)).select(
        utc_day("t"),
        utc_hour("t"),
        hour_start("t"),
        day_key("t"),
        format_local_time("t"),
        format_local_time("t", "Asia/Hong_Kong"),
    )
    expected = [
        (
            t.date(),
            t.hour,
            t.replace(minute=0, second=0, microsecond=0),
            f"{t:%Y%m%d}",
            f"{t:%F %T}",
            f"{t.astimezone(ZoneInfo('Asia/Hong_Kong')):%F %T}",
        )
        for t in timestamps
    ]
    assert_rows(result_df, expected)


@given(st.lists(st.text(), max_size=30))
def test_form_encode_matches_quote_plus(spark, texts):
    texts += ["".join(map(chr, range(128))), "%7E~*%2A"]
    encoded_df = make_dataframe(spark, "text string", zip(texts)).select(
        "text", form_encode("text")
    )
    assert_rows(encoded_df, [(text, quote_plus(text)) for text in texts])


def test_fill_template_renders_nulls_and_does_not_expand_values(spark):
    df = make_dataframe(spark, "a string, b int", [("{b}", None)])
    rendered_col = fill_template("{{{a}}} and {b}", {"a": col("a"), "b": col("b")})
    assert_rows(df.select(rendered_col), [("{{b}} and None",)])
    with pytest.raises(ValueError, match="'c'"):
        fill_template("{c}", {})


def test_row_ids_are_unique_and_end_with_content_hash(spark):
    df = spark.range(200).select((col("id") % 10).alias("content"))
    rows = df.select("content", row_id("content")).collect()
    assert len({key for _, key in rows}) == 200
    assert len({(content, key[-12:]) for content, key in rows}) == 10
    assert len({key[-12:] for _, key in rows}) == 10


@pytest.mark.parametrize(
    "bounds",
    [
        ("2023-12-18", "2023-12-17"),
        ("20231217",),
        ("2023-02-30",),
        ("2023-12-17' OR 1=1",),
        ("",),
    ],
)
def test_day_range_rejects_invalid_bounds(bounds):
    with pytest.raises(ValueError):
        DayRange.parse(*bounds)


def test_day_range_filter_keeps_full_days_within_bounds(spark):
    one_us = timedelta(microseconds=1)
    in_range = [at("2023-12-17"), at("2023-12-19") - one_us]
    after_range = [at("2023-12-19")]
    df = make_dataframe(
        spark, "t timestamp", zip([None, in_range[0] - one_us, *in_range, *after_range])
    )
    assert_rows(
        filter_by_day_range(df, "t", DayRange.parse("2023-12-17", "2023-12-18")),
        zip(in_range),
    )
    for end_date in (None, date.max):
        assert_rows(
            filter_by_day_range(df, "t", DayRange(date(2023, 12, 17), end_date)),
            zip(in_range + after_range),
        )
