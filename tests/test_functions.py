import datetime as dt

import pytest

from cityvoice.functions import (
    decode_labels,
    keyword_logits,
    parse_coords,
    parse_label_set,
    parse_list_literal,
    parse_wall_clock,
    strip_admin_word,
    threshold_labels,
)


@pytest.mark.parametrize("tz", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_wall_clock_drops_offset_in_any_zone(spark, tz):
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.createDataFrame(
            [("2024-01-01 10:00:00+07",), ("2024-01-01 10:00:00.123456",), ("junk",), (None,), ("2024-01-01",)], "s string"
        )
        got = [r[0] for r in df.select(parse_wall_clock("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 10, 0, 0, 123456), None, None, None]


def test_coords_longitude_first(spark):
    df = spark.createDataFrame([("100.5,13.7",), ("100.5",), ("n/a",), (" 100.5, 13.7",), (None,)], "c string")
    lon, lat = parse_coords("c")
    got = [tuple(r) for r in df.select(lon, lat).collect()]
    assert got == [(100.5, 13.7), (100.5, None), (None, None), (100.5, 13.7), (None, None)]


def test_label_sets(spark):
    df = spark.createDataFrame([("{a, b,,a}",), ("{}",), ("a,b",), (None,), (" {x} ",)], "t string")
    got = [r[0] for r in df.select(parse_label_set("t")).collect()]
    assert got == [["a", "b", "a"], [], [], None, ["x"]]


def test_strip_admin_word(spark):
    df = spark.createDataFrame([("เขตบางรัก ",), ("  แขวงเขตหนึ่ง",)], "t string")
    got = [r[0] for r in df.select(strip_admin_word("t", "เขต")).collect()]
    assert got == ["บางรัก", "แขวงหนึ่ง"]


def test_threshold_and_decode(spark):
    df = spark.createDataFrame([([-1.0, 0.0, 2.0],), ([-1.0],), ([],), (None,)], "l array<float>")
    got = [r[0] for r in df.select(threshold_labels("l")).collect()]
    assert got == [[1.0, 2.0], [], [], None]
    idx = spark.createDataFrame([([0.0, 5.0],)], "i array<float>")
    assert idx.select(decode_labels("i", ["a", "b"])).first()[0] == ["a"]


def test_keyword_logits_native_matches_counts(spark):
    df = spark.createDataFrame([("aaaab",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(keyword_logits("t", ["aa", "b"])).collect()]
    assert got == [[1.0, 0.0], [-1.0, -1.0], [-1.0, -1.0]]


def test_list_literals(spark):
    # made-up list texts with both quote styles and an escape
    df = spark.createDataFrame([("['a', \"b's\"]",), ("[]",), ("not a list",), (None,), ("['x\\\\ny']",)], "t string")
    got = [r[0] for r in df.select(parse_list_literal("t")).collect()]
    assert got == [["a", "b's"], [], None, None, ["x\\ny"]]


def test_only_plain_numbers_and_times(spark):
    """Spellings that a cast alone would accept."""
    rows = [("100.5d,0x1p3",), ("NaN,Infinity",), ("1e2,-.5",), ("5.,+7",), ("1\n,2",)]
    lon, lat = parse_coords("c")
    got = [tuple(r) for r in spark.createDataFrame(rows, "c string").select(lon, lat).collect()]
    assert got == [(None, None), (None, None), (100.0, -0.5), (5.0, 7.0), (None, 2.0)]
    times = spark.createDataFrame([("2024-01-01 10:00:00\n",), ("2024-01-01 10:00:00+07\n",), ("2024-01-01 10:00:00+07",)], "s string")
    assert [r[0] for r in times.select(parse_wall_clock("s")).collect()] == [None, None, dt.datetime(2024, 1, 1, 10)]
