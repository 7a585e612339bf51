"""Column helpers, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vaxlake.functions.dates import parse_date, utc_midnight_seconds
from vaxlake.functions.lists import clean_list, list_size, split_list
from vaxlake.functions.predicates import eligible, outside_prefix


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", old)


def test_parse_date_is_strict_and_never_fails(spark, ansi):
    raw = ["2021-01-05", "2021-1-5", "2021-02-30", "2021-02-29", "2020-02-29", " 2021-01-05", "2021-01-05 ",
           "31.05.2021", "2021/01/05", "", "n/a", None, "2021-01-05T00:00"]
    df = spark.createDataFrame([(r,) for r in raw], "s string")
    got = dict((r["s"], r["d"]) for r in df.select("s", parse_date("s").alias("d")).collect())
    assert got["2021-01-05"] == dt.date(2021, 1, 5)
    assert got["2020-02-29"] == dt.date(2020, 2, 29)
    assert all(v is None for k, v in got.items() if k not in ("2021-01-05", "2020-02-29"))


def test_split_keeps_every_piece(spark, ansi):
    df = spark.createDataFrame([("A, B,",), ("A",), ("",), (None,), ("a/b,c",), (",,",)], "s string")
    got = [tuple(r) for r in df.select(split_list("s"), list_size(split_list("s"))).collect()]
    assert got == [
        (["A", " B", ""], 3),
        (["A"], 1),
        ([""], 1),
        (None, None),
        (["a/b", "c"], 2),
        (["", "", ""], 3),
    ]


def test_split_with_a_regex_character_as_separator(spark):
    df = spark.createDataFrame([("a|b||c",)], "s string")
    assert df.select(split_list("s", "|")).first()[0] == ["a", "b", "", "c"]


def test_clean_list(spark, ansi):
    # A no-break space and an em space must be trimmed like ordinary blanks.
    df = spark.createDataFrame(
        [(" B, A,B ,, a,\u00a0A\u2003",), (None,), (" , ,",), ("X",)], "s string"
    )
    got = [tuple(r) for r in df.select(clean_list("s"), list_size(clean_list("s"))).collect()]
    assert got == [(["B", "A", "a"], 3), (None, None), ([], 0), (["X"], 1)]


def test_prefix_filter_is_case_sensitive_and_drops_null(spark):
    codes = ["OWID_X", "OWIDX", "owid_x", " OWID_X", "AAA", None]
    df = spark.createDataFrame([(c, 1) for c in codes], "iso_code string, total_vaccinations long")
    kept = [r[0] for r in df.where(outside_prefix("iso_code")).collect()]
    assert kept == ["owid_x", " OWID_X", "AAA"]
    df2 = spark.createDataFrame([("AAA", None), ("AAA", 5), (None, 5)], "iso_code string, total_vaccinations long")
    assert df2.where(eligible()).count() == 1
    assert df2.where(~eligible()).count() == 2


def test_utc_midnight_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/Sao_Paulo", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            v = spark.range(1).select(utc_midnight_seconds(F.lit(dt.date(2021, 1, 2)))).first()[0]
            assert v == 1609545600
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_dates_need_exactly_the_pattern(spark):
    texts = ["2021-01-05", "-2021-01-05", "+12021-01-05", "12021-01-05", "2021-1-05", "2021-02-30", "2021-01-05\n", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_date("t")).collect()]
    assert [d.isoformat() if d else None for d in got] == ["2021-01-05"] + [None] * 7
