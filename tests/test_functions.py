"""Tests for column expressions against hand-computed expected values."""

from __future__ import annotations

import math
from contextlib import suppress
from datetime import date, datetime
from random import Random

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import lit

from parcelstar.functions.geo import EARTH_RADIUS_KM, great_circle_km
from parcelstar.functions.money import money_sum
from parcelstar.functions.times import (
    hours_between,
    parse_timestamp,
    utc_date,
    utc_hour,
    utc_instant,
)
from parcelstar.operators.relational import create_small_dataframe
from tests.marketplace import UNREADABLE_TIMES
from tests.support import collect_sorted_rows, settings, utc


def evaluate(
    spark, expression: Column, values: list, data_type: str = "string"
) -> list:
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [result for (result,) in df.select(expression).collect()]


def test_parse_timestamp_accepts_only_valid_values_in_exact_format(spark):
    texts = ["2016-02-29 23:59:59", None, "2018-03-01 10:00:00\n", *UNREADABLE_TIMES]
    valid_result, *invalid_results = evaluate(spark, parse_timestamp("value"), texts)
    assert valid_result == datetime(2016, 2, 29, 23, 59, 59)
    assert set(invalid_results) == {None}


def test_parse_timestamp_matches_python_on_fuzzed_input(spark):
    rng, texts = Random(4), []
    for _ in range(5_000):
        chars = list("2016-02-28 19:59:50")
        for index in rng.sample(range(len(chars)), 2):
            chars[index] = rng.choice([*"0123456789" * 3, *" -:.TZ+\n٣", ""])
        texts.append("".join(chars))

    def parse_strict(text: str) -> datetime | None:
        with suppress(ValueError):
            parsed = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
            if parsed.isoformat(" ") == text:
                return parsed
        return None

    assert evaluate(spark, parse_timestamp("value"), texts) == list(
        map(parse_strict, texts)
    )


@pytest.mark.parametrize("zone", ["America/Sao_Paulo", "Asia/Kathmandu"])
def test_timestamp_functions_ignore_session_time_zone(spark, zone):
    # 00:30 on this date falls in a daylight saving time gap in America/Sao_Paulo.
    dst_gap_time, noon = (
        parse_timestamp(lit(text))
        for text in ("2017-10-15 00:30:00", "2017-10-15 12:00:00")
    )
    instant = utc_instant(dst_gap_time)
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        result_df = spark.range(1).select(
            instant,
            utc_hour(instant),
            utc_date(instant),
            hours_between(dst_gap_time, noon),
        )
        assert collect_sorted_rows(result_df) == [
            (utc("2017-10-15 00:30"), utc("2017-10-15"), date(2017, 10, 15), 11.5)
        ]


def test_money_sum_is_exact_to_the_cent(spark):
    amounts_df = spark.range(1_000).select(
        lit(0.1).alias("dime"), lit(None).alias("nothing")
    )
    assert collect_sorted_rows(
        amounts_df.agg(money_sum("dime"), money_sum("nothing"))
    ) == [(100.0, None)]


def test_great_circle_distances(spark):
    point_pairs = [
        (5.0, 5.0, 5.0, 5.0),
        (0.0, 0.0, 0.0, 90.0),
        (10.0, 20.0, -10.0, -160.0),
    ]
    df = create_small_dataframe(
        spark,
        [*point_pairs, (0.0, None, 1.0, 1.0)],
        "a double, b double, c double, d double",
    )
    half_circumference = math.pi * EARTH_RADIUS_KM
    distances = [
        km for (km,) in df.select(great_circle_km("a", "b", "c", "d")).collect()
    ]
    assert distances == pytest.approx(
        [0, half_circumference / 2, half_circumference, None]
    )
