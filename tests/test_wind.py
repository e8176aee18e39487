import math

import pytest

from civicgrid.operators import readings, sheets
from tests.support import assert_rows, make_dataframe, parse_utc

WIND_SERIES_SCHEMA = (
    "station string, date_time timestamp, direction double, speed double"
)


def at(time_str: str):
    return parse_utc(f"2024-01-01 {time_str}")


@pytest.fixture(scope="module")
def workbook(spark):
    return make_dataframe(
        spark,
        [
            ("a", 2, ["1/1/2024 9:00", "1", "1"]),
            ("a", 3, ["Date & Time", " Öst ", "Öst", " ", "Blank", "Hill"]),
            ("a", 4, ["", "°", "m/s"]),
            ("a", 5, ["1/1/2024 1:00", "10", " 2.5 ", "9", "9", "3,4", "1e999"]),
            ("a", 6, ["31/12/2023 24:00", "20"]),
            ("a", 7, []),
            ("b", 3, ["Date & Time", "öst", None, "East", "Far Öst"]),
            ("b", 4, ["01/01/2024 01:00", "NoData", "7", None, "8"]),
            ("no header", 4, ["1/1/2024 1:00", "1", "1"]),
        ],
        "wind_sheets",
    )


def test_deduplication_keeps_latest_sheet_values_including_nulls(workbook):
    deduplicated_df = sheets.deduplicate_readings(
        sheets.parse_sheet_readings(workbook, sheets.detect_station_layouts(workbook))
    )
    expected = [
        ("ÖST", at("00:00"), 20.0, None),
        ("ÖST", at("01:00"), None, 7.0),
        ("HILL", at("00:00"), None, None),
        ("HILL", at("01:00"), None, None),
        ("EAST", at("01:00"), None, 8.0),
    ]
    assert_rows(deduplicated_df.drop(*sheets.SHEET_ORDER), expected)


def test_station_layout_requires_exactly_two_columns_in_any_position(workbook):
    readings_df = sheets.parse_sheet_readings(
        workbook, sheets.find_station_layout(workbook, "ÖST")
    )
    expected = [("a", 5, 10.0, 2.5), ("a", 6, 20.0, None), ("b", 4, None, 8.0)]
    assert_rows(
        readings_df.select("sheet_name", "row_no", *sheets.WIND_COLUMNS), expected
    )
    assert sheets.find_station_layout(workbook, "hill").isEmpty()


def test_resample_computes_arithmetic_and_circular_means(spark):
    series = [
        ("s", at("00:00"), 350.0, 1.0),
        ("s", at("05:59"), 10.0, math.nan),
        ("s", at("06:00"), 90.0, None),
        ("s", at("07:00"), 270.0, None),
        ("s", at("12:00"), None, None),
    ]
    means_df = readings.resample(
        make_dataframe(spark, series, WIND_SERIES_SCHEMA),
        6,
        circular={"c": "direction"},
    )
    expected = [
        (at("00:00"), 2, 180.0, 1.0, 0.0),
        (at("06:00"), 2, 180.0, None, None),
        (at("12:00"), 1, None, None, None),
    ]
    assert_rows(means_df, expected)


@pytest.fixture(params=[1, 3, readings.BLOCK_HOURS])
def any_block_length(request, monkeypatch):
    monkeypatch.setattr(readings, "BLOCK_HOURS", request.param)


def test_asof_join_excludes_future_and_stale_readings(spark, any_block_length):
    series = [
        ("s", at("01:00"), 1, 1),
        ("s", at("01:30"), 2, 2),
        ("t", at("00:00"), 9, 9),
    ]
    speeds = {
        "00:59:59": None,
        "01:00": 1.0,
        "01:29:59": 1.0,
        "07:30": 2.0,
        "07:30:01": None,
    }
    expected = [("s", at(time_str), speed) for time_str, speed in speeds.items()]
    expected += [("s", None, None), (None, at("02:00"), None)]
    events_df = make_dataframe(
        spark, [row[:2] for row in expected], "station string, t timestamp"
    )
    joined_df = readings.join_asof(
        events_df,
        make_dataframe(spark, series, WIND_SERIES_SCHEMA),
        "t",
        6,
        ["station"],
    )
    assert_rows(joined_df.select("station", "t", "speed"), expected)


def test_outages_merge_consecutive_missing_and_incomplete_hours(
    spark, any_block_length
):
    speeds = {
        "00:00": None,
        "01:00": 1.0,
        "03:00": None,
        "04:30": 1.0,
        "05:00": 1.0,
        "06:00": 1.0,
    }
    series = [
        ("s", at(time_str), 1.0, speed)
        for time_str, speed in (speeds | {"08:00": None}).items()
    ]
    outages_df = readings.find_outages(
        make_dataframe(spark, series, WIND_SERIES_SCHEMA),
        ["direction", "speed"],
        ["station"],
    )
    expected = [
        ("s", at("00:00"), at("00:00"), 1, 0),
        ("s", at("02:00"), at("04:00"), 3, 2),
        ("s", at("07:00"), at("08:00"), 2, 1),
    ]
    assert_rows(outages_df, expected)
