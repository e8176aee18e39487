import hashlib
import hmac
import math

import pytest
from pyspark.sql import functions as F

from civicgrid.functions import cell_ids, numbers, pseudonyms, sphere, text, times
from tests.support import make_dataframe, rows, parse_utc

VALUE = "value"


def apply(spark, function, data_type, values):
    """Apply a column function to each value and return the results in input order."""
    df = make_dataframe(spark, enumerate(values), f"n int, {VALUE} {data_type}")
    return [
        result for _, result in sorted(rows(df.select("n", function(F.col(VALUE)))))
    ]


def check(spark, function, data_type, cases):
    assert dict(zip(cases, apply(spark, function, data_type, cases))) == cases


def test_finite_replaces_nan_and_infinities_with_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert apply(spark, numbers.finite, "double", values) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_parse_decimal_accepts_only_decimal_strings(spark):
    valid = {" 2.50 ": 2.5, "-3": -3.0, "+.5": 0.5, "7.": 7.0, "1e3": 1000.0}
    invalid = dict.fromkeys(
        ["NaN", "Infinity", "3,4", "<0.3", "1d", "0x10", "1\n", "", None]
    )
    check(spark, numbers.parse_decimal, "string", valid | invalid)


def test_round_to_multiple_rounds_half_to_even(spark):
    cases = {250.0: 0, 750.0: 1000, 250.001: 500, -250.0: 0, -251.0: -500, None: None}
    check(spark, lambda value: numbers.round_to_multiple(value, 500), "double", cases)


def test_buckets_are_left_closed_and_last_includes_upper_bound(spark):
    cases = {0: 1, 19: 1, 20: 2, 100: 3, 4000: 3, 4001: None, -1: None, None: None}
    check(
        spark, lambda value: numbers.bucketize(value, (0, 20, 100, 4000)), "int", cases
    )


def test_floors_timestamps_to_six_hour_intervals(spark):
    cases = {
        parse_utc("2020-12-04 07:17:13"): parse_utc("2020-12-04 06:00"),
        parse_utc("2020-09-25 12:00:00"): parse_utc("2020-09-25 12:00"),
        parse_utc("1969-12-31 23:59:59"): parse_utc("1969-12-31 18:00"),
        None: None,
    }
    check(spark, lambda timestamp: times.floor_hours(timestamp, 6), "timestamp", cases)


def test_date_month_and_quarter_use_utc(spark):
    quarter_end = [parse_utc("2024-03-31 23:59:59")]
    assert apply(spark, times.utc_date, "timestamp", quarter_end) == [
        quarter_end[0].date()
    ]
    assert apply(spark, times.utc_month, "timestamp", quarter_end) == ["2024-03"]
    assert apply(spark, times.utc_quarter, "timestamp", quarter_end) == ["2024-Q1"]


def test_durations_round_half_to_even(spark):
    def round_to_hours(seconds):
        return times.rounded_hours_between(
            *map(F.timestamp_seconds, (F.lit(0), seconds))
        )

    check(
        spark,
        round_to_hours,
        "int",
        {1800: 0, 5400: 2, 9000: 2, 9001: 3, -600: 0, -5400: -2, None: None},
    )


def test_parses_day_first_timestamps(spark):
    valid = {
        "01/02/2024 03:04": parse_utc("2024-02-01 03:04"),
        " 1/2/2024 3:4 ": parse_utc("2024-02-01 03:04"),
        "31/12/2024 24:00": parse_utc("2025-01-01 00:00"),
        "29/02/2024 00:00": parse_utc("2024-02-29 00:00"),
    }
    invalid = [
        "31/2/2024 0:00",
        "30/2/2024 24:00",
        "1/1/2024 24:01",
        "1/1/2024 9:60",
        "1/1/24 1:00",
    ]
    cases = valid | dict.fromkeys([*invalid, "1/1/2024", "Remarks", "", None])
    check(
        spark,
        lambda t: times.timestamp_from_parts(times.parse_day_first_parts(t)),
        "string",
        cases,
    )


def test_parses_day_first_timestamps_in_local_timezone(spark):
    def parse(value):
        return times.timestamp_from_parts(
            times.parse_day_first_parts(value), "Africa/Johannesburg"
        )

    check(spark, parse, "string", {"1/1/2024 1:00": parse_utc("2023-12-31 23:00")})


def test_parses_iso_timestamps(spark):
    valid = {
        "2024-01-31 07:00:00": parse_utc("2024-01-31 07:00"),
        "2024-01-31T07:00:00Z": parse_utc("2024-01-31 07:00"),
        "2024-01-31 07:00:00+02:00": parse_utc("2024-01-31 05:00"),
        "2024-01-31 07:00:00-00:30": parse_utc("2024-01-31 07:30"),
    }
    invalid = [
        "2024-02-30 07:00:00",
        "2024-01-31 24:00:00",
        "2024-01-31 07:00:60",
        "2024-01-31",
    ]
    check(spark, times.parse_iso, "string", valid | dict.fromkeys([*invalid, None]))


def test_snake_case(spark):
    cases = {
        "Date & Time": "date_time",
        "Östovwold Park": "ostovwold_park",
        "Café St John's": "cafe_st_johns",
        " 10 m/s ": "x10_m_s",
        "°": "x",
        None: "x",
    }
    check(spark, text.snake_case, "string", cases)


def test_abbreviations_apply_in_order_and_match_substrings(spark):
    rules = (("AND", "&"), ("MANAGEMENT", "MAN"))
    cases = {"PARKLAND MANAGEMENT": "PARKL& MAN", "land": "land", None: None}
    check(spark, lambda label: text.abbreviate(label, rules), "string", cases)


def test_mercator_round_trip(spark):
    def round_trip(lat):
        return sphere.from_mercator(*sphere.to_mercator(F.lit(20.0), lat))[1]

    result = apply(
        spark, round_trip, "double", [-26.9, 0.0, 85.0, 90.0, 120.0, math.nan]
    )
    assert result == [pytest.approx(-26.9), 0.0, pytest.approx(85.0), None, None, None]


def test_only_valid_cell_ids_are_parsed(spark):
    valid = {cell: int(cell, 16) for cell in ("88ad361801fffff", "8009fffffffffff")}
    uppercase = "88AD361801FFFFF"
    unused_digit_set = "88ad361801ffff0"
    digit_7 = "88ad36180ffffff"
    invalid_base_cell = "80f5fffffffffff"
    missing_pentagon_child = "81087ffffffffff"
    invalid = [
        uppercase,
        unused_digit_set,
        digit_7,
        invalid_base_cell,
        missing_pentagon_child,
        "0",
        None,
    ]
    check(spark, cell_ids.parse_cell, "string", valid | dict.fromkeys(invalid))


def test_cell_ancestors(spark):
    def get_grandparent(cell):
        return cell_ids.cell_to_string(cell_ids.get_cell_ancestor(cell, 2))

    check(spark, get_grandparent, "bigint", {0x8AAD86BAE197FFF: "88ad86bae1fffff"})


def test_compatible_pseudonyms_match_published_values(spark):
    published = {
        "000400599738": "19256fa5",
        "400599738": "19256fa5",
        "000400579973": "8f7c410f",
        "000400586906": "3969ab67",
        "001200000003": "c3658912",
    }
    malformed = dict.fromkeys(["1234567890123", "12a", "-1", "1e300", "1\n", "", None])
    check(spark, pseudonyms.compatible_pseudonym, "string", published | malformed)


def test_compatible_pseudonyms_handle_squares_that_overflow_int64(spark):
    def compute_expected(number):
        salted = f"_*{int(float(number) * float(number))}*_".encode()
        record = pseudonyms.RECORD_HEADER + len(salted).to_bytes(4) + salted
        return hashlib.sha256(record).hexdigest()[:8]

    cases = {
        n: compute_expected(n)
        for n in ("0", "3037000499", "3037000500", "999999999999")
    }
    check(spark, pseudonyms.compatible_pseudonym, "string", cases)


# Dummy secrets for testing only.
@pytest.mark.parametrize("secret", ["short", "long " * 20])
def test_keyed_pseudonyms_match_hmac_without_leaking_key_in_query_plan(spark, secret):
    numbers_df = make_dataframe(spark, [("001",), ("1",), ("",)], "number string")
    result = numbers_df.select(
        "number", pseudonyms.hmac_pseudonym(spark, F.col("number"), secret)
    )
    for number, pseudonym in rows(result):
        assert (
            pseudonym
            == hmac.new(secret.encode(), number.encode(), "sha256").hexdigest()[:16]
        )
    plan = result._jdf.queryExecution().toString().lower()
    for pad in (0, 0x36, 0x5C):
        assert bytes(b ^ pad for b in secret.encode()).hex() not in plan
    assert "3636363636" not in plan


def test_hmac_pseudonym_rejects_empty_secret(spark):
    with pytest.raises(ValueError):
        pseudonyms.hmac_pseudonym(spark, F.lit("1"), "")
