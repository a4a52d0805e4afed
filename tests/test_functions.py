"""Edge case tests for column expressions."""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import lit

from fleetlens.functions import hashes, numbers, text, times
from fleetlens.functions.accents import fold_case_and_accents
from fleetlens.functions.columns import decode_flags, map_code_to_label
from tests.support.tables import parse_time


@pytest.fixture
def check(spark):
    """Assert that an expression over columns a, b and c maps each input to its expected value."""

    def assert_cases(expression, schema: str, cases: dict) -> None:
        inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
        results = (
            spark.createDataFrame(inputs, schema)
            .coalesce(1)
            .select(expression)
            .collect()
        )
        assert dict(zip(cases, (row[0] for row in results))) == cases

    return assert_cases


def test_ratio_rounds_half_up_without_double_rounding(check):
    rng = random.Random(1)
    pairs = [(1, 200), (-1, 200), (5 * 10**15 - 1, 10**18), (2**63 - 1, 1000)]
    pairs += [(rng.randint(-(10**9), 10**9), rng.randint(1, 999)) for _ in range(200)]
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        cases = {(n, d): (Decimal(n) / d).quantize(Decimal("0.01")) for n, d in pairs}
    cases |= {(1, 0): None, (None, 1): None}
    check(numbers.rounded_ratio("a", "b", 2), "a bigint, b bigint", cases)


def test_safe_int_divide_truncates_toward_zero(check):
    cases = {(7, 2): 3, (-7, 2): -3, (7, 0): 0, (None, 0): 0, (7, None): None}
    check(numbers.safe_int_divide("a", "b", if_zero=0), "a bigint, b bigint", cases)


def test_datediff_counts_boundaries_and_ignores_dst(check):
    cases = {
        (parse_time("10:00:59"), parse_time("10:01:01")): 1,
        (parse_time("10:00:00"), parse_time("10:00:59.999")): 0,
        (parse_time("10:01:00"), parse_time("10:00:59")): -1,
        (parse_time("01:30"), parse_time("03:30")): 120,
        (parse_time("1969-12-31 23:59:30"), parse_time("1970-01-01 00:00:10")): 1,
    }
    check(
        times.datediff_boundaries("minute", "a", "b"),
        "a timestamp_ntz, b timestamp_ntz",
        cases,
    )


def test_timestamps_with_offset_are_converted_to_utc(check):
    cases = {
        "2024-03-10T02:30:00.000001Z": parse_time("02:30:00.000001"),
        "2024-03-10T02:30:00": parse_time("02:30"),
        "2024-03-10T04:30:00.5+02:00": parse_time("02:30:00.5"),
        "1960-04-30T19:00:00-05:00": parse_time("1960-05-01 00:00"),
        "soon+02:00": None,
        None: None,
    }
    check(times.parse_utc_time("a"), "a string", cases)


def test_timestamp_literal_converts_aware_datetime_to_utc(check):
    noon_in_delhi = datetime(2024, 3, 10, 12, tzinfo=timezone(timedelta(hours=5.5)))
    check(times.timestamp_literal(noon_in_delhi), "a int", {0: parse_time("06:30")})


def test_to_local_time_applies_dst_and_falls_back_to_utc(check):
    cases = {
        (parse_time("09:59"), "America/Los_Angeles"): parse_time("01:59"),
        (parse_time("10:00"), "America/Los_Angeles"): parse_time("03:00"),
        **{
            (parse_time("10:00"), zone): parse_time("10:00")
            for zone in (None, "", "Mars/Olympus", "UTC,GMT")
        },
    }
    check(times.local_time("a", "b"), "a timestamp_ntz, b string", cases)


def test_unpack_datetime_returns_null_for_invalid_input(check):
    invalid = [
        (0, 0),
        (20230229, 0),
        (20240310, 60),
        (20240310, 240000),
        (20240310, -1),
    ]
    cases = {
        (20240229, 5): parse_time("2024-02-29 00:00:05"),
        (20240310, 235959): parse_time("23:59:59"),
    }
    check(
        times.unpack_datetime("a", "b"), "a int, b int", cases | dict.fromkeys(invalid)
    )


@pytest.mark.parametrize(
    ("style", "expected"),
    [
        (8, "02:05:09"),
        (100, "Mar 10 2024  2:05AM"),
        (103, "10/03/2024"),
        (112, "20240310"),
        (113, "10 Mar 2024 02:05:09:070"),
        (127, "2024-03-10T02:05:09.070"),
    ],
)
def test_format_with_style_handles_session_time_zone_dst_gap(check, style, expected):
    check(
        times.format_with_style("a", style),
        "a timestamp_ntz",
        {parse_time("02:05:09.07"): expected, None: None},
    )


def test_packed_durations_can_exceed_99_hours(check):
    cases = {0: "0d 00:00:00", 260304: "1d 02:03:04", 1230001: "5d 03:00:01"}
    check(times.format_duration_dhms(times.unpack_seconds("a")), "a int", cases)


def test_coarse_duration_upper_bounds_are_inclusive(check):
    cases = {
        999: "999 ms",
        1000: "1 seconds",
        60_000: "60 seconds",
        60_001: "1 minutes",
        3_600_000: "60 minutes",
        86_400_000: "24 hours",
        86_400_001: "1 days",
        None: None,
    }
    check(times.format_duration_coarse("a"), "a bigint", cases)


def test_period_boundaries_handle_leap_years_and_year_rollover(check):
    cases = {
        parse_time("2024-01-31 10:00"): parse_time("2024-02-29 23:59:59"),
        parse_time("2023-12-01 00:00"): parse_time("2024-01-31 23:59:59"),
    }
    check(times.last_second_of_month("a", 1), "a timestamp_ntz", cases)
    check(
        times.first_day_of_period("year", "a"),
        "a timestamp_ntz",
        {parse_time("02:30"): date(2024, 1, 1)},
    )


def test_statements_are_extracted_by_utf16_offsets(check):
    batch = "/*📦📦*/ SELECT '📦'; GO"
    cases = {
        (batch, 18, 38): "SELECT '📦'",
        (batch, 4, 10): "📦📦",
        (batch, 44, -1): "GO",
        (batch, 44, 9000): "GO",
        (batch, 9000, -1): "",
        (batch, 20, 4): "",
        (batch, 6, 6): "📦",
        (batch, None, -1): None,
        (batch, 0, None): None,
        (None, 0, -1): None,
    }
    check(text.statement_text("a", "b", "c"), "a string, b int, c int", cases)


def test_only_plain_numbers_are_parsed(check):
    invalid = ["", "1,5", "1e3", ".5", "5.", "NaN", "5\n", "٥", "- 1", None]
    cases = {" -1.5 ": -1.5, "+07": 7.0} | dict.fromkeys(invalid)
    check(text.plain_number("a"), "a string", cases)
    check(
        text.leading_percentage("a"),
        "a string",
        {"41 % or 9%": 41.0, "41": None, "x 4%": None},
    )


def test_searches_treat_wildcards_as_literals(check):
    check(
        text.contains_ignore_case("a", "É_%"),
        "a string",
        {"xé_%": True, "éab": False, "e_%": False},
    )
    check(text.count_occurrences("a", "a.a"), "a string", {"A.A.A.A": 2, "aba": 0})
    cases = {"A(\nb*": True, "b* a(": False, "a( b": False}
    check(text.contains_in_order("a", ["a(", "B*"]), "a string", cases)


def test_escaping_is_reversible(check):
    texts = ['a<b & "c">', "&amp;lt;", ""]
    check(
        text.unescape_markup(text.escape_markup("a")),
        "a string",
        dict(zip(texts, texts)),
    )
    check(text.quote_name("a"), "a string", {"a]; DROP": "[a]]; DROP]", None: None})


def test_folding_lowercases_and_strips_accents_but_keeps_base_letters(check):
    cases = {"RÉNÉ ": "rene ", "Réne": "rene", "Søß": "søß", None: None}
    check(fold_case_and_accents("a"), "a string", cases)


def test_unsigned_hash_conversion_preserves_bits(check):
    cases = {
        "0": 0,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): -(2**63),
        f"000{2**64 - 1}": -1,
    }
    cases |= dict.fromkeys([str(2**64), "9" * 50, "-1", "1.0", "", None])
    check(hashes.signed_hash("a"), "a string", cases)
    check(
        hashes.hash_to_hex("a"),
        "a bigint",
        {-1: "0x" + "F" * 16, 171: "0x00000000000000AB"},
    )


def test_decodes_flags_and_maps_codes_to_labels(check):
    check(
        decode_flags("a", "xyz"),
        "a int",
        {5: ["x", "z"], 8: [], -1: ["x", "y", "z"], None: None},
    )
    check(
        map_code_to_label("a", {1: "one"}, lit("other")),
        "a int",
        {1: "one", 2: "other", None: "other"},
    )
