"""Column expressions: parsing, codes, keys, masking and number formatting."""

import datetime as dt
import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conveyance.functions import codes, keys, masking, numfmt, parse, text


def _eval(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_digits_to_long_accepts_only_ascii_digits(spark):
    values = ["250000", " 123 ", "abc", "250,000", "", None, "+5", "1.0", "-7", "٣", "0012"]
    assert _eval(spark, values, parse.digits_to_long) == [
        250000, 123, None, None, None, None, None, None, None, None, 12]


def test_sale_date_accepts_iso_with_optional_time(spark):
    values = ["2024-03-15 00:00", "2024-03-15", "15/03/2024", "", None, "2024-02-30"]
    assert _eval(spark, values, parse.sale_date) == [
        dt.date(2024, 3, 15), dt.date(2024, 3, 15), None, None, None, None]


def test_rate_date_takes_one_or_two_digit_day_and_any_month_case(spark):
    values = ["02 Aug 2024", "2 Aug 2024", "2 AUG 2024", "15 Feb 2024", "2024-08-02", None]
    assert _eval(spark, values, parse.rate_date) == [
        dt.date(2024, 8, 2), dt.date(2024, 8, 2), dt.date(2024, 8, 2), dt.date(2024, 2, 15),
        None, None]


def test_number_to_double_rejects_junk(spark):
    values = ["5.25", "0.1", " 4 ", "NaN", "Infinity", "", "x", None, "-0.5"]
    assert _eval(spark, values, parse.number_to_double) == [
        5.25, 0.1, 4.0, None, None, None, None, None, -0.5]


def test_codes_decode_exactly(spark):
    types = ["D", "S", "T", "F", "O", "d", " D", "x", None]
    assert _eval(spark, types, codes.property_type_label) == [
        "Detached", "Semi-Detached", "Terraced", "Flat/Maisonette", "Other",
        "Unknown", "Unknown", "Unknown", "Unknown"]
    assert _eval(spark, ["Y", "N", "y", "?", None], codes.new_build_flag) == [
        True, False, None, None, None]
    assert _eval(spark, ["F", "L", "U", "f", None], codes.estate_type_label) == [
        "Freehold", "Leasehold", "Unknown", "Unknown", "Unknown"]


def test_requested_type_accepts_code_or_label_in_any_case(spark):
    values = ["T", " d ", "detached", "Flat/Maisonette", "Bungalow", " d"]
    assert _eval(spark, values, codes.requested_type_label) == [
        "Terraced", "Detached", "Detached", "Flat/Maisonette", None, "Detached"]
    assert [codes.requested_type_label_py(v) for v in values] == [
        "Terraced", "Detached", "Detached", "Flat/Maisonette", None, "Detached"]


def test_clean_text_and_postcode(spark):
    assert _eval(spark, ["  a b  ", " ", "", None, "Château "], text.clean_text) == [
        "a b", None, None, None, "Château"]
    assert _eval(spark, [" qa1 2bc ", "qa12bc", "  "], text.clean_postcode) == [
        "QA1 2BC", "QA12BC", None]
    cleaned_twice = _eval(spark, [" qa1 2bc "], lambda c: text.clean_postcode(text.clean_postcode(c)))
    assert cleaned_twice == ["QA1 2BC"]
    assert _eval(spark, ["QA1 2BC", "QA12BC"], text.outward_code) == ["QA1", "QA12BC"]


def test_property_key_keeps_the_formula_even_when_parts_collide(spark):
    df = spark.createDataFrame(
        [("1-2", "3", "S", "P"), ("1", "2-3", "S", "P"), (None, None, None, None)],
        "paon string, saon string, street string, postcode string")
    got = [r[0] for r in df.select(keys.property_key("paon", "saon", "street", "postcode")).collect()]
    assert got[0] == got[1] == hashlib.md5(b"1-2-3-S-P").hexdigest()
    assert got[2] == hashlib.md5(b"---").hexdigest()


def test_masking_tiers(spark):
    df = spark.createDataFrame([("10", "QA1 2BC"), (None, None)], "paon string, postcode string")
    for role, paon, postcode in [
        ("DATA_ENGINEER", ["10", None], ["QA1 2BC", None]),
        ("SYSADMIN", ["10", None], ["QA1 2BC", None]),
        ("ANALYST", ["***MASKED***"] * 2, ["QA1 ***", None]),
        ("TRANSFORMER", ["***MASKED***"] * 2, ["QA1 ***", None]),
        ("analyst", ["***REDACTED***"] * 2, ["***REDACTED***"] * 2),
        ("INTERN", ["***REDACTED***"] * 2, ["***REDACTED***"] * 2),
        (None, ["***REDACTED***"] * 2, ["***REDACTED***"] * 2),
    ]:
        rows = df.select(masking.mask_address_value(F.col("paon"), role),
                         masking.mask_postcode_value(F.col("postcode"), role)).collect()
        assert [r[0] for r in rows] == paon, role
        assert [r[1] for r in rows] == postcode, role


_EDGES = [0.625, 0.15, 0.25, 0.35, -0.04, -0.05, 0.05, 1.45, 2.675, -2.5, 100 * (1.00625 - 1),
          0.0, 9.95, -9.95, 123.45, 0.949999, 1e-9, -1e-9]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.floats(min_value=-1000, max_value=1000, allow_nan=False), min_size=200,
                max_size=200))
def test_percent_text_matches_python_formatting(spark, values):
    values = values + _EDGES
    got = _eval(spark, values, numfmt.one_decimal_percent_text, "v double")
    assert got == [f"{v:.1f}%" for v in values]
