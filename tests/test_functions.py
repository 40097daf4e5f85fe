"""Test column expressions against Python reference implementations. All contacts are synthetic."""

import unicodedata
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.datasets import DOUBLES, EMAILS, PHONES
from tests.plain import reference_email_mask, reference_phone_mask
from tests.support import make_df
from tillbook.functions import money, text, times
from tillbook.functions.counts import clamp_count
from tillbook.functions.draws import RowRandom
from tillbook.functions.masks import mask_email, mask_phone

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)
contacts = st.lists(
    st.text("ab@*+ \n-0159٣９²🦊é", max_size=14), min_size=50, max_size=80
)


def evaluate(spark, function, values, data_type="string"):
    df = make_df(spark, list(enumerate(values)), f"place int, value {data_type}")
    return [
        row[1] for row in sorted(df.select("place", function(F.col("value"))).collect())
    ]


def test_email_mask_examples(spark):
    emails = [
        "jane.doe7@x.test",
        "ab@x.test",
        "a@x.test",
        "a.b@c@d",
        "nope",
        "@x.test",
        "",
        None,
    ]
    masked = [
        "j********@x.test",
        "a*@x.test",
        "a@x.test",
        "a**@c@d",
        "nope",
        "@x.test",
        "",
        None,
    ]
    assert evaluate(spark, mask_email, emails) == masked


def test_phone_mask_examples(spark):
    phones = ["1234567890123", "+1 (555) 010-9876", "12345", "1234", "n/a", "", None]
    masked = ["*********0123", "*******9876", "*2345", "****", "n/a", "", None]
    assert evaluate(spark, mask_phone, phones) == masked


@few_examples
@given(contacts)
def test_mask_email_matches_reference_and_is_idempotent(spark, values):
    values = values + EMAILS
    expected = [reference_email_mask(value) for value in values]
    assert evaluate(spark, mask_email, values) == expected
    assert evaluate(spark, mask_email, expected) == expected


@few_examples
@given(contacts)
def test_mask_phone_matches_reference(spark, values):
    values = values + PHONES
    assert evaluate(spark, mask_phone, values) == [
        reference_phone_mask(value) for value in values
    ]


@few_examples
@given(
    st.lists(
        st.integers(-(10**11), 10**11).map(lambda n: n / 1000) | st.floats(),
        min_size=50,
    )
)
def test_to_money_rounds_shortest_decimal_representation(spark, values):
    def expected(value):
        if value is None or not abs(value) < 99999999.995:
            return None
        return Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)

    values = values + DOUBLES
    assert evaluate(spark, money.to_money, values, "double") == [
        expected(v) for v in values
    ]


def test_to_money_rounds_half_cents_up_across_full_range(spark):
    halves = spark.range(0, 9_999_999_999, 9973).selectExpr(
        "id", "(2 * id + 1) / 200D AS half"
    )
    assert halves.filter(
        money.to_money(halves["half"]) * 100 != halves["id"] + 1
    ).isEmpty()


def test_adjusted_prices_round_half_away_from_zero_and_can_be_clamped(spark):
    prices = [Decimal(p) for p in ("10.10", "-10.10", "99999999.99", "-99999999.99")]

    def adjust_by(rate):
        return lambda price: money.clamp_money(money.adjust_price(price, F.expr(rate)))

    discounted = evaluate(spark, adjust_by("-0.05"), prices[:2], "decimal(10,2)")
    assert discounted == [Decimal("9.60"), Decimal("-9.60")]
    assert evaluate(spark, adjust_by("0.10"), prices[2:], "decimal(10,2)") == prices[2:]


def test_parse_utc_applies_offsets_and_returns_null_for_invalid_input(spark):
    valid = {
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "2025-01-01 00:00:00.5+18:00": datetime(2024, 12, 31, 6, 0, 0, 500000),
        "2025-01-01T00:00:00-00:30": datetime(2025, 1, 1, 0, 30),
        "1900-01-01T00:00:00.000001Z": datetime(1900, 1, 1, 0, 0, 0, 1),
    }
    invalid = ["2025-01-01", "2023-02-29T00:00:00", "2025-01-01T00:00:00Z\n", "", None]
    assert evaluate(spark, times.parse_utc, list(valid)) == list(valid.values())
    assert evaluate(spark, times.parse_utc, invalid) == [None] * len(invalid)


def test_time_arithmetic_ignores_dst_gap(spark):
    in_dst_gap = datetime(2024, 3, 10, 2, 30, 0, 7)
    midnight = times.timestamp_ntz_literal(date(2024, 3, 10))

    def apply_time_functions(value):
        return F.struct(
            times.hour_start("value"),
            times.week_start("value"),
            times.month_start("value"),
            times.microseconds_between(midnight, value),
            times.subtract_interval(value, 11, 3600),
        )

    assert tuple(
        evaluate(spark, apply_time_functions, [in_dst_gap], "timestamp_ntz")[0]
    ) == (
        datetime(2024, 3, 10, 2),
        date(2024, 3, 4),
        date(2024, 3, 1),
        9_000_000_007,
        datetime(2024, 2, 28, 1, 30, 0, 7),
    )


def test_text_functions_count_code_points(spark):
    names = ["mARA-lee", "", " ana", "éCOLE", "🦊OX", "ЖУК"]
    assert evaluate(spark, text.capitalize, names) == [
        n[:1].upper() + n[1:].lower() for n in names
    ]
    assert evaluate(spark, lambda value: text.cut(value, 2), ["🦊🦊🦊", "a"]) == [
        "🦊🦊",
        "a",
    ]
    assert evaluate(spark, text.one_line, ["a\r\nb\n"]) == ["a\r, b, "]


def test_lower_preserves_binary_comparison(spark):
    spellings = [(unicodedata.normalize(form, "É"),) for form in ("NFC", "NFD")]
    lowercased = make_df(spark, spellings, "a string").select(text.lower(F.col("a")))
    assert lowercased.distinct().count() == 2


def test_clamp_count_truncates_toward_zero_and_applies_bounds(spark):
    values = [-3.9, 0.9, 4.99, 12.0, None]
    assert evaluate(spark, clamp_count, values, "double") == [-3, 0, 4, 12, None]
    assert evaluate(spark, lambda v: clamp_count(v, 1, 6), values, "double") == [
        1,
        1,
        4,
        6,
        None,
    ]


def test_row_random_values_match_distributions_and_are_uncorrelated(spark):
    rng = RowRandom(7, "id")
    df = spark.range(100_000).select(
        rng.fraction("a").alias("a"),
        rng.fraction("b").alias("b"),
        RowRandom(8, "id").fraction("a").alias("reseeded"),
        rng.between("c", 1, 3).alias("c"),
        rng.normal("d", 5, 2).alias("d"),
    )
    stats = df.selectExpr(
        "avg(a)",
        "corr(a, b)",
        "corr(a, reseeded)",
        "min(c)",
        "max(c)",
        "avg(d)",
        "stddev(d)",
    ).first()
    assert all(abs(a - b) < 0.02 for a, b in zip(stats, (0.5, 0, 0, 1, 3, 5, 2)))
