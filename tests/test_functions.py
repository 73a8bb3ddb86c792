import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailflow.functions import clock, labels, money
from retailflow.period import Period
from tests.support.compare import collect_rows, collect_sorted_tuples
from tests.support.shop import create_df

NAN, INFINITY = float("nan"), float("inf")


def assert_expression_results(
    spark, expression: Column, schema: str, cases: list[tuple]
) -> None:
    """Assert that the expression returns the expected value for each (*inputs, expected) case."""
    input_df = create_df(spark, [case[:-1] for case in cases], schema)
    results = [
        row["result"]
        for row in collect_rows(input_df.select(expression.alias("result")))
    ]
    assert [(*case[:-1], result) for case, result in zip(cases, results)] == cases


def test_parse_timestamp_accepts_only_valid_iso_timestamps(spark):
    invalid_timestamps = [
        *(
            None,
            "",
            "2025",
            "2025-03-01",
            "10:00:00",
            "2025-03-01 10:00:00",
            "2025-03-01T10:00",
        ),
        *("2025-02-29T10:00:00", "2025-03-01T24:00:00", "2025-03-01T23:59:60"),
        "0000-01-01T00:00:00",
        *(
            "2025-03-01T10:00:00.",
            "2025-03-01T10:00:00.1234567",
            "2025-03-01T10:00:00+0100",
        ),
        *(" 2025-03-01T10:00:00", "2025-03-01T10:00:00\n", "2025-03-01T10:00:00 UTC"),
    ]
    cases = [
        ("2025-03-01T10:00:00", dt.datetime(2025, 3, 1, 10)),
        ("2024-02-29T10:00:00.5Z", dt.datetime(2024, 2, 29, 10, 0, 0, 500_000)),
        ("2025-03-01T10:00:00.000001+00:00", dt.datetime(2025, 3, 1, 10, 0, 0, 1)),
        ("2025-03-01T01:00:00+05:30", dt.datetime(2025, 2, 28, 19, 30)),
        ("2024-12-31T20:00:00-08:00", dt.datetime(2025, 1, 1, 4)),
        ("2025-03-09T02:30:00", dt.datetime(2025, 3, 9, 2, 30)),
        *((text, None) for text in invalid_timestamps),
    ]
    assert_expression_results(
        spark, clock.parse_timestamp("text"), "text string", cases
    )


def test_date_and_hour_are_extracted_in_utc(spark):
    date_hour_expr = F.concat_ws(
        " ", clock.date_key(clock.utc_date("at")), clock.utc_hour("at")
    )
    cases = [
        (dt.datetime(2025, 3, 1), "20250301 0"),
        (dt.datetime(2025, 2, 28, 23, 59, 59, 999_999), "20250228 23"),
        (dt.datetime(1969, 12, 31, 23, 59, 59, 999_999), "19691231 23"),
    ]
    assert_expression_results(spark, date_hour_expr, "at timestamp", cases)


def test_periods_handle_month_and_year_boundaries():
    assert Period.month_before(dt.date(2024, 3, 31)) == Period(
        dt.date(2024, 2, 1), dt.date(2024, 2, 29)
    )
    assert Period.month_before(dt.date(2025, 1, 1)).first == dt.date(2024, 12, 1)
    assert Period.trailing(dt.date(2025, 3, 20), 30) == Period(
        dt.date(2025, 2, 18), None
    )


def test_traffic_channel_uses_first_matching_rule(spark):
    cases = [
        ("https://www.google.example", "organic_search"),
        ("https://youtube.example/?from=bing", "organic_search"),
        ("https://climbing.example", "organic_search"),
        ("https://instagram.example", "social"),
        ("email_campaign", "email"),
        ("email_campaign ", "referral"),
        ("GOOGLE", "referral"),
        ("", "referral"),
        (None, "direct"),
    ]
    assert_expression_results(
        spark, labels.traffic_channel("referrer"), "referrer string", cases
    )


def test_order_size_upper_bounds_are_exclusive(spark):
    cases = [
        *((-5.0, "small"), (49.99, "small"), (50.0, "medium"), (199.99, "medium")),
        *((200.0, "large"), (500.0, "whale"), (None, "whale"), (-INFINITY, "whale")),
    ]
    assert_expression_results(spark, labels.order_size("total"), "total double", cases)


def test_high_value_flag_uses_three_valued_logic(spark):
    cases = [
        (301, 6, False, True),
        (300, 6, False, False),
        (301, 5, False, False),
        (301, 6, True, False),
        (None, 6, False, None),
        (None, 5, None, False),
    ]
    assert_expression_results(
        spark, labels.is_high_value("s", "p", "b"), "s int, p int, b boolean", cases
    )


def test_discount_ratio_is_zero_unless_subtotal_is_positive(spark):
    cases = [
        *((5.0, 20.0, 0.25), (None, 20.0, None), (NAN, 20.0, None)),
        *((5.0, 0.0, 0.0), (5.0, -1.0, 0.0), (5.0, None, 0.0), (5.0, NAN, 0.0)),
    ]
    assert_expression_results(
        spark, labels.discount_ratio("d", "s"), "d double, s double", cases
    )


def test_money_aggregates_use_decimal_arithmetic(spark):
    amounts_df = create_df(
        spark, [(0.1,), (0.2,), (0.705,), (NAN,), (INFINITY,), (None,)], "x double"
    )
    aggregated_df = amounts_df.agg(
        money.total("x"), money.total("x", 2), money.mean("x"), money.mean("x", 2)
    )
    assert collect_sorted_tuples(aggregated_df) == [(1.005, 1.01, 0.335, 0.34)]
    assert collect_sorted_tuples(
        amounts_df.limit(0).agg(money.total("x"), money.mean("x", 2))
    ) == [(None, None)]


def test_quotient_rounds_half_away_from_zero_exactly(spark):
    def compute_expected(dividend: Decimal, divisor: int) -> float:
        cents = Fraction(dividend) / divisor * 100
        return int(cents + Fraction(1 if cents > 0 else -1, 2)) / 100

    rng = random.Random(0)
    pairs = [
        (Decimal(rng.randint(-999, 999)) / 100, rng.choice([2, -4, 7]))
        for _ in range(99)
    ]
    just_below_half_cent = (Decimal("4999999999999.99"), 10**15)
    cases = [
        (*pair, compute_expected(*pair)) for pair in [*pairs, just_below_half_cent]
    ]
    cases += [(Decimal(1), 0, None), (None, 1, None), (Decimal(2**59), 2, 2.0**58)]
    assert_expression_results(
        spark, money.quotient("a", "b", 2), "a decimal(38,10), b long", cases
    )


def test_money_aggregates_handle_large_and_high_precision_amounts(spark):
    def aggregate_amounts(*values: float) -> tuple:
        agg_exprs = [
            agg_fn("x", scale)
            for agg_fn in (money.total, money.mean)
            for scale in (None, 2)
        ]
        return collect_sorted_tuples(
            create_df(spark, zip(values), "x double").agg(*agg_exprs)
        )[0]

    assert aggregate_amounts(2e18, 2e3, 2e3, 4e3) == (
        2e18 + 8e3,
        2e18 + 8e3,
        5e17 + 2e3,
        5e17 + 2e3,
    )
    assert aggregate_amounts(1e300, -1e300, 1.005) == (1.005, 1.01, 0.335, 0.34)
    assert aggregate_amounts(0.333333333333) == (
        0.333333333333,
        0.33,
        0.333333333333,
        0.33,
    )
    assert aggregate_amounts(0.00499999999999) == (
        0.00499999999999,
        0.0,
        0.00499999999999,
        0.0,
    )
