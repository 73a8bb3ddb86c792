"""Purchase audits: order arithmetic checks and revenue reconciliation across layers."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.functions import money
from retailflow.functions.labels import is_paid
from retailflow.functions.money import Amount
from retailflow.operators.joins import union_labelled
from retailflow.operators.summaries import deduplicate_per_day
from retailflow.schemas import KAFKA_POSITION
from retailflow.warehouse.facts import current_orders

# Producers round amounts to the cent, so a one-cent difference is not an error.
TOLERANCE = Decimal("0.01")
ORDER_LEVEL_INDEX = -1

# Wide enough for any sum of amounts, with one spare digit so subtraction loses no precision.
_CHECK_DECIMAL_TYPE = "decimal(37,14)"


def arithmetic_errors(landed_purchases: DataFrame) -> DataFrame:
    """Return one row per record and stated value that differs from its recomputed value.

    Checks each line's `final_price`, and the order's `subtotal`, `item_count` and `order_total`.
    Sums over line items ignore nulls; any other null operand skips the check.
    """
    charges = Amount.of("subtotal") + Amount.of("tax") + Amount.of("shipping_cost")
    order_checks = F.array(
        _build_check("subtotal", F.col("subtotal"), _sum_over_lines("final_price")),
        _build_check("item_count", F.col("item_count"), _sum_over_lines("quantity")),
        _build_check(
            "order_total", F.col("order_total"), charges - Amount.of("discount_amount")
        ),
    )
    line_checks = F.transform(
        F.coalesce("items", F.array()),
        lambda line, index: _build_check(
            "final_price", line["final_price"], _line_price(line), index
        ),
    )
    expected = Amount.unpacked("expected")
    difference = Amount.of("stated") - expected
    exceeds_tolerance = F.when(
        difference.is_decimal(), F.abs(difference.exact) > TOLERANCE
    )
    return (
        landed_purchases.select(
            *KAFKA_POSITION.names,
            "order_id",
            F.inline(F.concat(order_checks, line_checks)),
        )
        .filter(
            exceeds_tolerance.otherwise(F.abs(difference.value()) > float(TOLERANCE))
        )
        .select(
            *KAFKA_POSITION.names,
            "rule_name",
            "line_index",
            "order_id",
            "stated",
            expected.value().alias("expected"),
        )
        .distinct()
    )


def revenue_by_layer(purchases: DataFrame) -> DataFrame:
    """Compare paid row counts and revenue across layers, per day and currency.

    `lake` counts every delivery, `curated` deduplicates events within each day, and `fact` counts
    each order once, on the day of its latest event.
    """
    layers = {
        "lake": purchases,
        "curated": deduplicate_per_day(purchases),
        "fact": current_orders(purchases),
    }
    layer_filters = {name: F.col("layer") == name for name in layers}
    counts = [
        F.count_if(condition).alias(f"{name}_rows")
        for name, condition in layer_filters.items()
    ]
    revenues = [
        F.coalesce(
            money.total(F.when(condition, F.col("order_total"))), F.lit(0.0)
        ).alias(f"{name}_revenue")
        for name, condition in layer_filters.items()
    ]
    return (
        union_labelled("layer", layers)
        .filter(is_paid() & F.col("date").isNotNull())
        .groupBy("date", "payment_currency")
        .agg(*counts, *revenues)
    )


def _build_check(
    rule: str, stated: Column, expected: Amount, index: Column | int = ORDER_LEVEL_INDEX
) -> Column:
    return F.struct(
        F.lit(rule).alias("rule_name"),
        F.lit(index).alias("line_index"),
        stated.cast("double").alias("stated"),
        _to_check_type(expected).alias("expected"),
    )


def _to_check_type(amount: Amount) -> Column:
    """Cast the amount to the decimal type shared by all checks, and pack it into one column."""
    exact = amount.exact.try_cast(_CHECK_DECIMAL_TYPE)
    remainder = F.when(exact.isNull(), amount.value()).otherwise(amount.rest)
    return Amount(F.coalesce(exact, F.lit(0)), remainder).packed()


def _line_price(line: Column) -> Amount:
    """Compute the discounted line total as a decimal if lossless, falling back to a double."""

    def try_cast_lossless(number: Column, decimal_type: str) -> Column:
        decimal = number.try_cast(decimal_type)
        return F.when(decimal.cast("double") == number, decimal)

    price = money.finite_or_null(line["price"])
    discount = money.finite_or_null(line["discount_pct"])
    # These types give a product of precision 38, the most Spark supports without reducing scale.
    undiscounted = (
        try_cast_lossless(price, "decimal(22,6)") * line["quantity"]
    ).try_cast("decimal(22,6)")
    exact = undiscounted * (1 - try_cast_lossless(discount, "decimal(14,8)")).cast(
        "decimal(15,8)"
    )
    fallback = F.when(
        exact.isNull(), price * (line["quantity"] * (1 - discount))
    ).otherwise(0.0)
    return Amount(F.coalesce(exact, F.lit(0)), fallback)


def _sum_over_lines(field: str) -> Amount:
    def add_value(acc: Column, value: Column) -> Column:
        finite_value = F.coalesce(
            money.finite_or_null(value.cast("double")), F.lit(0.0)
        )
        return _to_check_type(Amount.unpacked(acc) + Amount.of(finite_value))

    values = F.coalesce(f"items.{field}", F.array())
    return Amount.unpacked(
        F.aggregate(values, _to_check_type(Amount.of(F.lit(0))), add_value)
    )
