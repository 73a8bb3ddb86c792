"""Validate landed events against the data contract agreed with producers."""

import logging
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from retailflow import schemas
from retailflow.functions.clock import parse_timestamp
from retailflow.session import run_concurrently
from retailflow.sources.tables import store

log = logging.getLogger(__name__)

Test = Callable[[Column], Column]

MAX_LINE_DISCOUNT = 0.5


@dataclass(frozen=True)
class FieldViolation:
    """A field-level validation failure, where `problem` is `missing` or `invalid`."""

    field: str
    problem: str

    def column(self) -> Column:
        return F.expr(
            f"named_struct('field', '{self.field}', 'problem', '{self.problem}')"
        )


@dataclass(frozen=True)
class EventRules:
    """Validation rules for an event schema.

    Each field is required unless listed in `optional`, and must satisfy its predicate in `tests`,
    if any. Nested fields are referenced by dotted path, e.g. `payment.status` or `items.price`.
    """

    schema: StructType
    optional: Collection[str]
    tests: Mapping[str, Test]

    def checks(self) -> dict[FieldViolation, Column]:
        """Map each possible violation to the condition that detects it."""
        return {
            violation: is_violated(F.col(field.name))
            for field in self.schema
            for violation, is_violated in self._checks(field, field.name)
        }

    def _checks(
        self, field: StructField, path: str
    ) -> Iterator[tuple[FieldViolation, Test]]:
        if path not in self.optional:
            yield FieldViolation(path, "missing"), F.isnull
        if path in self.tests:
            is_valid = self.tests[path]
            yield FieldViolation(
                path, "invalid"
            ), lambda value: value.isNotNull() & ~is_valid(value)
        is_array = isinstance(field.dataType, ArrayType)
        inner_type = field.dataType.elementType if is_array else field.dataType
        for nested_field in inner_type if isinstance(inner_type, StructType) else []:
            for violation, is_violated in self._checks(
                nested_field, f"{path}.{nested_field.name}"
            ):
                struct_predicate = _nested_field_test(nested_field.name, is_violated)
                yield violation, (
                    _any_element_test(struct_predicate)
                    if is_array
                    else struct_predicate
                )


def _nested_field_test(name: str, is_violated: Test) -> Test:
    return lambda parent: parent.isNotNull() & is_violated(parent[name])


def _any_element_test(is_violated: Test) -> Test:
    return lambda elements: F.exists(elements, is_violated)


def _one_of(*allowed: str) -> Test:
    return lambda value: value.isin(*allowed)


def _is_valid_timestamp(text: Column) -> Column:
    return parse_timestamp(text).isNotNull()


ACTIVITY_RULES = EventRules(
    schemas.ACTIVITY_EVENT,
    optional={
        "user_segment",
        "account_age_days",
        "referrer",
        "search_query",
        "product_id",
        "category",
        "ab_test_variant",
    },
    tests={
        "timestamp": _is_valid_timestamp,
        "event_type": _one_of(*schemas.ACTIVITY_TYPES),
        "user_segment": _one_of(*schemas.USER_SEGMENTS),
        "ab_test_variant": _one_of(*schemas.TEST_VARIANTS),
        "device.device_type": _one_of(*schemas.DEVICE_TYPES),
    },
)

PURCHASE_RULES = EventRules(
    schemas.PURCHASE_EVENT,
    optional={"coupon_code", "payment.last_four"},
    tests={
        "timestamp": _is_valid_timestamp,
        "event_type": _one_of(schemas.PURCHASE_TYPE),
        "items": lambda lines: F.forall(lines, F.isnotnull),
        "items.discount_pct": lambda ratio: ratio.between(0, MAX_LINE_DISCOUNT),
        "shipping_method": _one_of(*schemas.SHIPPING_METHODS),
        "payment.method": _one_of(*schemas.PAYMENT_METHODS),
        "payment.status": _one_of(*schemas.PAYMENT_STATUSES),
        "device.device_type": _one_of(*schemas.DEVICE_TYPES),
    },
)

RULES = {schemas.ACTIVITY_TOPIC: ACTIVITY_RULES, schemas.PURCHASE_TOPIC: PURCHASE_RULES}


def split_by_rules(landed: DataFrame, rules: EventRules) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, invalid). Invalid rows get a `violations` array of (field, problem)."""
    checks = rules.checks()
    has_violation = F.array_contains(F.array(*checks.values()), True).eqNullSafe(True)
    violations = F.array(
        *(
            F.when(condition, violation.column())
            for violation, condition in checks.items()
        )
    )
    invalid_df = landed.filter(has_violation).withColumn(
        "violations", F.array_compact(violations)
    )
    return landed.filter(~has_violation), invalid_df


def validate(landed: DataFrame, rules: EventRules, folder: str) -> DataFrame:
    """Write the `passing` and `failing` tables under `folder`, and log violation counts.

    Returns one row per record, field and problem.
    """
    valid_df, invalid_df = split_by_rules(landed, rules)
    _, stored_invalid_df = run_concurrently(
        landed.sparkSession,
        lambda: store(valid_df, f"{folder}/passing"),
        lambda: store(invalid_df, f"{folder}/failing"),
    )
    violations = stored_invalid_df.select(
        *schemas.KAFKA_POSITION.names, F.inline("violations")
    ).distinct()
    # Safe to collect: at most two rows per schema field.
    for field, problem, record_count in sorted(
        violations.groupBy("field", "problem").count().collect()
    ):
        log.info("%s is %s in %d records", field, problem, record_count)
    return violations
