"""General helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expensive expression exactly once per row.

    Catalyst's predicate pushdown inlines a projected expression everywhere a filter references it,
    so one parse can turn into a dozen. Filters on a generator's output are not pushed down, while
    filters on other columns still reach the scan.
    """
    return F.explode(F.array(expression))


def first_match(cases: list[tuple[Column, str]], default: str | None = None) -> Column:
    """Return the label of the first true condition, or `default` if none matches."""
    (condition, label), *remaining_cases = cases
    case_expr = F.when(condition, label)
    for condition, label in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def descending_order(measure: str, *tiebreakers: str) -> list[Column]:
    """Return a descending sort order with tiebreakers, so a report's top rows are deterministic."""
    return [
        F.desc_nulls_last(measure),
        *(F.asc_nulls_last(name) for name in tiebreakers),
    ]
