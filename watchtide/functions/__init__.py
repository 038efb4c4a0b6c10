"""Column expressions. All are composed of built-in Spark functions and run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating an expensive ``expr`` once however often ``func`` references it."""
    return F.transform(F.array(expr), func)[0]


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive ``expr`` so that Spark cannot inline it into downstream filters and aggregates."""
    return F.explode(F.array(expr))
