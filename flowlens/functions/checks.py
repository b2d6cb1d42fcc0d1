"""Row checks: required fields, usable numeric features, first failing reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, NumericType, StructType


def all_present(columns: list[str]) -> Column:
    """True when every listed column is non-null; true for an empty list.

    NaN is a value, not a null, so it passes.
    """
    return reduce(lambda acc, c: acc & F.col(f"`{c}`").isNotNull(), columns, F.lit(True))


def is_nan(name: str, dtype: DataType) -> Column:
    if isinstance(dtype, FractionalType):
        return F.isnan(F.col(f"`{name}`"))
    return F.lit(False)


def is_infinite(name: str, dtype: DataType) -> Column:
    if isinstance(dtype, FractionalType):
        return F.abs(F.col(f"`{name}`")) == F.lit(float("inf"))
    return F.lit(False)


def is_usable(name: str, dtype: DataType) -> Column:
    """Non-null, and for floating point columns neither NaN nor infinite."""
    col = F.col(f"`{name}`")
    ok = col.isNotNull()
    if isinstance(dtype, FractionalType):
        ok = ok & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))
    return ok


def all_usable(schema: StructType, columns: list[str]) -> Column:
    types = {f.name: f.dataType for f in schema.fields}
    return reduce(lambda acc, c: acc & is_usable(c, types[c]), columns, F.lit(True))


def first_match(cases: list[tuple[Column, Column]]) -> Column:
    """The value of the first case whose condition holds, else null."""
    out = F.lit(None)
    for cond, value in reversed(cases):
        out = F.when(cond, value).otherwise(out)
    return out


def feature_problem(schema: StructType, features: list[str]) -> tuple[Column, Column]:
    """(reason, column) of the first problem of a feature set, or nulls.

    Reasons by priority: ``null_feature``, ``nan_feature``,
    ``infinite_feature``; the column is the first feature, in the given
    order, with that problem.
    """
    types = {f.name: f.dataType for f in schema.fields}
    checks = [("null_feature", lambda c: F.col(f"`{c}`").isNull()),
              ("nan_feature", lambda c: is_nan(c, types[c])),
              ("infinite_feature", lambda c: is_infinite(c, types[c]))]
    reason_cases, column_cases = [], []
    for reason, test in checks:
        hits = [(F.coalesce(test(c), F.lit(False)), F.lit(c)) for c in features]
        any_hit = reduce(lambda a, b: a | b, [h for h, _ in hits], F.lit(False))
        reason_cases.append((any_hit, F.lit(reason)))
        column_cases.append((any_hit, first_match(hits)))
    return first_match(reason_cases), first_match(column_cases)


def is_numeric(dtype: DataType) -> bool:
    return isinstance(dtype, NumericType)
