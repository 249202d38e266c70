"""Arithmetic on array columns.

Expressions with one term per feature are built as SQL strings: Spark parses them in one call,
whereas the Column API makes several JVM round trips per term.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_json, get, lit


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.abs(value) < math.inf


def literal_at(
    values: Sequence[str] | Sequence[int] | Sequence[float], index: Column | str
) -> Column:
    """Look up the literal at a zero-based ``index`` of ``values``; null if out of bounds."""
    element_type = {str: "string", int: "long", float: "double"}[type(values[0])]
    return get(from_json(lit(json.dumps(values)), f"array<{element_type}>"), index)


def dot(a: str, b: str, dim: int | None = None) -> Column:
    """Compute the double-precision dot product of two array columns; null if their lengths differ.

    Passing the array length as ``dim`` unrolls the sum, which keeps it in whole-stage codegen.
    """
    return _sum_of_terms("{a} * {b}", a, b, dim)


def sq_distance(a: str, b: str, dim: int | None = None) -> Column:
    """Compute the squared Euclidean distance of two array columns; otherwise like :func:`dot`."""
    return _sum_of_terms("({a} - {b}) * ({a} - {b})", a, b, dim)


def _sum_of_terms(template: str, a: str, b: str, dim: int | None) -> Column:
    a, b = quoted(a), quoted(b)
    if dim is None:
        terms_sql = f"zip_with({a}, {b}, (u, v) -> {template.format(a='double(u)', b='double(v)')})"
        sum_sql = f"aggregate({terms_sql}, 0D, (total, term) -> total + term)"
        return expr(f"CASE WHEN size({a}) = size({b}) THEN {sum_sql} END")
    sum_sql = " + ".join(
        template.format(a=f"double(get({a}, {i}))", b=f"double(get({b}, {i}))")
        for i in range(dim)
    )
    return expr(f"CASE WHEN size({a}) = {dim} AND size({b}) = {dim} THEN {sum_sql} END")
