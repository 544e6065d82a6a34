"""SQL text fragments for the reference SQL that tests compare jobs against.

The reference SQL is plain DuckDB SQL over the input tables registered as
views under their own names.  These helpers spell the engine's scalar rules
(``ratio``, floored accuracy, relative months) once, so every reference query
uses the same definitions as the DataFrame code.
"""

from __future__ import annotations

from demandlens.functions.expr import add_months, report_month

AS_OF = "2024-07-01"


def ratio(n: str, d: str) -> str:
    """``n / d`` with +inf / -inf for a zero divisor and NULL for 0/0 or NaN."""
    return (
        f"(CASE WHEN ({n}) IS NULL OR ({d}) IS NULL THEN NULL "
        f"WHEN ({d}) <> 0 THEN (CASE WHEN isnan(({n}) / ({d})) THEN NULL ELSE ({n}) / ({d}) END) "
        f"WHEN ({n}) > 0 THEN CAST('inf' AS DOUBLE) WHEN ({n}) < 0 THEN CAST('-inf' AS DOUBLE) ELSE NULL END)"
    )


def floor_zero(x: str) -> str:
    return f"(CASE WHEN ({x}) < 0 THEN 0.0 ELSE ({x}) END)"


def acc(err: str, actual: str, floored: bool = True) -> str:
    a = f"(1.0 - {ratio(err, actual)})"
    return floor_zero(a) if floored else a


def minus(a: str, b: str) -> str:
    """``a - b``, NULL where both are the same infinity."""
    return f"(CASE WHEN isnan(({a}) - ({b})) THEN NULL ELSE ({a}) - ({b}) END)"


def month(k: int, as_of: str = AS_OF) -> str:
    """Date literal of ``M+k``."""
    return f"DATE '{add_months(report_month(as_of), k).isoformat()}'"


def between(col: str, lo: int, hi: int, as_of: str = AS_OF) -> str:
    return f"({col} BETWEEN {month(lo, as_of)} AND {month(hi, as_of)})"


def finite(x: str) -> str:
    return f"(({x}) IS NOT NULL AND NOT isnan({x}) AND NOT isinf({x}))"


def column_case(selector: str, columns, prefix: str = "") -> str:
    """Value of the column whose name ``selector`` holds."""
    arms = " ".join(f"WHEN '{c}' THEN {prefix}{c}" for c in columns)
    return f"(CASE {selector} {arms} END)"
