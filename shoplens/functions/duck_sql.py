"""Pieces of DuckDB SQL shared by the statements that the tests compare the
operators with.  They state results exactly: whole-number arithmetic on
HUGEINT, explicit output types."""

from __future__ import annotations


def ratio(num: str, den: str, scale: int, precision: int, factor: int = 1) -> str:
    """factor * num / den rounded half away from zero, for num >= 0 and den > 0."""
    a = f"(CAST({num} AS HUGEINT) * {factor * 10 ** scale})"
    b = f"CAST({den} AS HUGEINT)"
    q = f"((2 * {a} + {b}) // (2 * {b}))"
    if scale == 0:
        return f"CAST({q} AS DECIMAL({precision},0))"
    return f"CAST(CAST({q} AS DECIMAL(38,0)) / {10 ** scale} AS DECIMAL({precision},{scale}))"


def cents(amount: str) -> str:
    """Whole cents of a two-decimal amount."""
    return f"CAST(CAST({amount} AS DECIMAL(18,2)) * 100 AS HUGEINT)"


def half_even(num: str, den: str, scale: int) -> str:
    """num / den rounded half to even, as a double (num >= 0, den > 0)."""
    a = f"(CAST({num} AS HUGEINT) * {10 ** scale})"
    b = f"CAST({den} AS HUGEINT)"
    q = f"({a} // {b})"
    r = f"({a} - {q} * {b})"
    up = f"(CASE WHEN 2 * {r} > {b} OR (2 * {r} = {b} AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return f"(CAST({q} + {up} AS DOUBLE) / {float(10 ** scale)})"


def with_clean(statement: str, clean_sql: str) -> str:
    """Run ``statement`` (which reads a relation ``clean``) over ``invoice_lines``."""
    return f"WITH clean AS ({clean_sql}) SELECT * FROM ({statement}) AS result"
