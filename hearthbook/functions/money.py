"""Column expressions for monetary totals, ratios and signed balances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthbook.tables import TOTAL_TYPE


def total(amount: str) -> Column:
    """Sum a SQL expression as ``TOTAL_TYPE``, returning 0 for empty or all-null input."""
    return F.expr(f"CAST(coalesce(sum({amount}), 0) AS {TOTAL_TYPE})")


def safe_ratio(numerator: str, denominator: str) -> Column:
    """Divide in double precision, returning null unless ``denominator`` is positive."""
    return F.expr(
        f"if({denominator} > 0, double({numerator}) / double({denominator}), NULL)"
    )


def signed_balance(balance: str, is_debt: str) -> Column:
    """Negate debt balances for net worth, since banks report card debt as a positive number."""
    return F.expr(f"if({is_debt}, -{balance}, {balance})")
