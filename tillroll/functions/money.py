"""Monetary arithmetic whose results are independent of row order and partitioning.

A plain sum of doubles accumulates whole cents of floating-point error over billions of rows. Each amount is
therefore split into whole cents, which doubles add exactly up to 2**53, and a small remainder that is summed
separately. Both sums use Spark's fast fixed-width aggregation, and neither can overflow as a decimal would.

Arguments are SQL expressions, usually just column names. Ties round away from zero (HALF_UP).
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def _sum_cents_sql(amount: str, where: str | None) -> str:
    cents = f"({amount}) * 100"
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    remainder = f"round(nanvl(sum({cents} - rint({cents})){filter_clause}, 0D), 6)"
    return f"coalesce(sum(rint({cents})){filter_clause} + {remainder}, 0D)"


def total(amount: str, where: str | None = None) -> Column:
    """Aggregate function: return the sum of ``amount`` rounded to cents, or 0 if there are no rows."""
    return expr(total_sql(amount, where))


def total_sql(amount: str, where: str | None = None) -> str:
    """Return the ``total`` expression as a string for use in Spark SQL statements."""
    return f"round({_sum_cents_sql(amount, where)}) / 100"


def total_cents(amount: str, where: str | None = None) -> Column:
    """Aggregate function: return the unrounded sum in cents, for further aggregation or division."""
    return expr(_sum_cents_sql(amount, where))


def from_cents(cents: str, per: str = "1", otherwise: str = "0") -> Column:
    """Convert ``cents / per`` to currency units rounded to cents, or return ``otherwise`` if ``per`` is 0."""
    return expr(f"coalesce(round(try_divide({cents}, {per})) / 100, {otherwise})")


def percent(numerator: str, denominator: str) -> Column:
    """Return the ratio of two counts as a percentage with two decimals, or 100 if ``denominator`` is 0."""
    return from_cents(f"({numerator}) * 10000D", per=denominator, otherwise="100")
