"""Exact money arithmetic.

Amounts are stored as doubles, whose sums depend on row order. Totals are therefore computed in
integer cents, so that streaming runs, batch rebuilds and task retries all produce the same result.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.columns import ColumnOrName, as_column


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to the nearest whole number of cents, as a long."""
    return F.floor(as_column(amount) * 100 + 0.5)


def from_cents(cents: ColumnOrName) -> Column:
    """Convert cents to a currency amount."""
    return as_column(cents) / 100


def sum_cents(amount: ColumnOrName) -> Column:
    """Sum amounts in cents, returning null if there are no non-null amounts."""
    return F.sum(to_cents(amount))


def sum_money(amount: ColumnOrName) -> Column:
    """Sum amounts exactly, returning null if there are no non-null amounts."""
    return from_cents(sum_cents(amount))


def sum_money_if(condition: Column, amount: ColumnOrName) -> Column:
    """Sum amounts exactly over the rows matching `condition`, returning 0 if none match."""
    return F.coalesce(sum_money(F.when(condition, as_column(amount))), F.lit(0.0))


def average_money(cents: ColumnOrName, count: ColumnOrName) -> Column:
    """Return `cents / count` as an amount, rounded half away from zero with integer math; null if `count` is 0."""
    cents, count = as_column(cents), as_column(count)
    rounded_cents = F.call_function(
        "div", F.abs(cents) + F.shiftright(F.abs(count), 1), F.abs(count)
    )
    return F.when(
        count != 0, from_cents(rounded_cents) * F.signum(cents) * F.signum(count)
    )


def format_money(amount: ColumnOrName) -> Column:
    """Format an amount with two decimals and no exponent or thousands separators, preserving nulls."""
    amount = as_column(amount)
    # Adding zero normalizes -0.0 to 0.0.
    return F.when(amount.isNotNull(), F.format_string("%.2f", amount + 0.0))
