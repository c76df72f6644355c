"""Money sums and money text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.schema import MONEY

# Only these exact type strings move money; any other type ("savings",
# "Expense", " expense", "nan", null, ...) adds nothing to a total.
INCOME = "income"
EXPENSE = "expense"


def as_money(c: Column) -> Column:
    return c.cast(MONEY)


def total(amount: Column | str = "amount") -> Column:
    """Sum that skips nulls and is 0.00 when nothing is summed."""
    col = F.col(amount) if isinstance(amount, str) else amount
    return as_money(F.coalesce(F.sum(col), F.lit(0)))


def flow(type_value: str, amount: str = "amount", type_col: str = "type") -> Column:
    """Sum of the amounts whose type equals ``type_value`` exactly; 0.00 if none."""
    return total(F.when(F.col(type_col) == F.lit(type_value), F.col(amount)))


def money_text(c: Column) -> Column:
    """Money as display text: ``$1,234.50``, ``$-5.00``."""
    return F.concat(F.lit("$"), F.format_number(F.coalesce(c, F.lit(0)).cast(MONEY), 2))


def percent_text(ratio: Column) -> Column:
    """A ratio as a percentage with one decimal: ``35.9%``.

    The percentage is rounded as a float to one decimal, half to even,
    scaling by ten first: round-half-even(ratio * 100 * 10) / 10, the way
    spreadsheet and dataframe tools round.  The text never uses an exponent.
    """
    pct = F.rint(ratio.cast("double") * F.lit(100.0) * F.lit(10.0)) / F.lit(10.0)
    return F.concat(pct.cast("decimal(38,1)").cast("string"), F.lit("%"))


def one_decimal_text(x: Column) -> Column:
    """A double written with one decimal, rounded from its exact binary value.

    This is how printf-style "%.1f" formatting rounds.  The shortest decimal
    text of the double decides, except when that text lies exactly halfway
    (``...x5`` in the hundredths): then the exact binary value lies above,
    below or on the half, which an error-free split of the double (Dekker)
    tells, and exact halves go to the even digit.
    """
    x = x.cast("double")
    shortest = x.cast("decimal(38,18)")
    hundredths = shortest * F.lit(100)
    half = (hundredths == F.floor(hundredths)) & (F.abs(hundredths) % F.lit(10) == F.lit(5))
    split = x * F.lit(134217729.0)
    high = split - (split - x)
    low = x - high
    above = (high * F.lit(100.0) - hundredths.cast("double")) + low * F.lit(100.0)
    step = F.lit(0.05).cast("decimal(38,2)")
    rounded = (F.when(half & (above > 0), shortest + step)
               .when(half & (above < 0), shortest - step)
               .otherwise(F.bround(shortest, 1)))
    return rounded.cast("decimal(38,1)").cast("string")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, 0 when the denominator is 0 or null."""
    num = numerator.cast("double")
    den = denominator.cast("double")
    return F.when(den == F.lit(0.0), F.lit(0.0)).otherwise(F.coalesce(F.try_divide(num, den), F.lit(0.0)))
