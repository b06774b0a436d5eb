"""Lenient number reading and exact rounding helpers.

Sales fields are read by their numeric prefix (``FLOAT_PREFIX``,
``INT_PREFIX``): the leading run that looks like a number is used and the
rest of the field is ignored, so ``19.99USD`` is 19.99 and a quantity ``2.9``
is 2.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix grammars for the lenient readers: a float and an integer.
FLOAT_PREFIX = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
INT_PREFIX = r"^[+-]?[0-9]+"

# An amount is counted in units of 10**-10 where that number fits 64 bits: price and discount then have
# up to four decimals each, and the percent two more.
UNITS = 10**10
_STEPS = 10**4

# Other amounts are split into whole cents and two groups of 18 further decimals.
MOST_DIGITS = 38
_GROUP = 18


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def amount_in_units(price: Column, quantity: Column, discount: Column) -> Column:
    """price * quantity * (100 - discount) / 100 in ``UNITS``; NULL when it takes more digits or decimals."""
    steps, off = F.rint(price * _STEPS), F.rint(discount * _STEPS)
    short = (steps / _STEPS == price) & (off / _STEPS == discount) & (steps * quantity < 9e12)
    return F.when(short, steps.cast("long") * quantity * (F.lit(100 * _STEPS) - off.cast("long")))


def _digits(number: Column) -> Column:
    """A positive number as it prints: its digits without outer zeros as a whole number, and its decimals (below 0 for 3E4)."""
    text = number.cast("string")
    parts = F.struct(*[F.regexp_extract(text, r"^([0-9]+)(?:\.([0-9]+))?(?:E(-?[0-9]+))?$", i).alias(n) for i, n in ((1, "whole"), (2, "more"), (3, "exponent"))])

    def without_zeros(p: Column) -> Column:
        written = F.concat(p["whole"], p["more"])
        places = F.length(p["more"]) - F.coalesce(p["exponent"].try_cast("int"), F.lit(0))
        return bound(F.regexp_replace(written, "(?<=.)0+$", ""), lambda d: F.struct(
            d.cast("decimal(19,0)").alias("n"), (places - F.length(written) + F.length(d)).alias("places")))

    return bound(parts, without_zeros)


def _ten_to(n: Column) -> Column:
    return F.rpad(F.lit("1"), F.least(n, F.lit(MOST_DIGITS + 1)) + 1, "0").try_cast("decimal(38,0)")


def _split(amount: Column) -> Column:
    """Cents and further decimals of an amount (n, places), as whole numbers that add up without rounding."""
    more = amount["places"] - 2
    text = F.concat(amount["n"].cast("string"), F.repeat(F.lit("0"), F.least(-more, F.lit(MOST_DIGITS))))
    padded = F.when(more > 0, F.lpad(text, F.greatest(F.length(text), more + 1), F.lit("0"))).otherwise(text)
    return bound(F.struct(padded.alias("t"), (F.length(padded) - F.greatest(more, F.lit(0))).alias("cut")), lambda p: bound(
        F.rpad(F.substring(p["t"], p["cut"] + 1, F.length(p["t"])), 2 * _GROUP, "0"), lambda rest: F.struct(
            F.substring(p["t"], F.lit(1), p["cut"]).try_cast("decimal(38,0)").alias("cents"),
            F.substring(rest, 1, _GROUP).cast("decimal(18,0)").alias("high"),
            F.substring(rest, _GROUP + 1, _GROUP).cast("decimal(18,0)").alias("low"))))


def long_amount(price: Column, quantity: Column, discount: Column) -> Column:
    """The same amount for any numbers, split for exact sums (cents, high, low); NULL beyond 38 digits.

    Prices and discounts count as the decimal numbers they print as.
    """
    def net(v: Column) -> Column:
        p, q, d = v["p"], v["q"], v["d"]
        decimals = F.greatest(d["places"], F.lit(0))
        off = F.try_multiply(d["n"].cast("decimal(38,0)"), _ten_to(F.greatest(-d["places"], F.lit(0))))
        left = F.try_subtract(F.try_multiply(_ten_to(decimals), F.lit(100).cast("decimal(3,0)")), off)
        whole = F.try_multiply(p["n"], q["n"])
        return F.when(d["n"] == 0, F.struct(whole.alias("n"), (p["places"] + q["places"]).alias("places"))).otherwise(
            F.struct(F.try_multiply(whole, left).cast("decimal(38,0)").alias("n"), (p["places"] + q["places"] + decimals + 2).alias("places")))

    numbers = F.struct(_digits(price).alias("p"), _digits(quantity).alias("q"), _digits(F.abs(discount)).alias("d"))
    split = bound(bound(numbers, net), lambda a: F.when(a["n"].isNotNull() & (a["places"] <= MOST_DIGITS), _split(a)))
    return bound(split, lambda s: F.when(s["cents"].isNotNull(), s))


def total_in_cents(units: Column, amounts: Column) -> Column:
    """Exact sum of ``amount_in_units`` and ``long_amount`` values, rounded once to whole cents, half up; NULL beyond 38 digits."""
    def zero_if_none(total: Column) -> Column:
        return F.coalesce(total, F.lit(0).cast("decimal(38,0)"))

    def whole(number: Column, part: int) -> Column:
        """``number`` divided by ``part`` without its remainder."""
        unit = F.lit(part).cast("decimal(19,0)")
        return ((number - number % unit) / unit).cast("decimal(38,0)")

    short = zero_if_none(F.sum(units.cast("decimal(19,0)")))
    low, high = zero_if_none(F.sum(amounts["low"])), zero_if_none(F.sum(amounts["high"]))
    in_cent = UNITS // 100
    further = high + whole(low, 10**_GROUP) + short % in_cent * F.lit(10**_GROUP // in_cent).cast("decimal(11,0)")
    up = (further % F.lit(10**_GROUP).cast("decimal(19,0)") * 2 >= 10**_GROUP).cast("int")
    more = (whole(short, in_cent) + whole(further, 10**_GROUP) + up).cast("decimal(38,0)")
    any_long = F.count(amounts["cents"]) > 0
    return F.when(any_long, F.try_add(F.try_sum(amounts["cents"]), more)).otherwise(more)


def float_text(col: Column) -> Column:
    """A double printed with at least one decimal: -5.0, 101.0, 2.5."""
    return col.cast("string")


def round_ratio(num: Column, den: Column, places: int) -> Column:
    """Whole numbers num / den rounded half away from zero to ``places``, exactly, as double.

    Decimal division keeps only a few places for large operands, which can move
    a value that lies just below a rounding tie onto it; scaling first and
    dividing whole numbers avoids that.  NULL when den is 0.
    """
    scaled = int_div_round(num.cast("decimal(38,0)") * F.lit(10**places), den)
    return (scaled.cast("decimal(38,0)") / F.lit(10**places)).cast("double")


def pct(count: Column, total: Column, places: int) -> Column:
    """100 * count / total rounded half away from zero, as double; NULL when total is 0."""
    return round_ratio(count * F.lit(100), total, places)


def int_div_round(num: Column, den: Column) -> Column:
    """Integer num / den rounded half away from zero, exactly; NULL when den is 0."""
    x = F.abs(num).cast("decimal(38,0)") * 2 + F.abs(den).cast("decimal(38,0)")
    y = F.abs(den).cast("decimal(38,0)") * 2
    # (x - x mod y) / y is a whole number, so the decimal division is exact.
    q = ((x - x % y) / y).cast("long")
    return F.when(den != 0, (F.signum(num) * F.signum(den)).cast("long") * q)
