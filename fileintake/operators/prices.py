"""Sales whose price is far from what the product usually costs: slips that pass every rule for a single line."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Prices count as the decimal numbers they print as.  Those with up to 16 digits before and 12 after the
# point are compared exactly, as products with a factor of this type still fit; others as doubles.
_PRICE, _FACTOR = "decimal(28,12)", "decimal(9,4)"
# Prices are ranked within ranges, this many for each doubling.
_RANGES = 64


def _exact(price: Column) -> Column:
    number = price.cast("string").try_cast(_PRICE)
    return F.when(number.cast("double") == price, number)


def usual_prices(sales: DataFrame) -> DataFrame:
    """Per product: its number of sales and the two middle prices ``low`` and ``high``, equal for an odd number.

    Sales are first counted by price.  A product's price ranges are then ranked, and only within the ranges
    that hold the middle are single prices ranked, so a product with most of the sales is no burden.
    """
    prices = sales.groupBy("product", "price").agg(F.count(F.lit(1)).alias("n")).withColumn("range", F.floor(F.log2("price") * _RANGES))
    ranges = prices.groupBy("product", "range").agg(F.sum("n").alias("_n"))
    upto, onwards = (F.sum("_n").over(Window.partitionBy("product").orderBy(order)) for order in (F.asc("range"), F.desc("range")))
    ranges = ranges.select("product", "range", "_n", (upto + onwards - F.col("_n")).alias("sales"), (upto - F.col("_n")).alias("_before"))
    middles = {"low": F.floor((F.col("sales") + 1) / 2), "high": F.floor(F.col("sales") / 2) + 1}
    middle = ranges.filter((F.col("_before") < middles["high"]) & (F.col("_before") + F.col("_n") >= middles["low"])).drop("_n")
    upto = F.col("_before") + F.sum("n").over(Window.partitionBy("product", "range").orderBy("price"))
    ranked = prices.join(middle, ["product", "range"]).withColumn("_upto", upto)
    return ranked.groupBy("product").agg(
        F.first("sales").alias("sales"), *[F.min(F.when(F.col("_upto") >= rank, F.col("price"))).alias(name) for name, rank in middles.items()])


def price_outliers(sales: DataFrame, factor: float = 10) -> DataFrame:
    """Sales that cost more than ``factor`` times the product's median price, or less than the median divided by it.

    ``sales`` are stored rows with file_id, line_no, product and price, which are read twice.
    """
    low, high, price = F.col("low"), F.col("high"), F.col("price")
    both = (_exact(low) + _exact(high)).cast(_PRICE)
    usual = F.coalesce((both * F.lit(Decimal("0.5"))).cast("double"), low / 2 + high / 2)
    products = usual_prices(sales).select("product", "sales", both.alias("_both"), usual.alias("usual_price"))
    times = F.lit(Decimal(str(factor))).cast(_FACTOR)
    twice = (_exact(price) * 2).cast(_PRICE)
    exactly = (twice > F.col("_both") * times) | (twice * times < F.col("_both"))
    nearly = (price > F.col("usual_price") * factor) | (price * factor < F.col("usual_price"))
    return sales.join(products, "product").filter(F.coalesce(exactly, nearly)).select(
        "file_id", "line_no", "product", "price", "usual_price", "sales")
