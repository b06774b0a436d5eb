"""Sales CSV files: lenient metrics path and strict audit path.

Input is ``csv_lines(file_id, line_no, line)``: the physical lines of every
sales file, line 1 usually a header.  Lines are split on every comma with no
quoting; a sale has six fields: date, product, category, unit price, quantity
and discount percent.

Two rule sets coexist on purpose:

* the metrics path (``sales_scan`` -> ``sales_valid`` -> ``sales_net`` ->
  ``sales_summary``) reads untrimmed fields by numeric prefix, checks only the
  numeric ranges and silently drops what it cannot use;
* the audit path (``sales_check`` -> ``sales_rejects`` / ``sales_quality``)
  trims fields, checks every field and explains each failure.

Money is exact: price and discount count as the decimal numbers they print as, amounts are summed as
whole numbers, and a file's total is rounded once to cents.  An amount overflows only when it
needs more than 38 digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fileintake.functions.numbers import (
    FLOAT_PREFIX, INT_PREFIX, UNITS, amount_in_units, float_text, long_amount, pct, total_in_cents,
)
from fileintake.functions.pinning import with_pinned_columns
from fileintake.functions.text import head, is_blank, utrim
from fileintake.operators.lines import once_per_line

FIELDS = 6


def stored_data_lines(csv_lines: DataFrame) -> DataFrame:
    """Stored rows after line 1 (which is dropped by position whatever it holds), copies included."""
    return csv_lines.filter(F.col("line_no") > 1).select("file_id", "line_no", "line")


def _field(i: int) -> Column:
    return F.get(F.col("_f"), i)


def _with_numbers(df: DataFrame, field) -> DataFrame:
    """Add price, quantity and discount read by prefix from ``field(3..5)``.

    Each prefix is extracted once into its own column and the values are built
    from it in later projections: Spark keeps an expensive expression that is
    referenced several times in its own projection instead of repeating it.
    """
    t = df.withColumns({
        "_pt": F.regexp_extract(field(3), FLOAT_PREFIX, 0),
        "_qt": F.regexp_extract(field(4), INT_PREFIX, 0),
        "_dt": F.regexp_extract(field(5), FLOAT_PREFIX, 0),
    })
    v = t.withColumns({
        "quantity": F.when(F.col("_qt") != "", F.col("_qt").try_cast("long")),
    })
    return _with_doubles(v).drop("_qt")


def _with_doubles(df: DataFrame) -> DataFrame:
    """Add price and discount as doubles from their prefix texts ``_pt`` and ``_dt`` (kept)."""
    inf = F.lit(float("inf"))
    v = df.withColumns({
        "_pd": F.when(F.col("_pt") != "", F.col("_pt").try_cast("double")),
        "_dd": F.when(F.col("_dt") != "", F.col("_dt").try_cast("double")),
    })
    return v.withColumns({
        "price": F.when(F.abs("_pd") != inf, F.col("_pd")),
        "discount": F.when(F.abs("_dd") != inf, F.col("_dd")),
    }).drop("_pd", "_dd")


def _parsed(lines: DataFrame) -> DataFrame:
    """``lines`` with the metrics path's fields and exact amounts (hidden columns start with _)."""
    lines = lines.withColumn("_f", F.split(F.col("line"), ",", -1))
    parsed = _with_numbers(
        lines.select(
            "file_id",
            "line_no",
            "line",
            "_f",
            (F.size("_f") == FIELDS).alias("_six"),
            _field(0).alias("sale_date"),
            _field(1).alias("product"),
            _field(2).alias("category"),
        ),
        _field,
    ).drop("_f")
    scanned = F.col("_six") & F.col("price").isNotNull() & F.col("quantity").isNotNull() & F.col("discount").isNotNull()
    valid = (
        F.col("_scanned")
        & (F.col("price") > 0)
        & (F.col("quantity") > 0)
        & F.col("discount").between(F.lit(0.0), F.lit(100.0))
    )
    return with_pinned_columns(parsed.withColumns({"_scanned": scanned, "_blank": is_blank(F.col("line"))}), {"_valid": valid})


def _with_amounts(sales: DataFrame) -> DataFrame:
    """Add a valid sale's net amount: ``_units`` as a rule, ``_long`` when it takes more digits, neither when it overflows."""
    numbers = F.col("price"), F.col("quantity"), F.col("discount")
    units = with_pinned_columns(sales, {"_units": F.when(F.col("_valid"), amount_in_units(*numbers))})
    return units.withColumn("_long", F.when(F.col("_valid") & F.col("_units").isNull(), long_amount(*numbers)))


SCAN_COLUMNS = ["file_id", "line_no", "sale_date", "product", "category", "price", "quantity", "discount"]


def _sale_rows(csv_lines: DataFrame, keep: str) -> DataFrame:
    """Sale rows passing ``keep``, parsed and filtered where the lines are read.

    Only the kept rows' fields and number texts are deduplicated; price and discount are
    turned into doubles from their texts afterwards, since grouping on doubles would rewrite -0.0 as 0.0.
    """
    p = _parsed(stored_data_lines(csv_lines)).filter(keep)
    return _with_doubles(once_per_line(p.select("file_id", "line_no", "sale_date", "product", "category", "_pt", "quantity", "_dt")))


def sales_scan(csv_lines: DataFrame) -> DataFrame:
    """Typed sale rows by the lenient rules: six fields and a numeric prefix in each number field."""
    return _sale_rows(csv_lines, "_scanned").select(*SCAN_COLUMNS)


def sales_valid(csv_lines: DataFrame) -> DataFrame:
    """Sale rows with price > 0, quantity > 0 and discount from 0 to 100 inclusive."""
    return _sale_rows(csv_lines, "_valid").select(*SCAN_COLUMNS)


def valid_sales(csv_lines: DataFrame) -> DataFrame:
    """The rows of ``sales_valid`` with their exact net amounts (``_units`` or ``_long``) and whether these overflow."""
    sales = _with_amounts(_sale_rows(csv_lines, "_valid").withColumn("_valid", F.lit(True)))
    return sales.withColumn("overflow", F.col("_units").isNull() & F.col("_long").isNull())


def sales_net(csv_lines: DataFrame) -> DataFrame:
    """Valid rows with gross, discount amount and net; NULL amounts when they overflow."""
    gross = F.col("price") * F.col("quantity")
    off = gross * F.col("discount") / 100
    ok = ~F.col("overflow")
    return valid_sales(csv_lines).select(
        "file_id", "line_no", "product", "price", "quantity", "discount",
        F.when(ok, gross).alias("gross"),
        F.when(ok, off).alias("discount_amount"),
        F.when(ok, F.coalesce(F.col("_units") / F.lit(float(UNITS)), gross - off)).alias("net"),
    )


def sales_file_metrics(csv_lines: DataFrame) -> DataFrame:
    """Per file, in one aggregate: data lines, valid records, products, exact total, overflow.

    Lines are parsed where they are stored and only the per-line figures are
    deduplicated.  Partial aggregation runs before the shuffle on file_id, so a
    file holding a large share of all lines costs one small row per input
    partition; the distinct product count is first spread over (file_id, product).
    """
    valid = F.col("_valid")
    p = once_per_line(
        _with_amounts(_parsed(stored_data_lines(csv_lines))).select(
            "file_id", "line_no", "_blank", "_valid", F.when(valid, F.col("product")).alias("_product"), "_units", "_long",
        )
    )
    return p.groupBy("file_id").agg(
        F.count_if(~F.col("_blank")).alias("data_lines"),
        F.count_if(F.col("_valid")).alias("valid_records"),
        F.count_distinct(F.col("_product")).alias("unique_products"),
        total_in_cents(F.col("_units"), F.col("_long")).alias("_cents"),
        F.bool_or(valid & F.col("_units").isNull() & F.col("_long").isNull()).alias("_any_overflow"),
    ).select(
        "file_id",
        "data_lines",
        "valid_records",
        "unique_products",
        (F.col("_cents") * F.lit(0.01).cast("decimal(2,2)")).cast("decimal(38,2)").alias("total_sales"),
        (F.coalesce(F.col("_any_overflow"), F.lit(False)) | (F.col("_cents").isNull() & (F.col("valid_records") > 0))).alias(
            "overflow"
        ),
    )


def sales_summary(catalog: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Per supported CSV file: valid records, distinct products, net revenue in cents.

    Files with no lines get zeros; files with an overflowing row are left out
    (they are errors in the file results).
    """
    files = catalog.filter((F.col("file_type") == "csv") & F.col("problem").isNull()).select("file_id")
    m = sales_file_metrics(csv_lines)
    out = files.join(m, "file_id", "left").filter(~F.coalesce(F.col("overflow"), F.lit(False)))
    return out.select(
        "file_id",
        F.coalesce("valid_records", F.lit(0)).cast("long").alias("valid_records"),
        F.coalesce("unique_products", F.lit(0)).cast("long").alias("unique_products"),
        F.coalesce("total_sales", F.lit(0).cast("decimal(38,2)")).alias("total_sales"),
    )


# --- audit path -------------------------------------------------------------

def _t(i: int) -> Column:
    return F.col(f"_t{i}")


def _violations() -> Column:
    """Audit messages from the staged columns of ``_audited`` (trimmed fields and numbers)."""
    d, q, pr, c, prod, dt = _t(5), _t(4), _t(3), _t(2), _t(1), _t(0)
    dv, qv, pv = F.col("discount"), F.col("quantity"), F.col("price")

    def number_rule(text: Column, value: Column, name: str, bad: Column, bad_msg: Column) -> Column:
        return (
            F.when(text == F.lit(""), F.lit(f"Empty {name}"))
            .when(value.isNull(), F.concat(F.lit(f"Invalid {name}: '"), text, F.lit("'")))
            .when(bad, bad_msg)
        )

    discount = (
        F.when(d == F.lit(""), F.lit("Empty discount"))
        .when(dv.isNull(), F.concat(F.lit("Invalid discount: '"), d, F.lit("'")))
        .when(dv < 0, F.concat(F.lit("Negative discount: "), float_text(dv), F.lit("%")))
        .when(dv > 100, F.concat(F.lit("Discount too high: "), float_text(dv), F.lit("% (max 100%)")))
    )
    quantity = number_rule(
        q, qv, "quantity", qv <= 0,
        F.concat(F.lit("Quantity must be positive (found: "), qv.cast("string"), F.lit(")")),
    )
    price = number_rule(
        pr, pv, "price", pv <= 0,
        F.concat(F.lit("Price must be positive (found: "), float_text(pv), F.lit(")")),
    )
    category = F.when(c == F.lit(""), F.lit("Empty category"))
    product = F.when(prod == F.lit(""), F.lit("Empty product name"))
    date = F.when(dt == F.lit(""), F.lit("Empty date")).when(
        F.length(dt) < 8, F.lit("Invalid date format (too short)")
    )
    field_rules = F.array_compact(F.array(discount, quantity, price, category, product, date))
    n = F.col("_n")
    count_rule = F.array(F.concat(F.lit("Incomplete line ("), n.cast("string"), F.lit(f" fields instead of {FIELDS})")))
    return F.when(n != FIELDS, count_rule).otherwise(field_rules)


def _audited(lines: DataFrame) -> DataFrame:
    """Non-blank lines with their trimmed fields, numbers and audit violations."""
    f = lines.withColumn("_f", F.split(F.col("line"), ",", -1))
    tf = f.withColumns({"_n": F.size("_f"), **{f"_t{i}": utrim(F.get(F.col("_f"), i)) for i in range(FIELDS)}})
    staged = _with_numbers(tf.drop("_f"), _t)
    return with_pinned_columns(staged, {"violations": _violations()}).withColumn(
        "is_valid", F.size("violations") == 0
    )


def _checked(csv_lines: DataFrame) -> DataFrame:
    """Stored non-blank data lines, copies included, with their audit violations (line kept for excerpts)."""
    lines = stored_data_lines(csv_lines).filter(~is_blank(F.col("line")))
    return _audited(lines).select("file_id", "line_no", "line", "violations", "is_valid")


def sales_check(csv_lines: DataFrame) -> DataFrame:
    """Every non-blank data line with all its audit failures, in the rule order."""
    return once_per_line(_checked(csv_lines).select("file_id", "line_no", "violations", "is_valid"))


def _excerpt(line: Column) -> Column:
    return F.concat(head(line, 51), F.when(F.length(line) > 50, F.lit("...")).otherwise(F.lit("")))


def rejected_sales_lines(csv_lines: DataFrame) -> DataFrame:
    """Failing stored lines, copies included, with their joined messages and an excerpt."""
    return _checked(csv_lines).filter(~F.col("is_valid")).select(
        "file_id", "line_no", F.array_join("violations", ", ").alias("message"), _excerpt(F.col("line")).alias("excerpt"))


def sales_rejects(csv_lines: DataFrame) -> DataFrame:
    """Quarantine rows: failing lines with physical line numbers, joined messages and an excerpt.

    Only failing lines, already reduced to message and excerpt, are deduplicated.
    """
    return once_per_line(rejected_sales_lines(csv_lines))


def sales_line_audit(csv_lines: DataFrame) -> DataFrame:
    """One narrow row per data line: whether it is blank or valid, and the quarantine fields of a failing line.

    The audit job stores this once and derives both the quarantine table and
    the quality profile from it, so the lines are read and checked only once.
    ``message`` and ``excerpt`` are NULL unless the line fails.
    """
    lines = stored_data_lines(csv_lines).withColumn("_blank", is_blank(F.col("line")))
    a = _audited(lines)
    bad = ~F.col("_blank") & ~F.col("is_valid")
    return once_per_line(
        a.select(
            "file_id",
            "line_no",
            F.col("_blank").alias("blank"),
            (~F.col("_blank") & F.col("is_valid")).alias("valid"),
            F.when(bad, F.array_join("violations", ", ")).alias("message"),
            F.when(bad, _excerpt(F.col("line"))).alias("excerpt"),
        )
    )


def rejects_from_audit(line_audit: DataFrame) -> DataFrame:
    """The quarantine rows of a stored ``sales_line_audit`` table."""
    return line_audit.filter(F.col("message").isNotNull()).select("file_id", "line_no", "message", "excerpt")


def sales_line_profile(csv_lines: DataFrame, line_audit: DataFrame | None = None) -> DataFrame:
    """Per file: valid, invalid and blank data lines (files without data lines are absent)."""
    if line_audit is None:
        line_audit = sales_line_audit(csv_lines)
    return line_audit.groupBy("file_id").agg(
        F.count_if("valid").alias("valid_lines"),
        F.count_if(~F.col("blank") & ~F.col("valid")).alias("invalid_lines"),
        F.count_if("blank").alias("blank_lines"),
    )


def sales_quality(catalog: DataFrame, csv_lines: DataFrame, line_audit: DataFrame | None = None) -> DataFrame:
    """Data-quality profile per supported CSV file: line counts, percentages and state.

    ``line_audit`` is a stored ``sales_line_audit`` table when the caller has one.
    """
    files = catalog.filter((F.col("file_type") == "csv") & F.col("problem").isNull()).select("file_id")
    j = files.join(sales_line_profile(csv_lines, line_audit), "file_id", "left")
    valid = F.coalesce("valid_lines", F.lit(0)).cast("long")
    invalid = F.coalesce("invalid_lines", F.lit(0)).cast("long")
    blank = F.coalesce("blank_lines", F.lit(0)).cast("long")
    total = valid + invalid + blank
    state = F.when(total == 0, F.lit("error")).when(invalid > 0, F.lit("partial")).otherwise(F.lit("success"))
    return j.select(
        "file_id",
        total.alias("total_lines"),
        valid.alias("valid_lines"),
        invalid.alias("invalid_lines"),
        blank.alias("blank_lines"),
        pct(valid, total, 2).alias("valid_pct"),
        pct(invalid, total, 2).alias("invalid_pct"),
        state.alias("state"),
    )
