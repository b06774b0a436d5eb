"""One line per day for the whole service, put together from what files, sales, sessions and logs say."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fileintake.operators.ledger import date_of, revenue

_DAY = 86_400


def utc_day(time: Column) -> Column:
    """The date of an instant in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / _DAY).cast("int"))


def daily_overview(graded: DataFrame, uploads: DataFrame, entries: DataFrame, sessions: DataFrame, errors: DataFrame) -> DataFrame:
    """Per UTC day: uploaded and failed files, sales and revenue, sessions and their users, errors in the logs.

    ``graded`` are file results, ``uploads`` (file_id, uploaded_at), ``entries`` ledger entries, ``sessions``
    (user_id, start) and ``errors`` log lines with their time.  What has no real date is left out.
    """
    one = F.count(F.lit(1))
    by_user = sessions.groupBy(utc_day(F.col("start")).alias("day"), "user_id").agg(one.alias("n"))
    parts = [
        graded.join(uploads, "file_id").groupBy(utc_day(F.col("uploaded_at")).alias("day")).agg(
            one.alias("files"), F.count_if(F.col("status") == "error").alias("failed_files")),
        revenue(entries.withColumn("day", date_of(F.col("sale_date"))), "day").select("day", F.col("records").alias("sales"), "net"),
        by_user.groupBy("day").agg(F.sum("n").alias("sessions"), one.alias("users")),
        errors.groupBy(utc_day(F.col("time")).alias("day")).agg(one.alias("log_errors")),
    ]
    days = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).filter(F.col("day").isNotNull())
    # Each figure comes from one part, so a day has at most one value of it.
    found = days.groupBy("day").agg(*[F.max(c).alias(c) for c in days.columns if c != "day"])
    counts = {c: F.coalesce(c, F.lit(0)) for c in ("files", "failed_files", "sales", "sessions", "users", "log_errors")}
    net = F.when(F.col("sales").isNull(), F.lit(0).cast("decimal(38,2)")).otherwise(F.col("net"))
    return found.withColumns({**counts, "net": net}).select(
        "day", "files", "failed_files", "sales", "net", "sessions", "users", "log_errors")
