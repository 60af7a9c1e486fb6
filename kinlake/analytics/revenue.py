"""Revenue metrics and purchase patterns computed from cleaned purchases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    isnull,
    lag,
    lit,
    trunc,
    unix_micros,
    when,
)

from kinlake.functions.numbers import floor_div, to_money, sum_or_zero
from kinlake.functions.times import MICROS_PER_MINUTE, elapsed_micros, utc_date
from kinlake.operators.ranking import first_per_key
from kinlake.operators.rows import drop_incomplete_rows

UNKNOWN_CURRENCY = "UNKNOWN"
ROLLUP_PLACEHOLDER = "*"
PURCHASE_KEY = ("user_id", "purchase_id")


def prepare_purchases(purchases: DataFrame) -> DataFrame:
    """Drop purchases without a timestamp and fill null currencies with ``UNKNOWN_CURRENCY``."""
    return drop_incomplete_rows(purchases, "purchase_time").fillna(
        UNKNOWN_CURRENCY, ["currency"]
    )


def deduplicate_purchases(purchases: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate retries by user and purchase id, keeping the earliest row and breaking ties by lowest amount.

    Any ``extra_aggs`` are computed over all attempts of each purchase.
    """
    order_cols = ("purchase_time", "amount", "currency")
    attempts = prepare_purchases(purchases).select(*PURCHASE_KEY, *order_cols)
    return first_per_key(attempts, PURCHASE_KEY, order_cols, *extra_aggs)


def compute_revenue_by_product_and_currency(purchases: DataFrame) -> DataFrame:
    """Aggregate purchases, buyers, gross, refunds and net by currency, month and product type, with subtotals.

    ``level`` is ``product``, ``month`` or ``currency``. The grand total is omitted because it would mix currencies.
    """
    amount = col("amount")
    group_cols = ["currency", "month", "product_type"]
    totals = (
        prepare_purchases(purchases)
        .withColumns(
            {
                "month": trunc(utc_date("purchase_time"), "month"),
                "amount": to_money(amount),
            }
        )
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            count("*").alias("purchases"),
            count_distinct("user_id").alias("buyers"),
            sum_or_zero(when(amount > 0, amount)).alias("gross"),
            sum_or_zero(when(amount < 0, -amount)).alias("refunds"),
        )
    )
    level = (
        when(isnull("month"), "currency")
        .when(isnull("product_type"), "month")
        .otherwise("product")
    )
    return totals.select(
        level.alias("level"),
        "currency",
        coalesce(date_format("month", "yyyy-MM"), lit(ROLLUP_PLACEHOLDER)).alias(
            "month"
        ),
        coalesce("product_type", lit(ROLLUP_PLACEHOLDER)).alias("product_type"),
        "purchases",
        "buyers",
        col("gross").cast("double"),
        col("refunds").cast("double"),
        (col("gross") - col("refunds")).cast("double").alias("net"),
    )


def purchase_bursts(
    purchases: DataFrame, max_gap: int = 5 * MICROS_PER_MINUTE, min_purchases: int = 5
) -> DataFrame:
    """Find bursts of a user's distinct purchases, each within ``max_gap`` microseconds of the previous one.

    Purchases in the same time bucket of width ``max_gap`` always belong to the same burst, so they are pre-aggregated.
    The window then runs on one row per user and bucket, bounding its size by the time range, not the purchase count.
    """
    bucket_totals = (
        deduplicate_purchases(purchases)
        .groupBy(
            "user_id", floor_div(unix_micros("purchase_time"), max_gap).alias("stretch")
        )
        .agg(
            F.min("purchase_time").alias("first_time"),
            F.max("purchase_time").alias("last_time"),
            count("*").alias("purchases"),
            F.sum(to_money(col("amount"))).alias("amount"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("stretch")
    return (
        bucket_totals.withColumn(
            "starts_run",
            elapsed_micros(lag("last_time").over(user_window), "first_time") > max_gap,
        )
        .withColumn("run", count_if("starts_run").over(user_window))
        .groupBy("user_id", "run")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("purchases").alias("purchases"),
            F.sum("amount").cast("double").alias("total_amount"),
        )
        .filter(col("purchases") >= min_purchases)
        .drop("run")
    )
