"""Optional domain validation rules, stricter than cleaning. Failing rows are quarantined, not dropped."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, size, when

from kinlake.functions.checks import get_failed_checks
from kinlake.functions.numbers import is_finite
from kinlake.operators.rows import union_with_label
from kinlake.runtime import run_concurrently
from kinlake.schemas import ACTIVITIES, PURCHASES, READ_MARKS, Table
from kinlake.sources.quarantine import write_with_quarantine

# Allowed values that the app is expected to write.
CURRENCIES = ("EUR", "USD", "GBP")
ACTIVITY_TYPES = ("event", "meeting", "training")
ACTIVITY_STATUSES = ("planned", "ongoing", "done")
READ_STATUSES = ("read", "unread")

# Each rule is named after the column that it checks.
RULES: Mapping[Table, Mapping[str, Callable[[Column], Column]]] = {
    PURCHASES: {
        "amount": lambda amount: is_finite(amount) & (amount >= 0),
        "currency": lambda currency: currency.isin(*CURRENCIES),
    },
    ACTIVITIES: {
        "activity_type": lambda activity_type: activity_type.isin(*ACTIVITY_TYPES),
        "status": lambda status: status.isin(*ACTIVITY_STATUSES),
    },
    READ_MARKS: {"status": lambda status: status.isin(*READ_STATUSES)},
}


def check_rules(table: Table, df: DataFrame) -> DataFrame:
    """Add ``broken_rules``, the sorted names of the rules each row violates. Nulls count as violations."""
    checks = {column: rule(col(column)) for column, rule in RULES[table].items()}
    return df.withColumn("broken_rules", get_failed_checks(checks))


def quarantine(
    spark: SparkSession, tables: Mapping[Table, DataFrame], output_dir: str
) -> DataFrame:
    """Write each table's valid and invalid rows to separate partitions, and count the written rows per verdict.

    A verdict is ``ok`` or a comma-separated list of the violated rules.
    """

    def validate_and_write(table: Table) -> tuple[str, DataFrame]:
        saved_df = write_with_quarantine(
            check_rules(table, tables[table]),
            "broken_rules",
            f"{output_dir}/{table.name}",
        )
        return table.name, saved_df.select("broken_rules")

    results_by_table = dict(
        run_concurrently(
            spark, [partial(validate_and_write, table) for table in tables]
        )
    )
    verdict = when(size("broken_rules") == 0, "ok").otherwise(
        array_join("broken_rules", ",")
    )
    grouped = union_with_label(results_by_table).groupBy(
        "table_name", verdict.alias("verdict")
    )
    return grouped.agg(count("*").alias("row_count"))
