"""Row-level validation that reports failed checks by name."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, when


def get_failed_checks(checks: Mapping[str, Column]) -> Column:
    """Return the names of the checks that evaluate to false or null, sorted alphabetically."""
    failure_labels = [when(checks[name], "").otherwise(name) for name in sorted(checks)]
    return array_remove(array(*failure_labels), "")
