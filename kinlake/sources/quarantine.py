"""Write validated rows, routing failures to a quarantine partition."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import size, when

from kinlake.sources.folders import write_and_read

ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def write_with_quarantine(
    df: DataFrame, reasons_column: str, output_dir: str
) -> DataFrame:
    """Write rows without reasons to ``screening=accepted`` and the others to ``screening=quarantined``.

    One pass writes both into the new ``folder``, so the checks run once. Returns all rows as stored, with
    the column ``screening``.
    """
    labeled_df = df.withColumn(
        "screening", when(size(reasons_column) == 0, ACCEPTED).otherwise(QUARANTINED)
    )
    return write_and_read(labeled_df, output_dir, partition_by="screening")
