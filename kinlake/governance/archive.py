"""Archive of each user's data across all stores, for serving data subject access requests."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    count,
    explode,
    from_json,
    inline,
    length,
    lit,
    lower,
    pmod,
    struct,
    to_json,
    transform,
    when,
)

from kinlake.functions.ids import uuid5_key
from kinlake.governance.erasure import OWNER_COLUMNS, PERSONAL_DATA_TABLES
from kinlake.operators.joins import broadcast_if_small, skew_join
from kinlake.operators.rows import union_all
from kinlake.runtime import materialize
from kinlake.schemas import USERS, Table
from kinlake.sources.folders import Folders

NUM_BUCKETS = 64
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class UserArchive:
    """JSON Lines archive of ``user_id``, ``table_name`` and row ``values``, partitioned by ``user_id % buckets``.

    Each write creates a new version, and reads use the latest complete version. Cleanup of older versions is
    left to the storage retention policy. Reads and writes must use the same number of buckets.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = NUM_BUCKETS):
        self._spark = spark
        self._folders = Folders(spark, folder)
        self._buckets = buckets

    def write(self, tables: Mapping[Table, DataFrame]) -> None:
        """Archive each raw row once for every known user who owns it."""
        users_df = materialize(
            tables[USERS].select("id", uuid5_key("user", "id").alias("uuid"))
        )
        users_df = broadcast_if_small(users_df, users_df.count())
        serialized_df = union_all(
            _serialize_user_records(table, df, users_df) for table, df in tables.items()
        )
        bucketed_df = serialized_df.select(
            "value", pmod("owner", lit(self._buckets)).alias("bucket")
        )
        version = max(self._editions(), default=0) + 1
        bucketed_df.hint("rebalance", "bucket").write.partitionBy("bucket").text(
            self._folder(version)
        )

    def records(self, user_id: int | None = None) -> DataFrame:
        """Read archived records with ``values`` as a JSON string. Filtering by user scans only that user's bucket."""
        complete_versions = [
            version
            for version in self._editions()
            if self._folders.is_complete(self._folder(version))
        ]
        if not complete_versions:
            raise FileNotFoundError(f"No finished archive in {self._folders.root}")
        schema = "user_id bigint, table_name string, values string, bucket bigint"
        records_df = self._spark.read.schema(schema).json(
            self._folder(max(complete_versions)), mode="FAILFAST"
        )
        if user_id is not None:
            records_df = records_df.filter(
                (col("bucket") == user_id % self._buckets) & (col("user_id") == user_id)
            )
        return records_df.drop("bucket")

    def totals(self) -> DataFrame:
        """Read the archive and return record, null and character counts and the latest timestamp per user and table."""
        metrics = [
            when(col("table_name") == table.name, _parse_measures(table))
            for table in PERSONAL_DATA_TABLES
        ]
        metrics_df = self.records().select(
            "user_id", "table_name", inline(coalesce(*metrics))
        )
        return metrics_df.groupBy("user_id", "table_name").agg(
            count("*").alias("records"),
            F.sum("null_cells").alias("null_cells"),
            F.sum("text_chars").alias("text_chars"),
            F.max("last_time").alias("last_time"),
        )

    def _folder(self, version: int) -> str:
        return f"{self._folders.root}/{version}"

    def _editions(self) -> list[int]:
        return [
            int(name)
            for name in self._folders.names(self._folders.root)
            if name.isdecimal()
        ]


def _serialize_user_records(
    table: Table, df: DataFrame, users_df: DataFrame
) -> DataFrame:
    owner_cols = [
        column for owner_table, column in OWNER_COLUMNS if owner_table is table
    ]
    uses_uuid = table.columns[owner_cols[0]] == "string"
    owner_ids = array_distinct(array(*map(lower if uses_uuid else col, owner_cols)))
    exploded_df = df.select(
        explode(owner_ids).alias("key"), struct(*table.columns).alias("values")
    )
    matched_df = skew_join(
        exploded_df,
        users_df.select(col("uuid" if uses_uuid else "id").alias("key"), "id"),
        "key",
    )
    record = struct(
        col("id").alias("user_id"), lit(table.name).alias("table_name"), "values"
    )
    return matched_df.select(
        col("id").alias("owner"), to_json(record, JSON_OPTIONS).alias("value")
    )


def _parse_measures(table: Table) -> Column:
    """Compute a record's metrics in a single-element array so that its JSON is parsed only once."""

    def compute_metrics(row: Column) -> Column:
        lengths = [
            coalesce(length(row[name]), lit(0)) for name in table.columns_of("string")
        ]
        timestamps = [row[name] for name in table.columns_of("timestamp")]
        return struct(
            sum(row[name].isNull().cast("int") for name in table.columns).alias(
                "null_cells"
            ),
            sum(lengths, lit(0)).alias("text_chars"),
            array_max(array(lit(None).cast("timestamp"), *timestamps)).alias(
                "last_time"
            ),
        )

    return transform(
        array(from_json("values", table.ddl, JSON_OPTIONS)), compute_metrics
    )
