"""Silver and gold tables computed on demand from the sources, for analysis without a data lake."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from kinlake import defaults
from kinlake.functions.times import start_of_day, utc_date
from kinlake.gold.activity import user_activity_per_day
from kinlake.gold.impact import (
    count_sends,
    notif_impact_per_day,
    sum_session_duration_after_sends,
)
from kinlake.gold.sessions import reconstruct_sessions
from kinlake.schemas import (
    MESSAGES,
    NOTIFICATIONS,
    PURCHASES,
    READ_MARKS,
    SESSION_EVENTS,
    Table,
)
from kinlake.silver.cleaning import clean
from kinlake.sources.stores import ParquetStore


class Views:
    """Lazy views over a directory of source tables. Nothing is materialized, so filters push down to the scans."""

    def __init__(
        self, spark: SparkSession, data_dir: str, cutoff: datetime = defaults.CUTOFF
    ):
        self._store = ParquetStore(spark, data_dir)
        self._cutoff = cutoff

    def raw(self, table: Table) -> DataFrame:
        """Read a source table without transformations."""
        return self._store.read(table)

    def silver(self, table: Table) -> DataFrame:
        """Read and clean a full source table."""
        return clean(table, self.raw(table), self._cutoff)

    def sessions(self) -> DataFrame:
        """Return all complete sessions."""
        return reconstruct_sessions(self.silver(SESSION_EVENTS))

    def activity(self, since: date | None = None) -> DataFrame:
        """Return the daily user activity gold table. If ``since`` is set, earlier events are skipped at the scan."""
        inputs = {
            table: self.silver(table) for table in (SESSION_EVENTS, MESSAGES, PURCHASES)
        }
        if since:
            inputs = {
                table: df.filter(df[table.time_column] >= start_of_day(since))
                for table, df in inputs.items()
            }
        return user_activity_per_day(*inputs.values())

    def impact(self, only_successful: bool = False) -> DataFrame:
        """Return the notification impact gold table."""
        inputs = map(self.silver, (NOTIFICATIONS, READ_MARKS, SESSION_EVENTS))
        return notif_impact_per_day(*inputs, only_successful=only_successful)

    def latest_impact(self, days: int) -> DataFrame:
        """Return impact rows for the latest ``days`` dates, dropping earlier sends and sessions before windowing."""
        notifications_df = self.silver(NOTIFICATIONS)
        dates_df = (
            notifications_df.select(utc_date("notification_time").alias("day"))
            .dropna()
            .distinct()
        )
        latest_dates = dates_df.orderBy(desc("day")).limit(days).collect()
        start_time = (
            start_of_day(latest_dates[-1].day) if latest_dates else self._cutoff
        )
        send_counts_df = count_sends(
            notifications_df.filter(col("notification_time") >= start_time),
            self.silver(READ_MARKS),
        )
        return sum_session_duration_after_sends(
            send_counts_df, self.sessions().filter(col("session_start") >= start_time)
        )
