"""One-off, undated snapshot that bootstraps the user table in a new warehouse."""

from pyspark.sql import DataFrame

from kinlake.operators.rows import drop_incomplete_rows
from kinlake.plans.extract import extract_stores
from kinlake.schemas import MESSAGES, NOTIFICATIONS, USER_SNAPSHOT, USERS
from kinlake.sources.lake import Lake, Layer
from kinlake.sources.stores import Sources
from kinlake.sources.warehouse import Warehouse


def run_users_snapshot(sources: Sources, lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Extract users, messages, notifications and graph nodes to bronze, and return the warehouse user table.

    The table is created from users who have an email. An existing table is left unchanged.
    """
    extract_stores(sources, lake, day=None, tables=(USERS, MESSAGES, NOTIFICATIONS))
    lake.write(
        Layer.SILVER,
        USER_SNAPSHOT,
        drop_incomplete_rows(lake.read(Layer.BRONZE, USERS), "email"),
    )
    warehouse.create_if_absent(USER_SNAPSHOT, lake.read(Layer.SILVER, USER_SNAPSHOT))
    return warehouse.read(USER_SNAPSHOT)
