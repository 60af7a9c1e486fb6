"""Schemas of the records that the API accepts, with batch and streaming validation."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, isnull, lit, size, struct, when

from kinlake.functions.checks import get_failed_checks
from kinlake.functions.json_values import (
    json_boolean,
    json_email,
    get_json_field,
    json_ids,
    json_integer,
    parse_json_object,
    json_string,
    json_timestamp,
    json_uuid,
)
from kinlake.records.requests import filter_post_requests
from kinlake.sources.quarantine import ACCEPTED, write_with_quarantine


@dataclass(frozen=True)
class Field:
    """A JSON field definition. ``decode`` returns its value, or null if the type or format is invalid.

    ``presence`` is ``required``, ``optional`` (may be absent or null) or ``lenient`` (never fails validation). A
    ``secret`` field is validated but not stored. ``renamed`` overrides the output column name.
    """

    name: str
    decode: Callable[[Column], Column]
    presence: Literal["required", "optional", "lenient"] = "required"
    secret: bool = False
    renamed: str | None = None

    @property
    def column(self) -> str:
        """The output column name for the decoded value."""
        return self.renamed or self.name


@dataclass(frozen=True)
class RecordType:
    """The body schema of a POST to ``path``, and the key columns if the record type supports upserts."""

    path: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The columns of a decoded record, excluding secret fields."""
        return [field.column for field in self.fields if not field.secret]


SIGN_UP = RecordType(
    "/users",
    (
        Field("firstName", json_string, "optional", renamed="first_name"),
        Field("lastName", json_string, "optional", renamed="last_name"),
        Field("email", json_email),
        Field("password", json_string, secret=True),
    ),
)
NEW_GROUP = RecordType(
    "/groups",
    (
        Field("name", json_string),
        Field("description", json_string, "lenient"),
        Field("users", json_ids, "lenient", renamed="member_ids"),
    ),
)
MESSAGE = RecordType(
    "/messages",
    (
        Field("conversation_id", json_uuid),
        Field("message_id", json_uuid),
        Field("sender_id", json_integer),
        Field("content", json_string),
        Field("created_at", json_timestamp),
    ),
    key=("conversation_id", "message_id"),
)
NOTIFICATION = RecordType(
    "/notifications",
    (
        Field("notification_id", json_uuid),
        Field("user_id", json_integer),
        Field("type", json_string),
        Field("message", json_string),
        Field("read", json_boolean, renamed="is_read"),
        Field("created_at", json_timestamp),
    ),
    key=("notification_id",),
)


def validate(requests: DataFrame, record_type: RecordType) -> DataFrame:
    """Validate each POST request for ``record_type``, returning ``is_valid``, ``errors`` and the decoded columns.

    ``errors`` lists the invalid fields alphabetically, or just ``body`` if the body is not a JSON object. Decoded
    columns are null in invalid rows. Undeclared fields, secrets and the raw body, which may contain both, are
    dropped; use ``request_id`` to trace a row back to its request.
    """
    parsed = _with_column_evaluated_once(
        filter_post_requests(requests, record_type.path),
        "object",
        parse_json_object(col("body")),
    )
    raw_fields = struct(
        *(
            get_json_field(col("object"), field.name).alias(field.column)
            for field in record_type.fields
        )
    )
    decoded_values = struct(
        *(
            field.decode(col("fields")[field.column]).alias(field.column)
            for field in record_type.fields
        )
    )
    decoded = _with_column_evaluated_once(
        _with_column_evaluated_once(parsed, "fields", raw_fields),
        "values",
        decoded_values,
    )

    checks = {
        field.name: _is_field_valid(field)
        for field in record_type.fields
        if field.presence != "lenient"
    }
    errors = when(isnull("object"), array(lit("body"))).otherwise(
        get_failed_checks(checks)
    )
    is_valid = size("errors") == 0
    return decoded.withColumn("errors", errors).select(
        "request_id",
        "received_at",
        is_valid.alias("is_valid"),
        "errors",
        *(
            when(is_valid, col("values")[column]).alias(column)
            for column in record_type.columns
        ),
    )


def validate_and_store(
    requests: DataFrame, record_type: RecordType, folder: str
) -> DataFrame:
    """Validate requests, write valid and quarantined records separately to a new folder, and read both back."""
    stored = write_with_quarantine(validate(requests, record_type), "errors", folder)
    # Derive is_valid from the partition column so that filters on it benefit from partition pruning.
    return stored.withColumn("is_valid", col("screening") == ACCEPTED).drop("screening")


def filter_valid_records(validated: DataFrame) -> DataFrame:
    """Return the valid rows, without the ``is_valid`` and ``errors`` columns."""
    return validated.filter("is_valid").drop("is_valid", "errors")


def _is_field_valid(field: Field) -> Column:
    is_decoded = col("values")[field.column].isNotNull()
    return (
        is_decoded | col("fields")[field.column].isNull()
        if field.presence == "optional"
        else is_decoded
    )


def _with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column through a generator, so the optimizer cannot inline it into downstream filters."""
    return df.withColumn(name, explode(array(expression)))
