"""Mapping from integer IDs in the relational store to UUIDs in the event store."""

from uuid import UUID

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    regexp_replace,
    sha1,
    when,
)

# Namespace the event store uses to derive UUIDs from "user-N", "group-N" and "notification-N".
EVENT_STORE_NAMESPACE = UUID("f47ac10b-58cc-4372-a567-0e02b2c3d479")

UUID_PATTERN = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"

# The 13th hex digit is the UUID version (5). The 17th combines the variant bits (10) with its original two
# low bits. The regex maps that digit using a lookup string of (old, new) pairs appended to the digest.
VARIANT_DIGIT_LOOKUP = "".join(f" {digit:x}{8 + digit % 4:x}" for digit in range(16))
DIGEST_PATTERN = r"^(.{8})(.{4}).(.{3})(.)(.{3})(.{12}).*? \4(.).*"
UUID_REPLACEMENT = "$1-$2-5$3-$7$5-$6"


def uuid5_key(
    prefix: str, id_col: Column | str, namespace: UUID = EVENT_STORE_NAMESPACE
) -> Column:
    """Return the lowercase UUIDv5 (RFC 4122) for ``"<prefix>-<id>"``, or null if the ID is null.

    A single regex replacement formats the digest; separate substrings would each recompute the hash. The key
    is null only when the ID is null, so Spark can evaluate a join's null check without hashing.
    """
    id_string = (col(id_col) if isinstance(id_col, str) else id_col).cast("string")
    digest = sha1(
        concat(lit(namespace.bytes + f"{prefix}-".encode()), id_string.cast("binary"))
    )
    key = regexp_replace(
        concat(digest, lit(VARIANT_DIGIT_LOOKUP)), DIGEST_PATTERN, UUID_REPLACEMENT
    )
    return when(isnotnull(id_col), coalesce(key, lit("")))
