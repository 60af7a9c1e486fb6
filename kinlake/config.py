"""Deployment configuration for data stores and paths, loaded from a TOML file.

``${NAME}`` in any value is replaced by that environment variable, which keeps credentials out of the file.
"""

from __future__ import annotations

import os
import re
import tomllib
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from kinlake.sources.lake import Lake
from kinlake.sources.stores import (
    CassandraStore,
    JdbcStore,
    Neo4jStore,
    ParquetStore,
    Sources,
    Store,
)
from kinlake.sources.warehouse import Warehouse

STORE_TYPES = {
    "parquet": ParquetStore,
    "jdbc": JdbcStore,
    "cassandra": CassandraStore,
    "neo4j": Neo4jStore,
}
ENV_VAR_PATTERN = re.compile(r"\$\{(\w+)}")


class ConfigError(ValueError):
    """Raised when the configuration is incomplete or contains an unsupported value."""


@dataclass(frozen=True)
class Deployment:
    """Creates components lazily, so warehouse queries do not require credentials for the source stores."""

    spark: SparkSession
    settings: dict[str, Any]

    @classmethod
    def load(cls, spark: SparkSession, path: str | Path) -> Deployment:
        """Load a deployment from a TOML configuration file."""
        return cls(spark, tomllib.loads(Path(path).read_text(encoding="utf-8")))

    def sources(self) -> Sources:
        """Create the source stores from the ``relational``, ``events`` and ``graph`` sections."""
        return Sources(
            self._store("relational"), self._store("events"), self._store("graph")
        )

    def lake(self) -> Lake:
        """Create the lake from the ``lake`` section."""
        return Lake(self.spark, **self._section("lake"))

    def warehouse(self) -> Warehouse:
        """Create the warehouse from the ``warehouse`` section."""
        return Warehouse(self.spark, **self._section("warehouse"))

    def _store(self, name: str) -> Store:
        options = self._section(name)
        store_type = options.pop("kind", None)
        if store_type not in STORE_TYPES:
            raise ConfigError(
                f"The kind of [{name}] must be one of: {', '.join(STORE_TYPES)}."
            )
        return STORE_TYPES[store_type](self.spark, **options)

    def _section(self, name: str) -> dict[str, Any]:
        if name not in self.settings:
            raise ConfigError(f"The configuration has no section [{name}].")
        return _expand_env_vars(self.settings[name])


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    return (
        ENV_VAR_PATTERN.sub(_resolve_env_var, value)
        if isinstance(value, str)
        else value
    )


def _resolve_env_var(match: re.Match) -> str:
    if match[1] not in os.environ:
        raise ConfigError(f"The environment variable {match[1]} is not set.")
    return os.environ[match[1]]
