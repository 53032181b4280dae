"""Connection settings for external services, read from ``EBBWATCH_*`` environment variables."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from typing import ClassVar, Self


@dataclass(frozen=True)
class _Settings:
    prefix: ClassVar[str]

    @classmethod
    def from_env(cls, env: Mapping[str, str] = os.environ) -> Self:
        """Load each field from its matching environment variable, such as ``EBBWATCH_DB_URL``."""
        field_names = {f"{cls.prefix}_{f.name.upper()}": f.name for f in fields(cls)}
        return cls(
            **{name: env[var] for var, name in field_names.items() if var in env}
        )


@dataclass(frozen=True)
class DatabaseSettings(_Settings):
    """Serving database settings. An empty ``url`` means no database is configured."""

    prefix = "EBBWATCH_DB"

    url: str = field(default="", repr=False)
    user: str = ""
    password: str = field(default="", repr=False)
    jdbc_class: str = ""

    def options(self) -> dict[str, str]:
        """Return the options for Spark's JDBC source."""
        if not self.url:
            raise ValueError(
                f"no database is configured: set {self.prefix}_URL to a JDBC address"
            )
        options = {
            "url": self.url,
            "user": self.user,
            "password": self.password,
            "driver": self.jdbc_class,
        }
        return {name: value for name, value in options.items() if value}


@dataclass(frozen=True)
class BrokerSettings(_Settings):
    """Kafka cluster settings. Setting ``user`` enables TLS and SCRAM authentication."""

    prefix = "EBBWATCH_KAFKA"

    servers: str = "localhost:9092"
    user: str = ""
    password: str = field(default="", repr=False)

    def options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka source and sink."""
        options = {"kafka.bootstrap.servers": self.servers}
        if self.user:
            options["kafka.security.protocol"] = "SASL_SSL"
            options["kafka.sasl.mechanism"] = "SCRAM-SHA-256"
            options["kafka.sasl.jaas.config"] = (
                "org.apache.kafka.common.security.scram.ScramLoginModule required "
                f"username={_jaas_quoted(self.user)} password={_jaas_quoted(self.password)};"
            )
        return options


@dataclass(frozen=True)
class ObjectStoreSettings(_Settings):
    """S3-compatible store settings for ``s3a://`` paths. Unset fields use Hadoop's defaults."""

    prefix = "EBBWATCH_S3"

    endpoint: str = ""
    access_key: str = ""
    secret_key: str = field(default="", repr=False)

    def options(self) -> dict[str, str]:
        """Return the Spark configuration for the S3A file system."""
        options = {}
        if self.endpoint:
            options["spark.hadoop.fs.s3a.endpoint"] = self.endpoint
            options["spark.hadoop.fs.s3a.path.style.access"] = "true"
        if self.access_key:
            options["spark.hadoop.fs.s3a.access.key"] = self.access_key
            options["spark.hadoop.fs.s3a.secret.key"] = self.secret_key
        return options


def _jaas_quoted(value: str) -> str:
    return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'
