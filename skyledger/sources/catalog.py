"""Spark catalog tables, and configuration for a branch-scoped catalog on object storage."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.operators.records import conform_to_schema
from skyledger.sources.tables import VERSION

# Class names from the Apache Iceberg and Project Nessie documentation.
_SPARK_CATALOG = "org.apache.iceberg.spark.SparkCatalog"
_NESSIE_CATALOG = "org.apache.iceberg.nessie.NessieCatalog"
_S3_FILE_IO = "org.apache.iceberg.aws.s3.S3FileIO"
_SQL_EXTENSIONS = (
    "org.apache.iceberg.spark.extensions.IcebergSparkSessionExtensions",
    "org.projectnessie.spark.extensions.NessieSparkSessionExtensions",
)


@dataclass(frozen=True)
class ObjectStore:
    """S3-compatible storage settings. Without keys, the connectors use their default credential provider chains."""

    endpoint: str | None = None
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    path_style: bool = True


@dataclass(frozen=True)
class BranchCatalog:
    """A Nessie-backed Iceberg catalog, scoped to one branch or tag."""

    uri: str
    warehouse: str
    name: str = "lake"
    ref: str = "main"
    authentication: str = "NONE"
    store: ObjectStore | None = None

    def spark_settings(self) -> dict[str, str]:
        """Return the Spark config for a new session. The connector packages must be on its classpath."""
        catalog_conf = {
            "catalog-impl": _NESSIE_CATALOG,
            "uri": self.uri,
            "ref": self.ref,
            "authentication.type": self.authentication,
            "warehouse": self.warehouse,
        }
        hadoop_conf = {}
        if self.store:
            path_style = str(self.store.path_style).lower()
            catalog_conf |= {
                "io-impl": _S3_FILE_IO,
                "s3.endpoint": self.store.endpoint,
                "s3.path-style-access": path_style,
                "s3.access-key-id": self.store.access_key,
                "s3.secret-access-key": self.store.secret_key,
            }
            hadoop_conf = {
                "endpoint": self.store.endpoint,
                "path.style.access": path_style,
                "access.key": self.store.access_key,
                "secret.key": self.store.secret_key,
            }
        return {
            "spark.sql.extensions": ",".join(_SQL_EXTENSIONS),
            f"spark.sql.catalog.{self.name}": _SPARK_CATALOG,
            **{
                f"spark.sql.catalog.{self.name}.{key}": value
                for key, value in catalog_conf.items()
                if value
            },
            **{
                f"spark.hadoop.fs.s3a.{key}": value
                for key, value in hadoop_conf.items()
                if value
            },
        }


@dataclass(frozen=True)
class CatalogTable:
    """A table registered in a Spark catalog, in any format that has a Spark connector.

    ``partitioned_by`` accepts column names or, if the format supports them, transforms like ``bucket(16, x)``.
    """

    spark: SparkSession
    name: str
    provider: str = "iceberg"
    location: str | None = None
    partitioned_by: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def create_statement(self, schema: StructType) -> str:
        """Build the DDL statement that ``create_if_absent`` runs."""
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema.toDDL()})",
            f"USING {self.provider}",
        ]
        if self.partitioned_by:
            clauses.append(f"PARTITIONED BY ({', '.join(self.partitioned_by)})")
        if self.location:
            escaped_location = self.location.replace("\\", "\\\\").replace("'", "\\'")
            clauses.append(f"LOCATION '{escaped_location}'")
        return " ".join(clauses)

    def create_if_absent(self, schema: StructType) -> "CatalogTable":
        """Create an empty table. An existing table is left unchanged, even if its schema differs."""
        self.spark.sql(self.create_statement(schema))
        return self

    def append(self, rows: DataFrame) -> None:
        """Append rows, matching columns by name and filling missing columns with nulls."""
        conform_to_schema(rows, self.read().schema).write.insertInto(self.name)

    def read(self, version: int | str | None = None) -> DataFrame:
        """Read the current table, or a snapshot, branch or tag if the format supports time travel."""
        self.spark.catalog.refreshTable(self.name)
        reader = (
            self.spark.read
            if version is None
            else self.spark.read.option("versionAsOf", version)
        )
        return reader.table(self.name)

    def history(self) -> DataFrame:
        """Read inserted rows and their commit ``_version`` from a changelog table such as Iceberg's."""
        inserts = self.spark.read.table(f"{self.name}.changes").filter(
            F.col("_change_type") == "INSERT"
        )
        versioned_df = inserts.withColumn(VERSION, F.col("_change_ordinal") + 1)
        return versioned_df.drop(
            "_change_type", "_change_ordinal", "_commit_snapshot_id"
        )

    def newest_version(self) -> int:
        """Return the latest ``_version`` in ``history``, or 0 if it is empty."""
        return self.history().agg(F.max(VERSION)).first()[0] or 0

    def read_stream(self) -> DataFrame:
        """Stream rows as they are appended to the table."""
        return self.spark.readStream.table(self.name)
