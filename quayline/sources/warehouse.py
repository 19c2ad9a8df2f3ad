"""Parquet table storage and catalog registration for jobs."""

import hashlib
import json
from collections.abc import Collection, Mapping
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayline.errors import DataContractError
from quayline.session import run_concurrently, new_scratch_path, apply_tuning_defaults
from quayline.sources import files

_MANIFEST_LOCK = Lock()


class Warehouse:
    """Parquet tables named ``layer.table``, stored in ``<root>/<layer>/<table>``.

    Tables written with :meth:`overwrite` are also registered in the session catalog, in the schema
    ``<name>_<layer>``. Jobs always read by path, so a restart doesn't require a metastore.

    Tables updated through a release are never modified in place. Each version of a partition
    has its own directory, and the latest published manifest lists the active versions.

    ``root`` defaults to a new directory under the shared checkpoint directory. The default
    ``name`` is derived from a hash of the root, so that two warehouses never share a schema.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, name: str | None = None
    ):
        self.spark = apply_tuning_defaults(spark)
        self.root = files.qualify_path(
            spark, str(root) if root else new_scratch_path(spark)
        )
        self.name = (
            name or f"quayline_{hashlib.sha256(self.root.encode()).hexdigest()[:10]}"
        )

    def path(self, table: str) -> str:
        """Return the directory of a table or layer."""
        return f"{self.root}/{table.replace('.', '/')}"

    def catalog_name(self, table: str) -> str:
        """Return the catalog identifier of a table, view or layer."""
        return f"{self.name}_{table}"

    def exists(self, table: str) -> bool:
        """Return whether the table is in the current manifest or has a committed write."""
        return table in self.manifest() or files.is_committed(
            self.spark, self.path(table)
        )

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a stored table. Pass ``schema`` to skip schema inference."""
        if entry := self.manifest().get(table):
            return self.read_released(table, entry)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(table))

    def versions_folder(self, table: str) -> str:
        """Return the base directory for a table's released versions."""
        return self.path(f"releases.{table}")

    def read_released(self, table: str, entry: Mapping) -> DataFrame:
        """Read a released table using the ``folders`` and ``schema`` in its manifest entry."""
        schema = StructType.fromJson(entry["schema"])
        base_path = self.versions_folder(table)
        paths = [f"{base_path}/{subdir}" for subdir in entry["folders"]]
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*paths).select(*schema.names)

    def manifest(self) -> dict[str, dict]:
        """Return the latest published manifest, keyed by table name."""
        versions = files.list_names(self.spark, self.path("releases.published"))
        if not versions:
            return {}
        manifest_path = self.path(f"releases.manifests.{versions[-1]}")
        return json.loads(files.read_text(self.spark, manifest_path))

    def publish_manifest(self, tables: Mapping[str, Mapping]) -> None:
        """Write a manifest of ``tables`` and publish it atomically with an empty marker file."""
        previous_manifest = self.manifest()
        marker_dir = self.path("releases.published")
        version = (
            f"{int(max(files.list_names(self.spark, marker_dir), default=0)) + 1:08d}"
        )
        files.write_text(
            self.spark, self.path(f"releases.manifests.{version}"), json.dumps(tables)
        )
        files.create_marker(self.spark, f"{marker_dir}/{version}")
        for table, entry in tables.items():
            if entry != previous_manifest.get(table) and not entry["is_log"]:
                self._offer_released(table, entry)

    def find(self, table: str) -> DataFrame | None:
        """Read a table, or return None if it was never written. Raise on an incomplete write."""
        if self.exists(table):
            return self.read(table)
        if files.exists(self.spark, self.path(table)):
            raise DataContractError(
                f"{table} is being written, or its last write was stopped"
            )
        return None

    def find_all(
        self, layer: str, names: Collection[str]
    ) -> dict[str, DataFrame] | None:
        """Read the named tables of a layer, or return None if any is missing."""
        tables = {name: self.find(f"{layer}.{name}") for name in names}
        return None if any(df is None for df in tables.values()) else tables

    def overwrite(
        self, table: str, df: DataFrame, partition_by: Collection[str] = ()
    ) -> DataFrame:
        """Overwrite a table's data and schema, and return the stored table."""
        self._create_schema_of(table)
        writer = (
            df.write.format("parquet")
            .mode("overwrite")
            .option("path", self.path(table))
        )
        # A partitioned write of an empty DataFrame creates no files, so the schema would be lost.
        if partition_by and not df.isEmpty():
            writer = writer.partitionBy(*partition_by).option(
                "partitionOverwriteMode", "static"
            )
        writer.saveAsTable(self.catalog_name(table))
        files.mark_committed(self.spark, self.path(table))
        if table in self.manifest():
            with _MANIFEST_LOCK:
                self.publish_manifest(
                    {t: e for t, e in self.manifest().items() if t != table}
                )
        return self.read(table, df.schema)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a log table."""
        df.write.mode("append").parquet(self.path(table))
        files.mark_committed(self.spark, self.path(table))

    def overwrite_all(
        self, layer: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Overwrite several tables of a layer concurrently, and return the stored tables."""
        writes = {
            name: partial(self.overwrite, f"{layer}.{name}", df)
            for name, df in tables.items()
        }
        return run_concurrently(self.spark, writes)

    def publish_view(self, view: str, table: str) -> DataFrame:
        """Create or replace a view that gives readers a stable name for the current table."""
        view = self.catalog_name(view)
        target = self.catalog_name(table)
        if entry := self.manifest().get(table):
            self._offer_released(table, entry)
        elif not self.spark.catalog.tableExists(target):
            self._create_schema_of(table)
            self.spark.catalog.createTable(target, self.path(table), "parquet")
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {target}")
        return self.spark.table(view)

    def _offer_released(self, table: str, entry: Mapping) -> None:
        """Register a released table in the catalog as an external table over its directories.

        The catalog allows one location per partition, so append-only tables aren't registered.
        """
        name = self.catalog_name(table)
        partition_column = entry["partition"]
        paths = [
            f"{self.versions_folder(table)}/{subdir}" for subdir in entry["folders"]
        ]
        self._create_schema_of(table)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        columns_ddl = StructType.fromJson(entry["schema"]).toNullable().toDDL()
        partition_clause = (
            f"PARTITIONED BY ({partition_column})" if partition_column else ""
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING parquet {partition_clause} LOCATION ?",
            args=[self.versions_folder(table) if partition_column else paths[0]],
        )
        if partition_column and paths:
            specs = (
                f"PARTITION ({path.rpartition('/')[2]}) LOCATION ?" for path in paths
            )
            self.spark.sql(f"ALTER TABLE {name} ADD {' '.join(specs)}", args=paths)

    def _create_schema_of(self, table: str) -> None:
        layer = table.partition(".")[0]
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.catalog_name(layer)} LOCATION :folder",
            args={"folder": self.path(layer)},
        )
