"""Warehouse storage: layered Parquet tables registered in the session catalog.

Each layer (``bronze``, ``silver``, ``gold``, ``ops``, ``report``) is a
catalog database; each table is an external Parquet table under
``<root>/<layer>/<name>``.  ``root`` defaults to the session's
``spark.sql.warehouse.dir``, which on a cluster names shared storage.

Replacing a table writes a new version folder and then points the table at
it.  A version counts once Spark has marked its write as finished, so a write
that fails half-way leaves the rows of the version before.  Superseded
versions stay for readers that began with them; :meth:`Warehouse.superseded`
lists the folders that can be removed.

Merges rewrite partitions within the current version.  They first cut lineage
with :meth:`Warehouse.materialize`, which writes the result once as Parquet
under the session's checkpoint folder.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LAYERS = ("bronze", "silver", "gold", "ops", "report")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if the session has none.

    A cluster names it in ``spark.checkpoint.dir``; it is only derived (under
    the warehouse folder) when the session leaves it unset, as local test
    sessions do.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    root = configured or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def stream_root(spark: SparkSession) -> str:
    """The lasting folder for streams' tables and progress, the same in every session."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{shared.rstrip('/')}/streams"


class Warehouse:
    """Named, layered tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")

    # -------------------------------------------------------------- naming
    def _versions(self, layer: str, name: str) -> list[str]:
        """Folders of the table's finished writes, oldest first."""
        base = f"{self.root}/{layer}/{name}"
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        found = []
        for pattern in (f"{base}/_SUCCESS", f"{base}/version-*/_SUCCESS"):
            path = hadoop.Path(pattern)
            marks = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
            found += sorted(mark.getPath().getParent().toString() for mark in marks or [])
        return found

    def location(self, layer: str, name: str) -> str | None:
        """The folder that holds the table's current rows, or None if it was never written."""
        return next(reversed(self._versions(layer, name)), None)

    def superseded(self, layer: str, name: str) -> list[str]:
        """Folders of earlier versions, which no new reader opens."""
        return self._versions(layer, name)[:-1]

    def _new_version(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def ensure_layer(self, layer: str) -> None:
        """Create the layer's database if it is missing."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")

    def _unregister(self, layer: str, name: str) -> None:
        """Drop the catalog entry (never the data: tables are external)."""
        if not self._catalogued(layer, name):
            return
        kind = self.spark.catalog.getTable(f"{layer}.{name}").tableType
        self.spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} `{layer}`.`{name}`")

    def _register(self, layer: str, name: str, partition_by: Sequence[str] | None, schema: StructType) -> None:
        """The schema is declared, as an empty partitioned table has no file to read it from."""
        self.ensure_layer(layer)
        self._unregister(layer, name)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        partitions = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        self.spark.sql(
            f"CREATE TABLE `{layer}`.`{name}` ({columns}) USING parquet {partitions}"
            f" LOCATION '{self.location(layer, name)}'"
        )
        if partition_by:
            # Partition folders are only visible to catalog readers once registered.
            self.spark.sql(f"ALTER TABLE `{layer}`.`{name}` RECOVER PARTITIONS")

    # ------------------------------------------------------------- writing
    def write_table(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: Sequence[str] | None = None,
        sort_within: Sequence[str] | None = None,
    ) -> DataFrame:
        """Replace a table's contents with ``df`` and return the table as read back."""
        path = self._new_version(layer, name)
        if sort_within:
            df = df.sortWithinPartitions(*sort_within)
        writer = df.write.format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        self._register(layer, name, partition_by, df.schema)
        return self.read(layer, name, drop=partition_by)

    def append_table(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Add rows to an unpartitioned table, made if missing, and return the table as read back."""
        path = self.location(layer, name) or self._new_version(layer, name)
        df.write.mode("append").parquet(path)
        self.spark.catalog.refreshByPath(path)
        self._register(layer, name, None, df.schema)
        return self.read(layer, name)

    def merge_partitions(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str]) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        ``df`` must not read the table it replaces unless its lineage has
        been cut first (see :meth:`materialize`).
        """
        path = self.location(layer, name)
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .format("parquet")
            .save(path)
        )
        self.spark.catalog.refreshByPath(path)
        self._register(layer, name, partition_by, df.schema)

    def publish_view(self, layer: str, name: str, select_sql: str) -> DataFrame:
        """Create or replace a catalog view ``layer.name`` defined by SQL."""
        self.ensure_layer(layer)
        self._unregister(layer, name)
        self.spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{name}` AS {select_sql}")
        return self.spark.table(f"`{layer}`.`{name}`")

    # ------------------------------------------------------------- reading
    def exists(self, layer: str, name: str) -> bool:
        """Whether this warehouse holds data for the table (its folder is readable)."""
        location = self.location(layer, name)
        try:
            return location is not None and self.spark.read.parquet(location).schema is not None
        except AnalysisException:  # written without any row
            return False

    def _catalogued(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{layer}.{name}")

    def read(self, layer: str, name: str, drop: Sequence[str] | None = None) -> DataFrame:
        if self.exists(layer, name):
            df = self.spark.read.parquet(self.location(layer, name))
        else:  # written without any row
            df = self.spark.table(f"`{layer}`.`{name}`")
        return df.drop(*drop) if drop else df

    # ----------------------------------------------------- materialization
    def materialize(self, df: DataFrame) -> DataFrame:
        """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

        Used before validating a result, before writing back over a table the
        result was read from, and where many branches read one result.  The
        rows are written once as Parquet to a new folder of this run and read
        back, so executors lost later re-read those files instead of
        recomputing from the landing zone.  (An eager RDD checkpoint would
        compute the plan twice and store rows in a row format.)
        """
        path = self.scratch_location("materialized")
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def scratch_location(self, purpose: str) -> str:
        """A new folder under the checkpoint root for one run's working files."""
        return f"{checkpoint_root(self.spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def is_empty(df: DataFrame) -> bool:
    """Whether ``df`` has no rows, reading at most one."""
    return len(df.limit(1).select(F.lit(1)).collect()) == 0
