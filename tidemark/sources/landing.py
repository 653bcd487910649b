"""Access to the landing zone: one Parquet dataset per landed feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas


class Landing:
    """Reads the landed feed tables under ``root`` with their declared schemas.

    ``root/<name>.parquet`` may be a single file or a directory of part
    files.  Reads are lazy: column pruning and filters reach the Parquet
    scan through Catalyst.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.LANDED[name]).parquet(self.path(name))

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The same feed read as a file stream of newly landed Parquet files.

        As for :meth:`table`, the feed is one file or a folder of part files;
        parts that arrive later are read by the next run.
        """
        reader = self.spark.readStream.schema(schemas.LANDED[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # A stream takes a plain path for a folder; as a pattern it may be a file too.
        return reader.parquet(f"{self.root}/{{{name}.parquet}}")

    def file_version(self, name: str) -> str:
        """Size and time of a feed that is one file; empty for a folder of part files."""
        parts = self.spark.read.format("binaryFile").load(self.path(name)).select("path", "length", "modificationTime")
        one = parts.where(F.col("path").endswith(f"/{name}.parquet")).head()
        return f"{one['length']}-{one['modificationTime'].timestamp()}" if one else ""

    @property
    def indicator_catalog(self) -> DataFrame:
        return self.table("indicator_catalog")

    @property
    def indicator_payloads(self) -> DataFrame:
        return self.table("indicator_payloads")

    @property
    def primary_bars(self) -> DataFrame:
        return self.table("primary_bars")

    @property
    def fallback_payloads(self) -> DataFrame:
        return self.table("fallback_payloads")

    @property
    def ticker_catalog(self) -> DataFrame:
        return self.table("ticker_catalog")

    @property
    def run_results(self) -> DataFrame:
        return self.table("run_results")
