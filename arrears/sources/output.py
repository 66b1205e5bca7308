"""The output directory for a job's tables, reports and models."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

from arrears.errors import InputError
from arrears.sources import files
from arrears.sources.csv import CSV_WRITE_OPTIONS
from arrears.sources.scratch import new_scratch_path

FileFormat = Literal["parquet", "csv", "json", "text"]
RerunMode = Literal["refuse", "replace", "resume"]


@dataclass(frozen=True)
class Output:
    """Writes each result to a named subdirectory, leaving the rest of the directory untouched.

    ``rerun`` controls how an existing result is handled: "refuse" raises an error, "replace"
    overwrites it, and "resume" skips it if it is complete and rewrites it otherwise.
    """

    spark: SparkSession
    folder: str
    rerun: RerunMode = "refuse"

    @classmethod
    def at(
        cls, spark: SparkSession, folder: str | None, rerun: RerunMode = "refuse"
    ) -> Self:
        """Use the given directory, or a new one under the cluster's shared directory."""
        return cls(spark, folder or new_scratch_path(spark, "output"), rerun)

    def path(self, name: str) -> str:
        """Return the path of the named result."""
        return f"{self.folder}/{name}"

    def child(self, name: str) -> Self:
        """Return an ``Output`` rooted at a subdirectory, for one part of a job."""
        return replace(self, folder=self.path(name))

    def needs(self, name: str) -> bool:
        """Return whether the result needs to be written. Check before an expensive computation."""
        if self.rerun == "refuse" and files.exists(self.spark, self.path(name)):
            raise InputError(
                f"{self.path(name)} exists already; choose another output folder"
            )
        return self.rerun != "resume" or not files.exists(
            self.spark, self.path(f"{name}/_SUCCESS")
        )

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write the DataFrame as Parquet and return the written table."""
        self._save(name, df.write, "parquet")
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def csv(self, name: str, df: DataFrame) -> None:
        """Write the DataFrame as CSV, one file per partition."""
        self._save(name, df.write, "csv")

    def report(
        self,
        name: str,
        df: DataFrame,
        order_by: Sequence[Column | str] = (),
        kind: FileFormat = "csv",
    ) -> DataFrame:
        """Write a small summary (a few rows per column or model) to a single file and return it.

        The summary is materialized first so that ``coalesce(1)`` does not limit the computation to
        one task. The returned DataFrame is held in memory, so it outlives its source tables.
        """
        local_df = (
            df if df.isLocal() else self.spark.createDataFrame(df.toArrow(), df.schema)
        )
        coalesced_df = local_df.coalesce(1)
        sorted_df = (
            coalesced_df.sortWithinPartitions(*order_by) if order_by else coalesced_df
        )
        self._save(name, sorted_df.write, kind)
        return sorted_df

    def file_per_group(
        self, name: str, df: DataFrame, partition_by: str, kind: FileFormat
    ) -> None:
        """Write a summary with one file per ``<partition_by>=<value>`` partition directory."""
        writer = df.repartition(partition_by).write.partitionBy(partition_by)
        self._save(name, writer.option("partitionOverwriteMode", "static"), kind)

    def _save(self, name: str, writer: DataFrameWriter, kind: FileFormat) -> None:
        if self.needs(name):
            options = CSV_WRITE_OPTIONS if kind == "csv" else {}
            mode = "error" if self.rerun == "refuse" else "overwrite"
            writer.format(kind).options(**options).mode(mode).save(self.path(name))
