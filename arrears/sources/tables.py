"""Input table readers. Each job takes one directory that stores tables as ``<name>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arrears.operators.columns import require_columns
from arrears.sources import files
from arrears.sources.schemas import declared_schema

# Limits the work lost if a stream is stopped while catching up on a large backlog.
FILES_PER_BATCH = 10_000


def read_table(
    spark: SparkSession, tables: str, name: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read a table, raising a descriptive error if a required column is missing."""
    df = spark.read.parquet(f"{tables}/{name}.parquet")
    require_columns(df, required, name)
    return df


def read_table_stream(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read a table's Parquet files as a stream, with its declared schema."""
    reader = spark.readStream.schema(declared_schema(name))
    reader = reader.option("maxFilesPerTrigger", FILES_PER_BATCH)
    path = f"{tables}/{name}.parquet"
    # The file source requires a directory or a glob, so a single file is passed as a glob.
    return reader.parquet(
        f"{tables}/{{{name}.parquet}}" if files.is_file(spark, path) else path
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows without requiring a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
