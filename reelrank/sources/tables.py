"""Helpers for reading and writing Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.session import apply_defaults
from reelrank.sources import filesystem
from reelrank.sources.schemas import SOURCE_TABLES


def to_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def source_path(data_dir: str, table_name: str) -> str:
    """Return the path of a source table in the service's data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_source(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the service's source tables with its declared schema."""
    reader = apply_defaults(spark).read.schema(SOURCE_TABLES[table_name])
    return reader.parquet(source_path(data_dir, table_name))


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet."""
    if not filesystem.exists(spark, path):
        return from_records(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a table and read it back, so that downstream steps do not recompute it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def from_records(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few records, such as a job summary. Missing fields are null."""
    struct_type = to_struct_type(schema)
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type)
