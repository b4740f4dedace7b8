"""Readers of the stored layers with their fixed schemas.

Schemas are always given, never inferred, so partition values keep their
declared types (``data_posicao`` stays text) and an empty or missing table
reads as an empty frame of the right shape.  Date-range arguments become
partition filters that Spark prunes at listing time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake import schema as S
from transitlake.plans import fs
from transitlake.sources import versions


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table by its path: its newest version, or a plain folder of Parquet files."""
    if versions.version_numbers(spark, path):
        return versions.read(spark, path, schema)
    if not fs.has_data(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """A landed Bronze table: a Parquet file or a folder partitioned by ingest date."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in S.BRONZE_SCHEMA.fields])


def bronze_scan(bronze: DataFrame, start=None, end=None) -> DataFrame:
    """Landed rows whose ingest date lies in ``[start, end]``; copies kept."""
    out = bronze
    if start is not None:
        out = out.filter(F.col(S.INGEST_DATE) >= F.lit(start).cast("date"))
    if end is not None:
        out = out.filter(F.col(S.INGEST_DATE) <= F.lit(end).cast("date"))
    return out


def read_bronze(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return bronze_scan(read_table(spark, root, S.BRONZE_SCHEMA), start, end)


def silver_scan(silver: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Silver rows whose fix day lies in ``[start, end]`` (``yyyy-MM-dd`` text)."""
    out = silver
    if start is not None:
        out = out.filter(F.col(S.FIX_DAY) >= F.lit(start))
    if end is not None:
        out = out.filter(F.col(S.FIX_DAY) <= F.lit(end))
    return out


def read_silver(spark: SparkSession, root: str, start: str | None = None,
                end: str | None = None) -> DataFrame:
    df = read_table(spark, root, S.SILVER_SCHEMA).select(*S.SILVER_COLUMNS)
    return silver_scan(df, start, end)
