"""Reading the marketplace tables and conforming them to their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kiezmarkt.sources.schemas import SCHEMAS


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the declared columns to their declared types; extra columns pass through.

    A declared column that the data lacks comes back as a typed null. Casting a column to the
    type it already has is free, so a well-formed file keeps its plain scan.
    """
    present = set(df.columns)
    declared = []
    for fld in schema.fields:
        if fld.name in present:
            c = F.col(fld.name)
            if df.schema[fld.name].dataType != fld.dataType:
                c = c.cast(fld.dataType)
            declared.append(c.alias(fld.name))
        else:
            declared.append(F.lit(None).cast(fld.dataType).alias(fld.name))
    names = set(schema.names)
    extra = [F.col(c) for c in df.columns if c not in names]
    return df.select(*declared, *extra)


def table_path(folder: str, name: str) -> str:
    """Location of a table inside a data folder (one Parquet file or folder per table)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one marketplace or request table and conform it to its declared schema."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name!r}; known: {sorted(SCHEMAS)}")
    return conform(spark.read.parquet(table_path(folder, name)), SCHEMAS[name])


def read_tables(spark: SparkSession, folder: str, *names: str) -> tuple[DataFrame, ...]:
    """Several tables of one folder, in the order named."""
    return tuple(read_table(spark, folder, n) for n in names)
