"""Scans of the raw claim export and of typed stage tables, and stage writers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.schemas import NULL_TOKENS, RAW_COLUMNS


def normalized_name(name: str) -> str:
    """Trim outer white space, lower-case, and turn each remaining space into '_'."""
    return name.strip().lower().replace(" ", "_")


def null_tokens_to_null(col: Column, tokens=NULL_TOKENS) -> Column:
    """Exact, case-sensitive match against the export's null tokens; nothing is trimmed."""
    return F.when(col.isin(list(tokens)), F.lit(None).cast(T.StringType())).otherwise(col)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: T.StructType | None = None, multi_line: bool = False) -> DataFrame:
    """Plain scan of a table in Parquet, CSV (with header) or JSON.

    A CSV whose quoted texts hold line breaks needs ``multi_line``; one task then reads each whole file.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return (reader.option("header", True).option("multiLine", multi_line)
                .option("escape", '"').csv(path))
    if fmt == "json":
        return reader.json(path)
    raise ValueError(f"unsupported format: {fmt}")


def read_claims_csv(spark: SparkSession, path: str, columns: list[str] | None = None,
                    multi_line: bool = False) -> DataFrame:
    """Header CSV scan with every column read as text, optionally of a column subset.

    Large files are read by many tasks, unless quoted texts hold line breaks (``multi_line``).

    No types are inferred: the raw export's dates and amounts are parsed by the cleaning
    operators, so a scan never needs a second pass over the file.
    """
    df = (spark.read.option("header", True).option("multiLine", multi_line).option("escape", '"')
          .option("inferSchema", False).csv(path))
    if columns:
        df = df.select(*columns)
    return df


def load_raw_claims(df_or_spark, path: str | None = None, fmt: str = "parquet",
                    columns: list[str] = RAW_COLUMNS, normalize: bool = False,
                    multi_line: bool = False) -> DataFrame:
    """The raw export as thirty text columns with the export's null tokens turned into nulls.

    Accepts either a DataFrame or ``(spark, path)``. A declared column that is missing is an
    error; extra columns are ignored. With ``normalize=True`` the file's column names are first
    normalised (``' Claim No '`` -> ``'claim_no'``), for exports with spreadsheet headers.
    """
    if isinstance(df_or_spark, DataFrame):
        df = df_or_spark
    else:
        if fmt == "csv":
            df = read_claims_csv(df_or_spark, path, multi_line=multi_line)
        else:
            df = read_table(df_or_spark, path, fmt)
    if normalize:
        df = df.toDF(*[normalized_name(c) for c in df.columns])
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"raw claims are missing declared columns: {missing}")
    if not isinstance(df_or_spark, DataFrame):
        df = df.select(*columns)
    return df.select(*[null_tokens_to_null(F.col(c).cast(T.StringType())).alias(c) for c in columns])


def read_stage(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
               multi_line: bool = False) -> DataFrame:
    """Typed reload of a stage table with a declared schema (no inference)."""
    if fmt == "csv":
        df = (spark.read.schema(schema).option("header", True).option("multiLine", multi_line)
              .option("escape", '"').csv(path))
        return df
    return spark.read.schema(schema).parquet(path)


def write_stage(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite a stage table; CSV is written with a header."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        writer.parquet(path)
