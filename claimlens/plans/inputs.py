"""Shared inputs of the jobs: the raw export, the cleaned claims and the full feature table.

The feature table and the tables derived from it are written to the shared folder once and read by many
jobs, each of which scans only the columns it needs.
"""

from __future__ import annotations

from collections.abc import Callable
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from claimlens.operators.cleaning import clean_claims
from claimlens.operators.features import engineer_features
from claimlens.schemas import EVENT_COLUMNS
from claimlens.session import stored
from claimlens.sources.claims import load_raw_claims, read_table
from claimlens.sources.snapshots import path_status


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_raw_claims(spark, table_path(data_dir, "claim_export"))


def cleaned_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_claims(raw_claims(spark, data_dir))


def input_version(spark: SparkSession, data_dir: str) -> tuple:
    """Size, file count and time of the claim export: new data in a folder is another version."""
    path = table_path(data_dir, "claim_export")
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    summary = at.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(at)
    return summary.getLength(), summary.getFileCount(), path_status(spark, path).getModificationTime()


_STORED: dict[tuple, DataFrame] = {}
#: Held while a shared table or model is made, so that jobs started together make it once.
BUILDING = RLock()


def stored_once(spark: SparkSession, data_dir: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """A table derived from the claim export, written once per application and version of the export.

    Readers scan only the columns they need from the written table.
    """
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), name, input_version(spark, data_dir))
    with BUILDING:
        if key not in _STORED or _STORED[key].sparkSession is not spark:
            _STORED[key] = stored(build(), name)
        return _STORED[key]


def cleaned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned claims as a written table, for jobs that read them more than once."""
    return stored_once(spark, data_dir, "cleaned", lambda: cleaned_claims(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned columns plus the nine features and the proxy label."""
    return stored_once(spark, data_dir, "features", lambda: engineer_features(cleaned_table(spark, data_dir)))


def claim_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "claim_events")).select(*EVENT_COLUMNS)


def fraud_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "fraud_flags"))


def review_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "review_decisions"))


def model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "model_versions"))


def rule_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "rule_settings"))
