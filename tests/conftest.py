"""Shared Spark session and data fixtures. TEST_DATA_DIR points to the directory containing the sample snapshots."""

import os

import pytest
from pyspark.sql import SparkSession

from retail_lake.functions.csv_text import NULL_TOKENS
from retail_lake.schemas import SOURCES
from retail_lake.session import build_session
from retail_lake.sources.lake import Lake
from tests.made_up import generate_edge_case_rows, write_snapshot

# Per-task and per-file overhead dominates on tiny tables, so tests skip checksum and _SUCCESS files.
TEST_SESSION_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.leafNodeDefaultParallelism": "3",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

# Force small inputs through the shuffle plans used at scale, in a time zone with DST transitions at midnight.
FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.session.timeZone": "America/Santiago",
}

# Lower the AQE thresholds so that a partition of a few kilobytes can count as skewed.
SKEW_JOIN_SETTINGS = FORCE_SHUFFLE_SETTINGS | {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def create_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", TEST_SESSION_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spread(spark) -> SparkSession:
    return create_session(spark, FORCE_SHUFFLE_SETTINGS)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("odd"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def loaded_dir(tmp_path_factory) -> str:
    """Write the edge-case rows as they appear after CSV ingestion, with empty strings and null tokens set to null."""
    rows = generate_edge_case_rows()
    for source in SOURCES:
        rows[source] = [
            [None if value in ("", *NULL_TOKENS) else value for value in row]
            for row in rows[source]
        ]
    return write_snapshot(tmp_path_factory.mktemp("loaded"), rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))
