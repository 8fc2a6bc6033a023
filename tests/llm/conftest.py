"""Spark session fixtures for the corpus tests."""

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def session(spark: SparkSession) -> SparkSession:
    """Return a separate session with few shuffle partitions, suited to small test tables."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "3")
    return new_session


@pytest.fixture(scope="session")
def wide_session(spark: SparkSession) -> SparkSession:
    """Return a session that uses the query plans for large inputs: no broadcast joins, and hot keys are split."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    new_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    new_session.conf.set("spark.sql.shuffle.partitions", "5")
    return new_session
