"""Shared Spark session and corpus fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="package")
def spark(spark):
    """Return a separate session that spreads even small inputs across several partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    return session


@pytest.fixture(scope="package")
def sample_folder(small_shop):
    return str(small_shop)


@pytest.fixture(scope="package")
def sample_corpus(sample_folder):
    docs = pq.read_table(f"{sample_folder}/documents.parquet")
    return dict(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist(), strict=True))
