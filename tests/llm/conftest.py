"""Shared fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from hingeline.llm.queries import TOKENIZER_FILE
from hingeline.llm.tokenizer import load_encoder, resolve_vocabulary_path


@pytest.fixture(scope="session")
def library_ids():
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def encoder(spark):
    return load_encoder(spark, resolve_vocabulary_path(TOKENIZER_FILE))


@pytest.fixture
def small_batches(spark):
    """Reduce the Arrow batch size so that groups span multiple batches."""
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(config_key, 5)
    yield
    spark.conf.unset(config_key)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so that small shuffles keep all their partitions, like large ones."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, False)
    yield
    spark.conf.unset(config_key)
