"""Fixtures for the corpus operators."""

import os
from types import FunctionType

import pytest
from pyspark import cloudpickle
from tokenizers import Tokenizer

from delaylake.llm.vocabulary import DEFAULT_FILE, Vocabulary
from delaylake.operators import lookup
from delaylake.session import session_setting
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_clashing_columns


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with session_setting(spark, "spark.sql.shuffle.partitions", "3"):
        with session_setting(spark, "spark.sql.leafNodeDefaultParallelism", "2"):
            yield


@pytest.fixture(autouse=True)
def tasks_carry_all_their_code(monkeypatch):
    """Fail any test in which a task would need this library installed on its executor."""

    def checked_reducer(
        pickler, obj, original_reducer=cloudpickle.Pickler.reducer_override
    ):
        reduced = original_reducer(pickler, obj)
        if reduced is NotImplemented and isinstance(obj, type | FunctionType):
            assert not obj.__module__.startswith(
                "delaylake"
            ), f"a task would import {obj}"
        return reduced

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", checked_reducer)


@pytest.fixture
def odd_docs(spark):
    return with_clashing_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to exercise the join strategies used for large inputs."""
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture(scope="session")
def vocabulary(spark):
    return Vocabulary.load(spark)


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
