"""Shared fixtures for the text operator tests."""

import pytest

from tastemill.llm import nearest
from tastemill.session import setting
from tests.llm.texts import create_documents_df


@pytest.fixture
def spark(spark):
    """Yield the shared session with few shuffle partitions; these operators run many small stages."""
    with setting(spark, "spark.sql.shuffle.partitions", "2"):
        yield spark


@pytest.fixture
def no_documents(spark):
    return create_documents_df(spark, [])
