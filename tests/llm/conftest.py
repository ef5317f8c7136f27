"""Fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns
from tillwatch.llm.subwords import get_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture
def odd(spark):
    return with_conflicting_columns(documents(spark, edge_case_rows()))


@pytest.fixture
def nothing(spark):
    return documents(spark, [])
