"""Fixtures for the realistic, edge case and empty test corpora."""

import os
from pathlib import Path

import pytest

from tests.llm.corpora import Corpus, generate_edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def prose():
    return Corpus(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["prose", "odd", "empty"])
def corpus(request):
    return request.getfixturevalue(request.param)
