"""Shared fixtures for small test corpora."""

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return corpus.write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), documents=corpus.EDGE_CASE_DOCUMENTS
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return corpus.write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture
def table(spark, tmp_path_factory):
    """Return a factory that builds a corpus table from rows, with ``CONFLICTING_COLUMNS`` added."""

    def create_table(name, rows):
        folder = corpus.write_corpus(tmp_path_factory.mktemp(name), **{name: rows})
        return spark.read.parquet(f"{folder}/{name}.parquet")

    return create_table
