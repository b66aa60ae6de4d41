"""Shared fixtures for the corpus operator tests."""

import pytest
from tokenizers import Tokenizer

from reelmark.llm.chunks import read_tokenizer
from reelmark.llm.corpus import Corpus


@pytest.fixture(scope="session")
def corpus(spark, sample) -> Corpus:
    """Return the smallest realistic corpus."""
    return Corpus(spark, sample.folder)


@pytest.fixture(scope="session")
def larger_corpus(spark, larger_sample) -> Corpus:
    """Return a corpus large enough to evaluate a model on held-out documents."""
    return Corpus(spark, larger_sample.folder)


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())
