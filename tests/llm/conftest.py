"""Shared fixtures for the training data operator tests."""

import pytest

from ledgerhouse.llm.tokens import load_encoding


@pytest.fixture(scope="session")
def encoding():
    return load_encoding()
