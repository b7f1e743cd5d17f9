"""Fixtures of the corpus tests."""

from __future__ import annotations

import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)
