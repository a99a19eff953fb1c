from __future__ import annotations

import random

import pytest


@pytest.fixture
def chance() -> random.Random:
    return random.Random(11)


@pytest.fixture(scope="session")
def corpus(samples) -> str:
    return str(samples / "sf0.01")
