"""Fixtures for the corpus tests."""

import pytest


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def small_sample(data_dir) -> str:
    return str(data_dir / "sf0.001")
