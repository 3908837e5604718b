"""A work folder for the operators' intermediate tables."""

from __future__ import annotations

import pytest

from wirestream.llm.storage import Workspace


@pytest.fixture()
def work(spark):
    return Workspace(spark, "llm-tests")
