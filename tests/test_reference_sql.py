"""Every batch result equals its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same, duck, duck_in_micros, in_micros
from wirestream.plans import reference_sql, results

NAMES = sorted(reference_sql.REFERENCE_SQL)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_dir):
    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, folder, name):
    got = in_micros(getattr(results, name)(spark, folder))
    want = duck_in_micros(duck(folder).sql(reference_sql.REFERENCE_SQL[name]))
    assert_same(got, want, name)
