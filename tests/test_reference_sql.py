"""Every job with reference SQL returns exactly the rows DuckDB computes from it.

Runs on the sf0.01 tables and on the ``odd`` copy (nulls, repeated rows and
repeated keys). Doubles are compared exactly: both engines compute the same
correctly rounded values.
"""

import importlib
import os

import pytest

from pricewatch.plans import reference_sql, reference_sql_names
from tests.oracle import diff, duck, spark_rows, sql_rows

PLAN_MODULES = [
    importlib.import_module(f"pricewatch.plans.{m}") for m in ("feed", "stored", "collection", "alerting")
]


def job(name):
    for m in PLAN_MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path, duck(path)


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, dataset, name):
    path, con = dataset
    cols, got = spark_rows(job(name)(spark, path))
    want = sql_rows(con, reference_sql(name), cols)
    assert got == want, diff(got, want)
