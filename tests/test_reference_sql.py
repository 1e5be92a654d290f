"""Every report with a reference SQL file matches it on the stored tables."""

import importlib
import pkgutil

import pytest

import lendscope.jobs
from lendscope.plans.sql import available, reference_sql

from helpers import assert_same_rows, duckdb_result


def job_named(name):
    for info in pkgutil.iter_modules(lendscope.jobs.__path__):
        module = importlib.import_module(f"lendscope.jobs.{info.name}")
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    actual = job_named(name)(spark, data_dir).toPandas()
    expected = duckdb_result(data_dir, reference_sql(name))
    assert_same_rows(actual, expected)
