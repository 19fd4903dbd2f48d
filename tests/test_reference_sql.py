"""Each job with a reference query returns the same rows as DuckDB running it.

Runs on the sf0.01 tables and on the small copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import importlib

import pytest
from compare import assert_same
from conftest import data_root, duck_views

from clickrank.plans import reference_sql, reference_sql_names

MODULES = [
    "clickrank.plans.profiles",
    "clickrank.plans.users",
    "clickrank.plans.quality",
    "clickrank.plans.encoding",
    "clickrank.plans.evaluation",
    "clickrank.plans.serving",
    "clickrank.plans.features",
    "clickrank.streaming.sessions",
]


def find_job(name):
    for m in MODULES:
        try:
            mod = importlib.import_module(m)
        except ModuleNotFoundError:
            continue
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, name, folder):
    data_dir = f"{data_root()}/{folder}"
    job = find_job(name)
    con = duck_views(data_dir)
    assert_same(job(spark, data_dir), con, reference_sql(name))
