"""Each query with reference SQL returns the same rows as DuckDB running it."""

import inspect
import os

import pytest

from caseflow.operators.sql import available, reference_sql
from caseflow.plans import jobs
from tests.oracle import assert_same, duck

DATASETS = ("sf0.001", "sf0.01", "odd")


def _defaults(fn):
    return {n: p.default for n, p in inspect.signature(fn).parameters.items()
            if p.default is not inspect.Parameter.empty}


def _dataset_dir(root, name):
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(root.rstrip("/")), name)
    if not os.path.isdir(path):
        pytest.skip(f"no dataset {name}")
    return path


NAMES = [n for n in available() if hasattr(jobs, n)]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, root, name, dataset):
    data_dir = _dataset_dir(root, dataset)
    job = getattr(jobs, name)
    sql = reference_sql(name, **_defaults(job))
    assert_same(job(spark, data_dir), duck(data_dir), sql)
