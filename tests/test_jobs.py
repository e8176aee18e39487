"""Check that every job with a reference SQL query returns the same rows as that query."""

import importlib
import importlib.util

import pytest

from civicgrid.cli import get_batch_jobs
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_matches_sql, get_executed_plan


def get_reference_sql(job) -> str | None:
    module = f"{job.__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), job.__name__.upper(), None)


JOBS = {name: job for name, job in get_batch_jobs().items() if get_reference_sql(job)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, folder, name, monkeypatch):
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def spy_write(df):
        plans.append(get_executed_plan(df))
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(spy_write))
    result = JOBS[name](spark, folder)
    assert_matches_sql(result, get_reference_sql(JOBS[name]), folder)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in "".join([*plans, get_executed_plan(result)])
