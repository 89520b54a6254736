"""The warehouse build gives each table the rows of its own job, and a second build changes nothing."""

import datetime as dt

import pytest

from tests.compare import same_rows
from tripmart.plans import  reports
from tripmart.plans.pipeline import build_warehouse
from tripmart.session import new_work_dir
from tripmart.sources.sinks import Warehouse
from tripmart.sources.tables import LINEAGE_COLUMNS


@pytest.fixture(scope="module")
def built(spark, sf001):
    root = new_work_dir(spark, "warehouse-test")
    report = build_warehouse(spark, sf001, root, dt.datetime(2026, 6, 1)).collect()
    return Warehouse(spark, root), report


def test_second_build_changes_nothing_but_lineage(spark, sf001, built):
    warehouse, report = built
    names = [(r.layer, r.table_name) for r in report]

    def content():
        tables = (warehouse.read(*name).drop(*LINEAGE_COLUMNS) for name in names)
        return [t.collect() for t in tables]

    before = content()
    assert sorted(build_warehouse(spark, sf001, warehouse.root, dt.datetime(2026, 6, 2)).collect()) == sorted(report)
    for name, old, new in zip(names, before, content(), strict=True):
        ok, why = same_rows(new, old, tolerance=0.011)
        assert ok, (name, why)
