"""Each report with stated SQL equals that SQL over the same tables, at two scales and on odd data."""

from __future__ import annotations

import os

import pytest

from invoiceflow.plans import reports
from tests.oracle import SQL_DIR, compare

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_report_matches_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    diff = compare(getattr(reports, name)(spark, folder), name, folder)
    assert not diff, "\n".join(diff)


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql_on_odd_rows(spark, data_root, name):
    folder = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd") if not os.path.isdir(
        os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables beside the scales")
    diff = compare(getattr(reports, name)(spark, folder), name, folder)
    assert not diff, "\n".join(diff)
