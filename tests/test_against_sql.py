"""Every job whose result is stated in SQL returns exactly that statement's rows.

Runs on the sf0.01 tables and on the odd tables, which add nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tests.conftest import duck_views
from tests.helpers import rows_of, rows_of_sql
from tidemark.plans import  table, words


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck_views(folder)


@pytest.mark.parametrize("rows_per_bucket", [300])
def test_version_history_across_many_buckets(spark, folder, con, rows_per_bucket):
    got = rows_of(table.cell_version_history(spark, folder, rows_per_bucket=rows_per_bucket))
    assert got == rows_of_sql(con, table.CELL_VERSION_HISTORY_SQL)
