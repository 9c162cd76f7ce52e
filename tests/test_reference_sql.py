"""Every query with reference SQL returns the same rows as that SQL run in DuckDB."""

import os

import pytest

from leadpulse.operators import reference_sql, reference_sql_names
from leadpulse.plans import dashboard, drift, eda, evaluation, model, queue

from .compare import assert_same_rows, duck

QUERIES = {}
for module in (queue, dashboard, evaluation, model, eda, drift):
    for name in dir(module):
        if not name.startswith("_") and callable(getattr(module, name)):
            QUERIES.setdefault(name, getattr(module, name))


def _registered():
    return [n for n in reference_sql_names() if n in QUERIES]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", _registered())
def test_matches_reference_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    df = QUERIES[name](spark, data_dir)
    got = df.collect()
    con = duck(data_dir)
    rel = con.sql(reference_sql(name))
    assert [c for c in df.columns] == [c for c in rel.columns], (df.columns, rel.columns)
    assert_same_rows(got, rel.fetchall(), df.columns)
