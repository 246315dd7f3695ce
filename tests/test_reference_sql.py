"""Each query that has reference SQL returns the same rows as that SQL, on clean and on odd tables."""

from __future__ import annotations

import pytest

from fraglens.operators.sql import reference_sql, reference_sql_names
from fraglens.plans import queries
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_reference_sql(spark, name, folder):
    tables = data_dir(folder)
    df = getattr(queries, name)(spark, tables)
    assert_same_rows(df, tables, reference_sql(name))
