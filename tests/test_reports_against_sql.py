"""Every report with reference SQL returns the same rows as DuckDB running it.

The SQL files beside the operators state each report in its plain shape (one
scan per measure, no rewrites); the Spark versions reduce, reuse and reorder,
so agreement checks those rewrites.  The odd tables add NULLs, repeated rows
and repeated keys.
"""

import pytest

from partnerlens.operators.sql import load_all
from partnerlens.plans import reports
from tests.conftest import data_dir
from tests.oracle import compare

SQL = load_all()
ORDERED = {"payout_reconciliation"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql(spark, name, scale):
    tables = data_dir(scale)
    df = getattr(reports, name)(spark, tables)
    problems = compare(df, tables, SQL[name], ordered=name in ORDERED)
    assert not problems, "\n".join(problems)


def test_every_sql_file_has_a_report():
    assert all(hasattr(reports, name) for name in SQL)
