"""Every plan that has a SQL statement must return exactly what the statement does."""

import re

import pytest

from orderlake.plans.index import discover_plans
from tests.comparing import assert_matches_sql
from tests.rows import physical_plan

PLANS = discover_plans()
TABLE_FIXTURES = ["sample_tables", "awkward_tables", "faulty_tables", "empty_tables"]
UNSCALABLE_OPERATORS = "CartesianProduct|NestedLoopJoin|EvalPython|collect_list"


@pytest.mark.parametrize("tables", TABLE_FIXTURES)
@pytest.mark.parametrize("name", [name for name, plan in PLANS.items() if plan.sql])
def test_plan_matches_its_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    result = PLANS[name].run(spark, data_dir)
    assert not re.search(UNSCALABLE_OPERATORS, physical_plan(result))
    assert_matches_sql(result, PLANS[name].sql, data_dir)


@pytest.mark.parametrize("name", [name for name, plan in PLANS.items() if not plan.sql])
def test_plan_without_sql_returns_no_rows_for_empty_tables(spark, empty_tables, name):
    assert PLANS[name].run(spark, empty_tables).collect() == []
