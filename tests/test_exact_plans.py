"""Check every plan that has a SQL equivalent against its reference query."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import clippulse.plans
from tests.helpers import assert_matches_sql


def plans_with_sql():
    for module_info in pkgutil.iter_modules(clippulse.plans.__path__):
        members = vars(importlib.import_module(f"clippulse.plans.{module_info.name}"))
        for name, plan in members.items():
            if callable(plan) and f"{name.upper()}_SQL" in members:
                yield pytest.param(plan, members[f"{name.upper()}_SQL"], id=name)


@pytest.mark.parametrize("plan, sql", list(plans_with_sql()))
def test_plan_matches_reference_sql(
    spark, archive, awkward_archive, empty_archive, plan, sql
):
    def check_plan(data_dir):
        result_df = plan(spark, data_dir)
        assert_matches_sql(result_df, data_dir, sql)
        physical_plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert (
            "CartesianProduct" not in physical_plan
            and "NestedLoopJoin" not in physical_plan
        )

    with ThreadPoolExecutor() as pool:
        list(pool.map(check_plan, (archive, awkward_archive, empty_archive)))
