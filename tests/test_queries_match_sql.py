"""Test that each query with reference SQL returns exactly the same columns, types and rows.

Each query runs on the sample tables with the default config, and on the edge-case dataset with
a config that forces the large-table code paths.
"""

import pkgutil
import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from loanflow import queries
from tests.comparing import assert_matches_sql, get_physical_plan, stored
from tests.settings import LARGE_DATA_CONF, changed


def _iter_sql_definitions():
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        members = vars(import_module(module_info.name))
        for name, member in members.items():
            sql = members.get(f"{name.upper()}_SQL")
            if sql and getattr(member, "__module__", None) == module_info.name:
                yield name, (member, sql)


SQL_DEFINITIONS = dict(_iter_sql_definitions())

# Physical plan operators that compare all pairs of rows or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@pytest.fixture(scope="module", params=["sample_book", "odd_book"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]

    def check_query(query, sql):
        result = query(spark, data_dir)
        assert not UNSCALABLE_OPERATOR_PATTERN.search(get_physical_plan(result))
        assert_matches_sql(stored(result), data_dir, sql)

    with changed(spark, LARGE_DATA_CONF if request.param == "odd_book" else {}):
        with ThreadPoolExecutor(4) as pool:
            query_names = sorted(
                {item.callspec.params["name"] for item in selected_tests}
            )
            return {
                name: pool.submit(check_query, *SQL_DEFINITIONS[name])
                for name in query_names
            }


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
