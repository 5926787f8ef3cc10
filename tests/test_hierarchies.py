import pytest

from tidewater.plans import forest, org, rooms
from tests.support import assert_matches_sql

CASES = [
    (org.run_emp_levels, org.EMP_LEVELS_SQL),
    (org.run_level_max_salary, org.LEVEL_MAX_SALARY_SQL),
    (forest.run_levels, forest.LEVELS_SQL),
    (forest.run_preorder, forest.PREORDER_SQL),
    (forest.run_inorder, forest.INORDER_SQL),
    (forest.run_postorder, forest.POSTORDER_SQL),
    (forest.run_level_max, forest.LEVEL_MAX_SQL),
    (forest.run_contains, forest.CONTAINS_SQL),
    (forest.run_common_ancestor, forest.COMMON_ANCESTOR_SQL),
    (rooms.run_reachable, rooms.REACHABLE_SQL),
    (rooms.run_all_rooms_reachable, rooms.ALL_ROOMS_REACHABLE_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[f"{c[0].__module__.split('.')[-1]}.{c[0].__name__}" for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, run, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(run(spark, data_dir), data_dir, sql)
