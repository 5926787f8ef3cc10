import pytest

from tidewater.operators.chains import ChainTooLong
from tidewater.operators.hierarchy import levels


def test_dangling_manager_ends_the_chain(spark):
    # Made-up staff: 3 reports to a manager id that does not exist.
    emp = spark.createDataFrame([(1, None), (2, 1), (3, 99), (4, 3)], "empno bigint, mgr bigint")
    got = {r.empno: (r.root, r.depth) for r in levels(emp).collect()}
    assert got == {1: (1, 0), 2: (1, 1), 3: (3, 0), 4: (3, 1)}


def test_cycle_is_reported(spark):
    # Made-up staff managing each other in a loop.
    emp = spark.createDataFrame([(1, 2), (2, 1), (3, None)], "empno bigint, mgr bigint")
    with pytest.raises(ChainTooLong):
        levels(emp, max_rounds=5).collect()
