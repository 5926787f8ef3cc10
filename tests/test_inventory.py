"""Loading two databases twice, and text files that keep their spaces."""

import pytest

from tests.support import assert_matches_sql
from tidewater.plans import inventory


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_a_second_run_gives_the_same_rows(spark, request, which):
    data_dir = request.getfixturevalue(which)
    for _ in range(2):
        assert_matches_sql(inventory.run_inventory(spark, data_dir), data_dir, inventory.INVENTORY_SQL)
    assert {"staging", "warehouse"} <= set(inventory.create_databases(spark))
    assert inventory.table_details(spark, "warehouse.crimes")["partition_columns"] == ["yr"]
    staged = spark.table("staging.bank_failures")
    assert staged.exceptAll(spark.read.parquet(f"{data_dir}/bank_failures.parquet")).isEmpty()
