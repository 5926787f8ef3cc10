"""Reports and loads. Each module holds plan functions of DataFrames, runners of
``(spark, data_dir)`` that read the input tables, and where a query's answer can
be stated in plain SQL, that SQL as a constant the tests compare with."""
