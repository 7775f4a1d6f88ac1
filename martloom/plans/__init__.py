"""Jobs that connect operators to the input tables and the warehouse.

Every job is a function ``(spark, input_dir, run=Run())`` that returns a DataFrame.
"""
