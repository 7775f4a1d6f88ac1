"""Column expressions shared by the operators, implemented using only built-in Spark functions."""
