"""Column expressions shared by several jobs; all are built-in Spark functions."""
