"""Column expressions shared by the jobs. All use only built-in Spark functions."""
