"""A retail bank's transaction warehouse and fraud reporting, built on PySpark."""
