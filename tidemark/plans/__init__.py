"""Jobs: each reads landed tables from a folder and composes operators.

Every job is a function ``(spark, root, **params) -> DataFrame`` whose work grows
with the tables under ``root``.
"""
