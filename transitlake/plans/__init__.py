"""Jobs: each opens the input tables under a folder and composes the operators.

Every job takes ``(spark, base)`` where ``base`` is the folder holding the Parquet tables, and
returns a DataFrame (lazy unless the job must write files first).
"""
