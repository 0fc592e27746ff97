"""End-to-end jobs built from the operators.

Each module holds the DataFrame-level job functions and, at the bottom, functions of
``(spark, tables_dir)`` that read the landed tables from ``tables_dir`` and run the job.
"""
