"""Batch jobs and reports, organised by domain.

Each module provides composable DataFrame transforms, plus query functions that take
``(spark, data_dir)`` and apply those transforms to the input tables in that directory.
"""
