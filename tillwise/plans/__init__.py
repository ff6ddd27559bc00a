"""The analyses, one package per subject.

In each package, `jobs` holds the entry points, which take a session and an input folder. The other modules
hold the logic as functions of DataFrames, and `sql/` restates exact results in DuckDB SQL for the tests.
"""
