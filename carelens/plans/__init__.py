"""The hospital reports, one function per report.

Each function takes DataFrames (and parameters such as ``as_of``) and
returns a DataFrame; nothing here reads paths or triggers an action.  A
report with an exact definition also carries a DuckDB statement of the same
result as a module constant named ``<REPORT>_SQL``, used by the test suite
as an independent check.
"""
