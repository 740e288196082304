"""Distributed operators.  Each takes DataFrames and key column names and returns a DataFrame.

*keys* name the columns that identify one independent point set (for instance
``["set_id"]``, or ``["set_id", "f"]`` when a set is analysed at several distances).
Per-set parameters such as ``d`` and ``m`` travel as ordinary columns on every row.
"""
