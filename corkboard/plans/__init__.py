"""Named queries over a snapshot: functions of a session and the snapshot's folder.

A report reads the snapshot directly. A job is run for real, against stores set up in scratch space,
and its query returns what those stores then hold. The snapshot itself is never changed.

Beside each module, ``<module>_sql`` states the same results in DuckDB's SQL, for the tests.
"""
