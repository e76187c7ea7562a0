"""The batch jobs.

Every job takes a session and ``data_dir``, the folder of opening tables, and returns a DataFrame. Its keyword
``warehouse`` names the folder that keeps what jobs write (see :class:`lotledger.Warehouse`).

Beside each module, ``<module>_sql`` states the same results in plain DuckDB SQL, which the tests compare the jobs with.
"""
