"""Every job and report exposed as a function of ``(spark, data_dir)``, where ``data_dir`` holds the standard tables.

The tables are described in ``slotcast.queries.standard``. Job output goes to a scratch directory on shared storage
that lasts for the lifetime of the application; call the job in ``slotcast.plans`` to write to persistent paths.
Each module has a ``*_sql`` counterpart with equivalent DuckDB SQL, which the tests use as a reference.
"""
