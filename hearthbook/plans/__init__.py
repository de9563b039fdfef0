"""Batch jobs, grouped by domain.

Every job is called as ``job(spark, data_dir)`` and returns its result. Jobs that write also take
``work_dir`` as their output directory (see :class:`hearthbook.sources.warehouse.Warehouse`);
read-only jobs take it to read the output of earlier jobs. A job's logic is a DataFrame
transformation in the same module. Each package's ``sql`` module provides a reference implementation
in plain DuckDB SQL, which the tests compare the jobs against.
"""
