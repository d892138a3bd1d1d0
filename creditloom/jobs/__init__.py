"""Batch jobs that write a set of tables and return the primary one.

Each job takes ``(spark, input_dir, output_dir)``. If ``output_dir`` is omitted, a new directory is created under the
cluster's shared checkpoint directory. Rerunning a job overwrites its output tables and archives the previous
versions in the ``_earlier`` subdirectory.
"""
