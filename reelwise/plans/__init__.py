"""Batch jobs.

Every job is a function ``job(spark, source, ...)`` that returns its result as a DataFrame.
``source`` is the directory containing the input tables. Jobs that write data also take ``output``, which
defaults to a new directory under ``spark.checkpoint.dir``. Jobs that can be expressed in plain SQL have
a reference implementation in a sibling ``*_sql`` module, and the tests compare the two.
"""
