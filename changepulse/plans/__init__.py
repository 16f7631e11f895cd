"""Named queries and jobs over a folder of raw tables.

Each public function takes ``(spark, tables_dir)`` (plus optional parameters)
and returns a DataFrame. Functions whose name ends in ``_run`` (and a few
others that say so) are jobs: they also write their outputs - topics, tables,
positions - under a shared folder, and return what they wrote.
"""
