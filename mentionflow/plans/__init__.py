"""Batch jobs. Each takes ``(spark, root)``, reads the tables stored under
``root`` and returns the result as a DataFrame (lazily, except where a job
must write files first)."""
