"""Track how community posts talk about chosen people and topics, on Spark.

The package turns listing dumps into keyed JSON mention messages, decodes and
scores those messages, appends them to a partitioned Parquet archive, and
reports monthly totals, daily activity and daily sentiment distributions.
Every transform is a ``DataFrame -> DataFrame`` function that works on batch
tables and on Structured Streaming input alike; sources, sinks and jobs are
kept apart from the transforms.

Layout:

* ``schemas``      declared schemas of every stored table and wire record
* ``sources``      readers for the listing dumps, the message log and the archive
* ``functions``    column-level helpers: text, time, JSON codec, sentiment
* ``operators``    DataFrame transforms: keyword matching, mentions, message
                   decoding, aggregates, box statistics, merges
* ``plans``        batch jobs of ``(spark, root)`` that read the tables under
                   ``root`` and return a result DataFrame
* ``streaming``    Structured Streaming jobs with checkpoints and sinks
"""

__version__ = "0.1.0"
