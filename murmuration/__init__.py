"""Spark-native analytics for short social posts, their hashtags and the message topic fed from them.

The package is a library of DataFrame-to-DataFrame functions plus a few jobs that read
tables, write results and drive Structured Streaming queries:

* ``sources``    -- declared table schemas, table readers, topic (message folder) readers and writers,
                    replay-safe keyed sinks.
* ``functions``  -- column expressions: JSON message encoding and decoding with exact 64-bit ids,
                    free-text time parsing, timing-log line parsing, hashtag text comparison.
* ``operators``  -- batch operators: language counts, hashtag rankings, co-occurrence graph,
                    sketches, integrity checks and cascading deletes, message reconciliation.
* ``plans``      -- end-to-end jobs over a table folder: feeds, cursors, integrity runs, and the
                    ``(spark, base_dir)`` entry points for every query.
* ``streaming``  -- Structured Streaming jobs: running language counts with replay-safe upserts,
                    windowed counts, distinct counts and topic ingestion.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
