"""Progress reports of streams: how far a micro-batch trails its topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _offsets(report: Column, topic: str) -> Column:
    """The offset per partition in JSON text such as ``{"tweets":{"0":120}}``; NULL for any other text."""
    parsed = F.from_json(report, "map<string, map<string, bigint>>", {"mode": "PERMISSIVE"})
    return F.try_element_at(parsed, F.lit(topic))


def stream_count_lag(reports: DataFrame, topic: str = "tweets") -> DataFrame:
    """Per micro-batch and partition: where it stopped, the newest offset then, and the gap.

    A batch that was reported again counts by its last report. Without a newest offset for a
    partition, ``latest_offset`` and ``behind`` are NULL.
    """
    last = F.max_by(F.struct("reported_at", "end_offset", "latest_offset"), "report_no").alias("r")
    batches = reports.groupBy("run_id", "batch_id").agg(last).select(
        "run_id", "batch_id", "r.reported_at", _offsets(F.col("r.end_offset"), topic).alias("ends"),
        _offsets(F.col("r.latest_offset"), topic).alias("newest"),
    )
    rows = batches.select("run_id", "batch_id", "reported_at", "newest", F.explode("ends").alias("name", "end_offset"))
    latest = F.try_element_at("newest", F.col("name"))
    return rows.where("name rlike '^[0-9]+$' and end_offset is not null").select(
        "run_id", "batch_id", F.col("name").cast("int").alias("partition"), "reported_at", "end_offset",
        latest.alias("latest_offset"), (latest - F.col("end_offset")).alias("behind"),
    )


STREAM_COUNT_LAG_SQL = """
WITH r AS (SELECT run_id, batch_id, arg_max({'at': reported_at, 'e': end_offset, 'n': latest_offset}, report_no) AS r
           FROM batch_progress GROUP BY ALL),
     e AS (SELECT run_id, batch_id, r, unnest(json_keys(r.e, '$.tweets')) AS name FROM r WHERE r.e IS NOT NULL),
     o AS (SELECT *, CAST(json_extract_string(r.e, '$.tweets.' || name) AS BIGINT) AS end_offset,
                  CAST(json_extract_string(r.n, '$.tweets.' || name) AS BIGINT) AS latest_offset FROM e)
SELECT run_id, batch_id, CAST(name AS INTEGER) AS "partition", r.at AS reported_at, end_offset, latest_offset,
       latest_offset - end_offset AS behind
FROM o
"""
