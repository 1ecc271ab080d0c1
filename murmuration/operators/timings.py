"""Timing-log operators: parse the consumer's micro-batch timing lines and summarise them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmuration.functions import timings as TM


def read_timing_logs(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Every log file in ``folder`` as ``(log_file, line_no, line)`` rows.

    Files are read as ordinary split text (a newline, CR-LF or CR ends a line), so
    a large log is read by many tasks. A line's number is the count of lines in the
    earlier blocks of its file plus its position inside its own block: each block is read
    in order by one task, which numbers its rows consecutively.
    """
    raw = spark.read.option("pathGlobFilter", pattern).text(folder)
    rows = raw.select(
        F.col("_metadata.file_path").alias("log_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("rid"),
        F.col("value").alias("line"),
    )
    in_block = Window.partitionBy("log_file", "block")
    rows = rows.withColumn("pos", F.col("rid") - F.min("rid").over(in_block))
    blocks = rows.groupBy("log_file", "block").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("log_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("log_file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = rows.join(blocks, ["log_file", "block"])
    return numbered.select("log_file", (F.col("before") + F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def parse_timing_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed batch id and seconds; unreadable fields stay NULL."""
    line = F.col("line")
    return lines.select("log_file", "line_no", TM.parse_batch_id(line).alias("batch_id"), TM.parse_seconds(line).alias("seconds"))


def timing_series(lines: DataFrame) -> DataFrame:
    """``(log_file, line_no, batch_id, seconds)`` for lines where both fields read; repeats stay."""
    return parse_timing_lines(lines).where(F.col("batch_id").isNotNull() & F.col("seconds").isNotNull())


def finite_timings(lines: DataFrame) -> DataFrame:
    return timing_series(lines).where(TM.is_finite(F.col("seconds")))


def timing_summary_per_log(lines: DataFrame) -> DataFrame:
    """Per log file: batches, runs (batch id 0), total, mean, median, minimum and maximum seconds.

    The median averages the two middle values for an even count (Spark's exact ``median``,
    whose state holds the distinct durations of a log, not its rows).
    """
    return finite_timings(lines).groupBy("log_file").agg(
        F.count("*").alias("batches"),
        F.count_if(F.col("batch_id") == 0).alias("runs"),
        F.sum("seconds").alias("total_seconds"),
        F.avg("seconds").alias("mean_seconds"),
        F.median("seconds").alias("median_seconds"),
        F.min("seconds").alias("min_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def slowest_batches(lines: DataFrame, n: int = 10) -> DataFrame:
    """The n slowest micro-batches, ties by log file then line number."""
    return finite_timings(lines).orderBy(F.desc("seconds"), "log_file", "line_no").limit(n)


def batch_time_trend(lines: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Per consumer run: its batches, their mean seconds, and whether they get slower.

    Runs append to the same log, so a new one starts wherever the batch id does not rise.
    ``slope`` is the least-squares slope of seconds over batch id, NULL for a single line. Logs
    are read in blocks of ``block`` lines: each block looks up the last batch id before it
    and how many runs started before it, so a long log is spread over many tasks.
    """
    kept = finite_timings(lines).withColumn("block", F.floor(F.col("line_no") / block))
    blocks = Window.partitionBy("log_file").orderBy("block")
    inside = Window.partitionBy("log_file", "block").orderBy("line_no")
    last = kept.groupBy("log_file", "block").agg(F.max_by("batch_id", "line_no").alias("last"))
    last = last.select("log_file", "block", F.lag("last").over(blocks).alias("last_before"))
    before = F.coalesce(F.lag("batch_id").over(inside), "last_before")
    marked = kept.join(last, ["log_file", "block"]).withColumn("starts", (before.isNull() | (F.col("batch_id") <= before)).cast("long"))
    earlier = marked.groupBy("log_file", "block").agg(F.sum("starts").alias("starts"))
    earlier = earlier.select("log_file", "block", F.coalesce(F.sum("starts").over(blocks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("runs_before"))
    numbered = marked.withColumn("run", F.sum("starts").over(inside)).join(earlier, ["log_file", "block"])
    return numbered.groupBy("log_file", (F.col("run") + F.col("runs_before")).alias("run_no")).agg(
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.count("*").alias("batches"),
        F.avg("seconds").alias("mean_seconds"),
        F.regr_slope("seconds", "batch_id").alias("slope"),
    )


PARSE_TIMING_LINES_SQL = r"""
WITH s AS (SELECT log_file, line_no, string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ':') AS p FROM timing_lines),
     w AS (SELECT log_file, line_no,
                  regexp_split_to_array(regexp_replace(p[1], '^\s+|\s+$', '', 'g'), '\s+')[2] AS b,
                  CASE WHEN len(p) >= 2 THEN regexp_split_to_array(regexp_replace(p[2], '^\s+|\s+$', '', 'g'), '\s+')[1] END AS x
           FROM s)
SELECT log_file, line_no,
       CASE WHEN regexp_full_match(b, '[+-]?[0-9]+') THEN TRY_CAST(b AS BIGINT) END AS batch_id,
       CASE WHEN regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(x AS DOUBLE)
            WHEN regexp_full_match(lower(x), '[+-]?nan') THEN 'nan'::DOUBLE
            WHEN regexp_full_match(lower(x), '[+]?(inf|infinity)') THEN 'inf'::DOUBLE
            WHEN regexp_full_match(lower(x), '-(inf|infinity)') THEN '-inf'::DOUBLE END AS seconds
FROM w
"""

TIMING_SERIES_SQL = "SELECT * FROM (" + PARSE_TIMING_LINES_SQL + ") WHERE batch_id IS NOT NULL AND seconds IS NOT NULL"

FINITE_TIMINGS_SQL = "SELECT * FROM (" + TIMING_SERIES_SQL + ") WHERE isfinite(seconds)"

TIMING_SUMMARY_PER_LOG_SQL = (
    "SELECT log_file, count(*) AS batches, count(*) FILTER (WHERE batch_id = 0) AS runs, sum(seconds) AS total_seconds, "
    "avg(seconds) AS mean_seconds, median(seconds) AS median_seconds, min(seconds) AS min_seconds, max(seconds) AS max_seconds FROM ("
    + FINITE_TIMINGS_SQL
    + ") GROUP BY log_file"
)

SLOWEST_BATCHES_SQL = "SELECT * FROM (" + FINITE_TIMINGS_SQL + ") ORDER BY seconds DESC, log_file, line_no LIMIT 10"

BATCH_TIME_TREND_SQL = (
    "WITH k AS (SELECT *, lag(batch_id) OVER (PARTITION BY log_file ORDER BY line_no) AS before FROM (" + FINITE_TIMINGS_SQL + ")), "
    "r AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR batch_id <= before) OVER (PARTITION BY log_file ORDER BY line_no) AS run_no FROM k) "
    "SELECT log_file, run_no, min(batch_id) AS first_batch, max(batch_id) AS last_batch, count(*) AS batches, avg(seconds) AS mean_seconds, "
    "CASE WHEN count(*) > 1 THEN regr_slope(seconds, batch_id) END AS slope FROM r GROUP BY log_file, run_no"
)
