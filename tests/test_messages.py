"""Message decoding, validation, encoding round trips and timing-line parsing."""

import json

from pyspark.sql import functions as F

from murmuration.functions import messages as M
from murmuration.operators import timings
from murmuration.plans import feeds
from tests import fixtures as fx

# Made-up message values, including broken ones.
VALUES = [
    b'{"tweet_id": 9007199254740993, "language": "en"}',
    b'{"tweet_id":"7","language":"en"}',
    b'{"tweet_id":9}',
    b'{"tweet_id":10,"Language":"en"}',
    b'{"tweet_id":11,"language":5,"x":1}',
    b'{"tweet_id": 12, "tweet": "ab',
    b"[1, 2]",
    b"junk",
    b"",
    None,
    b'{"tweet_id":14,"language":"\xff\xfe"}',
    b'{"tweet_id": 1.5e3}',
    b'{"tweet_id": 99999999999999999999}',
    b'{"tweet_id": -17, "date_time": "None", "language": "caf\\u00e9"}',
]


def test_encode_then_decode_round_trips_exactly(spark):
    # Bodies with white space, CRLF, decomposed accents and emoji joiners, made up for the test.
    rows = [
        (9223372036854775807, " pad \n", "2025-01-01 00:00:00", "en"),
        (9007199254740993, "a\r\nb é \U0001F469‍\U0001F4BB", None, None),
        (1, None, "Mon Jan 05 10:00:00 +0000 2025", "EN "),
    ]
    t = fx.tweets(spark, rows)
    encoded = feeds.encode_tweet_messages(t)
    decoded = M.decode_tweet_messages(encoded.select(F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"), F.current_timestamp().alias("timestamp"), "value"))
    back = sorted(tuple(r) for r in decoded.select("tweet_id", "tweet", "date_time", "language").collect())
    assert back == sorted(rows)
    for r in encoded.collect():
        obj = json.loads(bytes(r.value).decode("utf-8"))
        assert list(obj) == ["tweet_id", "tweet", "date_time", "language"]
        assert obj["tweet_id"] == r.tweet_id


def test_timing_lines(spark):
    lines = [
        "Batch 0: 1.50 seconds",
        "Batch 0: 2.25 seconds",
        "Run   7 :  3 ms",
        "Batch x: 1.00 seconds",
        "Batch 2:",
        "Batch 3 1.00 seconds",
        "Batch 5: 3.10 seconds Batch 6: 3.10 sec",
        "Batch 8: nan seconds\r",
        "  Batch 9: 1e1 seconds  ",
        "",
        "[INFO] Batch 4 processed in 2.0 seconds",
    ]
    df = spark.createDataFrame([("log", i + 1, l) for i, l in enumerate(lines)], "log_file STRING, line_no BIGINT, line STRING")
    series = [(r.batch_id, r.seconds) for r in timings.timing_series(df).orderBy("line_no").collect()]
    assert series[:4] == [(0, 1.5), (0, 2.25), (7, 3.0), (5, 3.1)]
    assert series[4][0] == 8 and series[4][1] != series[4][1]
    assert series[5] == (9, 10.0) and len(series) == 6
    parsed = {r.line_no: (r.batch_id, r.seconds) for r in timings.parse_timing_lines(df).collect()}
    assert parsed[4] == (None, 1.0) and parsed[5] == (2, None) and parsed[6] == (3, None)
    summary = timings.timing_summary_per_log(df).first()
    assert summary.batches == 5 and summary.runs == 2 and summary.median_seconds == 3.0


def test_timing_logs_read_from_folder(spark, scratch):
    import os

    os.makedirs(os.path.join(scratch, "logs"))
    with open(os.path.join(scratch, "logs", "a.log"), "w") as f:
        f.write("Batch 0: 1.00 seconds\nBatch 1: 2.00 seconds\n")
    with open(os.path.join(scratch, "logs", "b.log"), "w") as f:
        f.write("Batch 0: 4.00 seconds")
    lines = timings.read_timing_logs(spark, os.path.join(scratch, "logs"))
    got = sorted((os.path.basename(r.log_file), r.line_no, r.batch_id, r.seconds) for r in timings.timing_series(lines).collect())
    assert got == [("a.log", 1, 0, 1.0), ("a.log", 2, 1, 2.0), ("b.log", 1, 0, 4.0)]


def test_timing_logs_split_into_blocks_keep_exact_line_numbers(spark, scratch):
    import os

    folder = os.path.join(scratch, "logs")
    os.makedirs(folder)
    lines = [f"Batch {i}: {i / 7:.2f} seconds" for i in range(400)]
    with open(os.path.join(folder, "big.log"), "w", newline="") as f:
        f.write("\r\n".join(lines[:200]) + "\n" + "\n".join(lines[200:]) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        got = timings.read_timing_logs(spark, folder).select("line_no", "line").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sorted((r.line_no, r.line) for r in got) == [(i + 1, l) for i, l in enumerate(lines)]


# Values made up for the test, many of them damaged on purpose.
DAMAGED = [
    '{"tweet_id":1}] junk', '{"tweet_id":1},{"tweet_id":2}', '{"tweet_id":1} {"tweet_id":2}', '{"tweet_id":1}]', '[{"tweet_id":1}]',
    '{"tweet_id":1},{"_end":"1"}', '{"tweet_id":1', '{"tweet_id":01.5}', '{1.5:2}', '{"tweet_id":1.}', "{'tweet_id':1}", '{"tweet_id":NaN}',
    '"text"', "5", "null", "", " ", '{"tweet":"a","language":1.5x}',
]
NUMBERS = [
    ('{"tweet_id":7,"tweet":1.50,"date_time":1e2,"language":-0.0}', (7, "1.50", "1e2", "-0.0")),
    ('{"tweet_id":"8","tweet":"a, 1.50, \\"2.0\\", 3.0]","date_time":12,"language":0.10}', (8, 'a, 1.50, "2.0", 3.0]', "12", "0.10")),
    ('{"tweet_id":1.0,"tweet":true,"x":{"y":[1.50,2]},"language":"_end"}', (None, "true", None, "_end")),
    (' {"tweet_id": 9 , "tweet": null}\n', (9, None, None, None)),
]
