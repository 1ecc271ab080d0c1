"""Property tests: generated rows checked against a direct Python statement of each rule."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from murmuration.functions import messages as M
from murmuration.operators import timings
from murmuration.plans import feeds
from tests import fixtures as fx

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

text = st.one_of(st.none(), st.text(max_size=40))
post = st.tuples(st.integers(-(2**63), 2**63 - 1), text, text, text)


@SETTINGS
@given(st.lists(post, min_size=1, max_size=40, unique_by=lambda r: r[0]))
def test_encoding_then_decoding_gives_the_rows_back(spark, rows):
    encoded = feeds.encode_tweet_messages(fx.tweets(spark, rows))
    framed = encoded.select(
        F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"), F.current_timestamp().alias("timestamp"), "value"
    )
    back = M.decode_tweet_messages(framed).select("tweet_id", "tweet", "date_time", "language").collect()
    assert sorted((tuple(r) for r in back), key=lambda r: r[0]) == sorted(rows, key=lambda r: r[0])
    for r in encoded.collect():
        assert json.loads(bytes(r.value).decode("utf-8"))["tweet_id"] == r.tweet_id


def _python_rule(line):
    """The timing-line rule written directly in Python, for comparison."""
    import re

    pieces = line.strip(" \t\n\r\x0b\x0c").split(":")
    first = pieces[0].split()
    batch = first[1] if len(first) > 1 else None
    batch_id = int(batch) if batch is not None and re.fullmatch(r"[+-]?[0-9]+", batch) else None
    seconds = None
    if len(pieces) > 1:
        words = pieces[1].split()
        if words:
            w = words[0]
            if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", w):
                seconds = float(w)
            elif re.fullmatch(r"[+-]?(?i:nan)", w):
                seconds = "nan"
            elif re.fullmatch(r"[+-]?(?i:inf|infinity)", w):
                seconds = float(w.lower().replace("infinity", "inf"))
    return batch_id, seconds


ascii_line = st.text(alphabet=st.sampled_from(list("Batch Run: 0123456789.-+eEnaifINF\t\r ms")), max_size=30)
shaped_line = st.builds(
    lambda name, num, sep, sec, unit: f"{name} {num}{sep}{sec} {unit}",
    st.sampled_from(["Batch", "Run", " Batch", "x"]),
    st.sampled_from(["0", "12", "-3", "+4", "x", "1.5", "99999999999999999999"]),
    st.sampled_from([":", " : ", "", "::"]),
    st.sampled_from(["1.50", "3", "nan", "-inf", "1e3", ".5", "5.", "abc", ""]),
    st.sampled_from(["seconds", "ms", ""]),
)


@SETTINGS
@given(st.lists(st.one_of(ascii_line, shaped_line), min_size=1, max_size=60))
def test_timing_parser_follows_the_rule(spark, lines):
    df = spark.createDataFrame([("log", i, l) for i, l in enumerate(lines)], "log_file STRING, line_no BIGINT, line STRING")
    got = {r.line_no: (r.batch_id, r.seconds) for r in timings.parse_timing_lines(df).collect()}
    for i, line in enumerate(lines):
        want = _python_rule(line)
        b, s = got[i]
        if want[0] is not None and abs(want[0]) >= 2**63:
            want = (None, want[1])
        assert b == want[0], (line, b, want)
        if want[1] == "nan":
            assert s != s, (line, s)
        else:
            assert s == want[1], (line, s, want)
