"""Line de-duplication by an exact set-similarity join.

A line is the set of its five-word windows. Lines whose sets have a Jaccard similarity of
at least 0.8 must share one of their rarest windows, so only lines that do are compared. A
line goes if an earlier one, by document id and place, is equal or that similar.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmuration.sources.workspace import checkpoint

from .bit_filter import bit_table, mark_members
from .tables import free_name, read_table
from .words import SHINGLE

SIMILARITY = 0.8
_BUCKETS = 16_384
_PARITY = ["p0", "p1", "p2", "p3"]


def _has_word(line: Column) -> Column:
    return line.rlike(r"[^ \t\r\f\x0B]")


def _lines(texts: DataFrame) -> DataFrame:
    """``(id, a, b, line_no, line_key, line)`` for every line that has a word."""
    return texts.select("id", "a", "b", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where(
        _has_word(F.col("line"))
    ).withColumn("line_key", F.xxhash64("line"))


def _words(line: Column) -> Column:
    """The words of a line. Most lines have single spaces only, which are the fastest to split at."""
    uneven = line.startswith(" ") | line.endswith(" ")
    for space in ("  ", "\t", "\r", "\f", "\x0B"):
        uneven = uneven | line.contains(space)
    return F.when(uneven, F.array_remove(F.split(line, r"[ \t\r\f\x0B]+"), "")).otherwise(F.split(line, " "))


def _count(words: Column) -> Column:
    """How many windows fit into an array of words; a short line is one window."""
    return F.greatest(F.size(words) - (SHINGLE - 1), F.lit(1))


def _window(words: Column, i: Column) -> Column:
    """The hash of the window that starts at word ``i``, from the hashes of all words."""
    return F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE)])


def _with_hashes(line: Column, function: Callable[[Column], Column]) -> Column:
    """``function`` of the hashes of the line's words, which are computed once."""
    hashes = F.transform(_words(line), lambda word: F.xxhash64(word))
    return F.get(F.transform(F.array(hashes), function), F.lit(0))


def _windows(line: Column | str) -> Column:
    """The different hashes of a line's five-word windows; a shorter line is one window."""
    return _with_hashes(
        F.col(line) if isinstance(line, str) else line,
        lambda words: F.array_distinct(F.transform(F.slice(words, 1, _count(words)), lambda _, i: _window(words, i))),
    )


def _kept(n: Column) -> Column:
    """Of ``n`` windows in a fixed order, how many must hold one of any similar line."""
    return (n - F.ceil(n * SIMILARITY - 1e-9) + 1).cast("int")


def _first_windows(line: Column) -> Column:
    """The first windows of a line in a fixed order, of which any similar line must share one.

    Windows that begin with one of three eighths of all words come first. Most lines have
    enough of them, so that their other windows need not be hashed.
    """

    def early(word: Column) -> Column:
        return word.bitwiseAND(F.lit(7)) < 3

    def place(words: Column, i: Column) -> Column:
        return F.shiftrightunsigned(_window(words, i), 2)

    def first(words: Column) -> Column:
        starts, kept = F.slice(words, 1, _count(words)), _kept(_count(words))
        some = F.array_distinct(F.array_compact(F.transform(starts, lambda w, i: F.when(early(w), place(words, i)))))
        late = F.lit(1 << 62)
        every = F.transform(starts, lambda w, i: F.when(early(w), place(words, i)).otherwise(place(words, i).bitwiseOR(late)))
        enough = F.transform(F.array(some), lambda s: F.when(F.size(s) >= kept, s).otherwise(F.array_distinct(every)))
        return F.slice(F.sort_array(F.get(enough, F.lit(0))), 1, kept)

    return _with_hashes(line, first)


def _rarity(lines: DataFrame, windows: Column | None = None) -> np.ndarray:
    """How common the windows of each hash bucket are, over all ``lines``.

    A common window stands out from the rare ones that share its bucket. Any fixed order of
    windows gives right results; this one keeps common windows out of the comparison.
    """
    found = lines.select(F.explode(_windows("line") if windows is None else windows).alias("w"))
    counts = found.groupBy(F.col("w").bitwiseAND(F.lit(_BUCKETS - 1)).alias("b")).agg(F.count("*").alias("n"))
    seen = np.zeros(_BUCKETS, np.int64)
    for row in counts.collect():  # at most _BUCKETS rows
        seen[row["b"]] = row["n"]
    usual = int(np.median(seen[seen > 0])) if seen.any() else 1
    return np.minimum(4 * seen // max(1, usual), 9999)


def _rarest(windows: Column, rarity: np.ndarray) -> Column:
    """The rarest windows, of which any similar line must share one, as numbers in the order of their rarity."""
    ranks = F.split(F.lit(",".join(map(str, rarity))), ",").cast("array<long>")

    def place(w: Column) -> Column:
        rank = F.get(ranks, w.bitwiseAND(F.lit(_BUCKETS - 1)).cast("int"))
        return F.shiftleft(rank, 48).bitwiseOR(F.shiftrightunsigned(w, 16))

    return F.slice(F.sort_array(F.transform(windows, place)), 1, _kept(F.size(windows)))


def _parity(part: int) -> Column:
    """64 of 256 bits, each telling whether an odd number of the line's windows fall on it."""

    def flip(bits: Column, w: Column) -> Column:
        place = F.shiftrightunsigned(w, 2).bitwiseAND(F.lit(63)).cast("int")
        return bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))

    own = F.filter("windows", lambda w: w.bitwiseAND(F.lit(len(_PARITY) - 1)) == part)
    return F.aggregate(own, F.lit(0).cast("long"), flip)


def _later_matches(docs: DataFrame, first: DataFrame) -> DataFrame:
    """``line_key`` of each line that is similar to an earlier line with other text."""
    same = Window.partitionBy("window")
    several = F.min("line_key").over(same) != F.max("line_key").over(same)
    # Lines that share none of their first windows with another line have no similar one.
    index = _lines(docs).select("line_key", F.explode(_first_windows(F.col("line"))).alias("window"))
    met = index.withColumn("several", several).where("several").select("line_key").distinct()
    # The others are found in the texts again by a filter of fixed size, so no text is shuffled.
    wanted = mark_members(_lines(docs), ["line_key"], bit_table(met, ["line_key"]), "wanted").where("wanted")
    stored = checkpoint(wanted.select("line_key", _windows(F.col("line")).alias("windows")))
    rarest = _rarest(F.col("windows"), _rarity(stored, F.col("windows")))
    index = stored.select("line_key", F.size("windows").alias("n"), F.posexplode(rarest).alias("place", "window"))
    shared = checkpoint(index.withColumn("several", several).where("several").select("window", "line_key", "place", "n").distinct())
    need = F.ceil((F.col("n") + F.col("e_n")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-9)
    # Two lines need to meet only at the first window they share; all others they share come later in both.
    rest = F.least(F.col("n") - F.col("place"), F.col("e_n") - F.col("e_place"))
    possible = (
        (F.col("window") == F.col("e_window")) & (F.col("line_key") != F.col("e_line_key"))
        & (F.least("n", "e_n") >= SIMILARITY * F.greatest("n", "e_n") - 1e-9) & (rest >= need)
    )
    shared = checkpoint(shared.join(_other(shared), possible, "left_semi").join(first.select("line_key", "at"), "line_key"))
    compared = mark_members(stored, ["line_key"], bit_table(shared, ["line_key"]), "compared").where("compared")
    bits = compared.select("line_key", *[_parity(i).alias(p) for i, p in enumerate(_PARITY)]).distinct()
    shared = checkpoint(shared.join(bits, "line_key"))
    # Two lines differ in at least as many windows as their parity bits differ. That rules out
    # most pairs before any windows are moved.
    apart = reduce(Column.__add__, [F.bit_count(F.col(p).bitwiseXOR(F.col(f"e_{p}"))) for p in _PARITY])
    possible = possible & (apart <= F.col("n") + F.col("e_n") - 2 * need)
    shared = checkpoint(shared.join(_other(shared), possible, "left_semi"))
    left = mark_members(stored, ["line_key"], bit_table(shared, ["line_key"]), "left").where("left")
    bodies = checkpoint(left.drop("left").dropDuplicates(["line_key"]))
    alike = F.size(F.array_intersect("windows", "e_windows")) >= need
    earlier_one = possible & (F.col("e_at") < F.col("at"))

    # Most repeats resemble the earliest line that shares a window with them.
    fields = ["at", "line_key", "n", "place", *_PARITY]
    first_of = shared.groupBy("window").agg(F.min(F.struct(*fields)).alias("e"))
    first_of = checkpoint(first_of.select("window", F.col("e.*")).toDF("window", *[f"e_{c}" for c in fields]))
    after = checkpoint(shared.join(first_of, "window").where("e_at < at"))
    pairs = after.withColumn("e_window", F.col("window")).where(possible).select("line_key", "n", "e_line_key", "e_n").distinct()
    found = checkpoint(
        pairs.join(bodies, "line_key").join(_other(bodies), "e_line_key").where(alike).select("line_key").distinct()
    )
    # The others are compared with all earlier lines. A semi join stops at a line's first
    # match, however many similar lines there are.
    open_rows = after.join(found, "line_key", "left_anti").select(*shared.columns)
    open_rows = checkpoint(open_rows.join(_other(shared), earlier_one, "left_semi"))
    earlier = _other(shared).join(open_rows, earlier_one, "left_semi").join(_other(bodies), "e_line_key")
    more = open_rows.join(bodies, "line_key").join(earlier, earlier_one & alike, "left_semi")
    return found.unionByName(more.select("line_key")).distinct()


def _other(rows: DataFrame) -> DataFrame:
    """``rows`` as the earlier side of a join, with ``e_`` before each column name."""
    return rows.select(*[F.col(c).alias(f"e_{c}") for c in rows.columns])


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that repeat an earlier line, exactly or nearly.

    All rows and columns stay; only ``text`` shrinks, down to an empty text where every
    line is a repeat. Lines without a word stay, and a NULL text stays NULL. Every row is a
    document of its own, also if it shares its id or has none; rows without an id come first.
    """
    a, b, kept, copy, loses = (free_name(docs, n) for n in ("_a", "_b", "_kept", "_copy", "_loses"))
    # A row is known by two hashes of its id and text. Rows that share both are copies, of
    # which one counts as the first.
    keyed = docs.withColumns({a: F.xxhash64("doc_id", "text"), b: F.xxhash64("text", "doc_id", F.lit(1))})
    texts = keyed.select(F.col("doc_id").alias("id"), F.col(a).alias("a"), F.col(b).alias("b"), "text")
    first = checkpoint(
        _lines(texts).groupBy("line_key", F.hash("line").alias("check")).agg(F.min(F.struct("id", "a", "b", "line_no")).alias("at"))
    )
    single = first.join(_later_matches(texts, first), "line_key", "left_anti")
    by_doc = checkpoint(single.groupBy(F.col("at.a").alias(a), F.col("at.b").alias(b)).agg(F.collect_set("at.line_no").alias(kept)))
    # Only documents that lose a line are shuffled with their text; the others pass as they are.
    whole = keyed.groupBy(a, b).agg(F.count("*").alias("rows"), F.max(F.size(F.filter(F.split("text", "\n"), _has_word))).alias("lines"))
    losing = whole.join(by_doc, [a, b], "left").where((F.col("rows") > 1) | (F.col("lines") > F.coalesce(F.size(kept), F.lit(0))))
    marked = mark_members(keyed, [a, b], bit_table(losing, [a, b]), loses)
    copies = marked.where(loses).withColumn(copy, F.row_number().over(Window.partitionBy(a, b).orderBy(a)))
    own = F.when(F.col(copy) == 1, F.col(kept))
    joined = copies.join(by_doc, [a, b], "left").withColumn(kept, F.coalesce(own, F.array().cast("array<int>")))
    lines = F.filter(F.split("text", "\n"), lambda line, i: F.array_contains(kept, i) | ~_has_word(line))
    shorter = joined.withColumn("text", F.array_join(lines, "\n")).select(*docs.columns)
    return marked.where(~F.col(loses)).select(*docs.columns).unionByName(shorter)


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without its repeated lines."""
    return dedup_lines(read_table(spark, base_dir, "documents"))
