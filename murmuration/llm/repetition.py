"""Quality rules on repeated text, found with suffix arrays over words.

A suffix array lists a text's suffixes in order, so the longest match of a suffix is with
a neighbour. Runs of neighbours that share a prefix are the maximal repeated passages. The
rules look at how much of a text lies in such passages and at the longest one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import free_name, read_table, replace_columns
from .words import SHINGLE, chunks, hash_words, mix

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_LONGEST_REPEAT = 200  # words
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, longest_repeat long"


def longest_matches(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word, how many words from there on stand elsewhere in the same text too.

    ``text`` numbers the text of each word, in rising order. Matches of under five words
    count as 0. Suffixes are ordered by their first 1, 2, 4, ... words; only those that
    still tie go into the next round. The orders of all rounds then give the length of the
    match between neighbours, from the longest steps to the shortest.
    """
    n = len(words)
    found = np.zeros(n, np.int64)
    if not n:
        return found
    # Labelled with its text, a word never equals one of another text.
    labelled = mix(words + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(labelled)
    new = np.concatenate([[True], labelled[order][1:] != labelled[order][:-1]])
    rank = np.empty(n, np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    left = order[~new | np.concatenate([~new[1:], [False]])]
    suffixes, ranks, step = left, [], 1
    while len(left):
        ranks.append((step, rank))
        behind = np.where(left + step < n, rank[np.minimum(left + step, n - 1)], -1)
        by = np.argsort(rank[left] * (n + 1) + behind)
        left, behind = left[by], behind[by]
        group = rank[left]
        first = np.concatenate([[True], group[1:] != group[:-1]])
        new = first | np.concatenate([[True], behind[1:] != behind[:-1]])
        at = np.arange(len(left))
        rank = rank.copy()
        rank[left] = group + at[new][np.cumsum(new) - 1] - at[first][np.cumsum(first) - 1]
        left = left[~new | np.concatenate([~new[1:], [False]])]
        step *= 2
    suffixes = suffixes[np.argsort(rank[suffixes])]
    a, b = suffixes[:-1], suffixes[1:]
    length = np.zeros(len(a), np.int64)
    for step, rank in reversed(ranks):
        x, y = a + length, b + length
        same = (np.maximum(x, y) < n) & (rank[np.minimum(x, n - 1)] == rank[np.minimum(y, n - 1)])
        length += step * same
    length[length < SHINGLE] = 0
    np.maximum.at(found, a, length)
    np.maximum.at(found, b, length)
    return found


def measure(texts: list[str]) -> pd.DataFrame:
    """The columns of ``MEASURES`` for each text."""
    parts = []
    encoded = [t.encode("utf-8", "replace") for t in texts]
    for i, j in chunks(encoded):
        words, first = hash_words(encoded[i:j])
        counts = np.diff(first)
        text = np.repeat(np.arange(j - i), counts)
        match = longest_matches(words, text)
        # Union of the repeated spans: a word is inside if a span that began earlier reaches it.
        at = np.arange(len(words))
        inside = np.maximum.accumulate(np.where(match > 0, at + match, 0)) > at if len(at) else at
        longest = np.zeros(j - i, np.int64)
        np.maximum.at(longest, text, match)
        parts.append(pd.DataFrame({
            "n_words": counts, "n_repeat_words": np.bincount(text, weights=inside, minlength=j - i).astype(np.int64),
            "longest_repeat": longest,
        }))
    found = pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=["n_words", "n_repeat_words", "longest_repeat"])
    found["word_chars"] = [len(t) - len(b) + len(b.translate(None, SPACES)) for t, b in zip(texts, encoded, strict=True)]
    found["n_symbols"] = [len(b) - len(b.translate(None, SYMBOLS)) for b in encoded]
    repeated = []
    for b in encoded:
        lines = [x for x in b.split(b"\n") if x and not x.isspace()]
        repeated.append(len(lines) - len(set(lines)))
    found["n_dup_lines"] = repeated
    return found[[c.split()[0] for c in MEASURES.split(", ")]]


def judge_repetition(
    docs: DataFrame, max_percent: int = MAX_REPEATED_PERCENT, max_longest: int = MAX_LONGEST_REPEAT
) -> DataFrame:
    """``docs`` with their measures, ``base_failed`` and ``kept``.

    A text fails the base rules with under ten words or with more than ``max_percent`` %
    of its words in repeated passages of five words or more. It is kept if it passes them
    and no passage of more than ``max_longest`` words stands in it twice. A NULL text has
    no words, so it isn't kept. Repeated rows are judged alike; existing columns with the
    result's names are replaced.
    """

    @F.pandas_udf(MEASURES)
    def measures(texts: pd.Series) -> pd.DataFrame:
        return measure(["" if t is None else t for t in texts])

    names = [c.split()[0] for c in MEASURES.split(", ")]
    docs = replace_columns(docs, [*names, "base_failed", "kept"])
    found = free_name(docs, "_measures")
    # Spark would run a deterministic function once more for each filter on its result.
    measured = docs.withColumn(found, measures.asNondeterministic()("text")).select(*docs.columns, f"{found}.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > max_percent * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("longest_repeat") <= max_longest)
    )


def repetition_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The repetition measures and verdict of every document."""
    judged = judge_repetition(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "longest_repeat"
    )
