"""Spelling variants: words that differ by one letter, grouped under the most used form.

Every word's deletions and replacements are probed against Bloom filters of the vocabulary,
one per word length. Only the edits that a filter lets through are joined with the
vocabulary, which removes the filter's false positives. An insertion is the deletion of the
longer word seen from the other side, so each pair of near words is found from one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.sources.workspace import checkpoint

from .tables import read_table
from .words import mix

LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 5
LEAST_USES = 3
# A filter block is one 64-bit number; a word sets three bits in it. Longer words share a filter.
_BLOCKS = 1 << 20
_WORDS_PER_PASS = 5_000_000
_LONGEST = 63
_BASE = np.uint64(0x9E3779B97F4A7C15)
_EDITS_AT_ONCE = 2_000_000


def word_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)`` for every run of Latin letters in ``text``, with A to Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.translate("text", upper, upper.lower()), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def count_words(words: DataFrame) -> DataFrame:
    """``(word, n)`` for the words of at least five letters that occur at least three times."""
    long_enough = words.where(F.length("word") >= LEAST_LETTERS)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_USES)


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words, and where each word starts (one more entry than words)."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    return points, np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)


def _terms(points: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each letter's share of its word's hash, and the power of the base at its place."""
    lengths = np.diff(start)
    powers = np.multiply.accumulate(np.full(int(lengths.max()) + 1, _BASE))
    place = np.arange(len(points)) - np.repeat(start[:-1], lengths)
    return (points + np.uint64(1)) * powers[place], powers[place]


def _probe_bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The filter block of each hash and the bits it sets there."""
    h = mix(hashes)
    bits = np.zeros(len(h), np.uint64)
    for shift in (40, 46, 52):
        bits |= np.uint64(1) << ((h >> np.uint64(shift)) & np.uint64(63))
    return (h & np.uint64(_BLOCKS - 1)).astype(np.int64), bits


def _shard_seed(length: np.ndarray) -> np.ndarray:
    """What is added to a hash so that words of each length have a filter of their own."""
    return mix(np.minimum(length, _LONGEST).astype(np.uint64) + np.uint64(1))


def _filter_blocks(words: DataFrame) -> np.ndarray:
    """The Bloom filters of ``words``, laid over one table of 1,048,576 blocks (8 MB).

    Each length has its own hash and so its own places in the table; at most 5,000,000 words
    go into it, which keeps false positives near one in a hundred.
    """

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = list(batch["word"])
            if texts:
                points, start = _letters(texts)
                terms, _ = _terms(points, start)
                block, bits = _probe_bits(np.add.reduceat(terms, start[:-1]) + _shard_seed(np.diff(start)))
                yield pd.DataFrame({"block": block, "bits": bits.view(np.int64)})

    rows = words.select("word").mapInPandas(place, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits"))
    found = rows.toPandas()  # at most _BLOCKS rows
    table = np.zeros(_BLOCKS, np.uint64)
    table[found["block"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def _edits(words: list[str], alphabet: np.ndarray, table: np.ndarray) -> Iterator[tuple[int, str]]:
    """``(word number, edit)`` for the edits of ``words`` that the filters let through."""
    points, start = _letters(words)
    terms, powers = _terms(points, start)
    sums = np.cumsum(terms)
    owner = np.repeat(np.arange(len(words)), np.diff(start))
    first, length = start[owner], np.diff(start)[owner]
    whole = np.add.reduceat(terms, start[:-1])[owner]
    place = np.arange(len(points)) - first

    # Without letter i, the letters after it move down one place. In a run of equal letters,
    # only the first is deleted, as the others give the same word.
    before = sums - terms - (sums[first] - terms[first])
    after = whole - before - terms
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    repeated = (place > 0) & (points == np.roll(points, 1))
    block, bits = _probe_bits(before + after * inverse + _shard_seed(length - 1))
    for at in np.flatnonzero(((table[block] & bits) == bits) & ~repeated & (length > LEAST_LETTERS)):
        word, i = words[owner[at]], place[at]
        yield int(owner[at]), word[:i] + word[i + 1 :]

    # A pair of words that differ in one letter is found from the one with the smaller letter.
    seed = _shard_seed(length)
    step = max(1, _EDITS_AT_ONCE // max(1, len(alphabet)))
    for lo in range(0, len(points), step):
        part = slice(lo, lo + step)
        new = (alphabet[None, :] - points[part, None]) * powers[part, None] + (whole + seed)[part, None]
        block, bits = _probe_bits(new.ravel())
        passed = ((table[block] & bits) == bits).reshape(new.shape) & (alphabet[None, :] > points[part, None])
        for row, letter in zip(*np.nonzero(passed)):
            at = lo + row
            word, i = words[owner[at]], place[at]
            yield int(owner[at]), word[:i] + chr(int(alphabet[letter])) + word[i + 1 :]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)`` for all pairs of words that are one edit apart, both ways round.

    ``vocabulary`` has each ``word`` once, with its number of uses ``n``. It is searched in as
    many passes as it has five millions of words, so the filters that are broadcast stay at
    8 MB and every pass has the same small share of false positives.
    """
    spark = vocabulary.sparkSession
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct()
    # As many rows as the vocabulary has different characters.
    alphabet = np.array(sorted(ord(r.letter) for r in letters.collect() if r.letter), dtype=np.uint64)
    passes = max(1, -(-vocabulary.count() // _WORDS_PER_PASS))
    found = None
    for number in range(passes):
        members = vocabulary.where(F.pmod(F.xxhash64("word"), F.lit(passes)) == number)
        table = spark.sparkContext.broadcast(_filter_blocks(members))

        def probe(batches: Iterator[pd.DataFrame], table=table) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for lo in range(0, len(batch), 2000):
                    part = batch.iloc[lo : lo + 2000]
                    edits = list(_edits(list(part["word"]), alphabet, table.value))
                    own = part.iloc[[number for number, _ in edits]]
                    yield pd.DataFrame({"word": own["word"].to_numpy(), "n": own["n"].to_numpy(), "near": [e for _, e in edits]})

        spread = vocabulary.repartition(F.xxhash64("word"))
        edits = spread.mapInPandas(probe, "word string, n long, near string")
        pairs = checkpoint(edits.join(members.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near"))
        found = pairs if found is None else found.unionByName(pairs)
    found = found.select("word", "n", "near", "near_n")
    return found.unionByName(found.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def group_spellings(words: DataFrame) -> DataFrame:
    """Every frequent word with the form it is probably a spelling variant of.

    ``words`` has a ``word`` per occurrence; NULL ones don't count. Returns ``word``; ``form``, its near
    word with the most uses (ties: the first in code-point order), if that has at least
    twice the word's own; ``root``, the last form reached from the word, itself if it has none;
    ``n`` uses; ``n_near`` near words; ``form_n`` uses of the form. Near words differ by one
    inserted, deleted or replaced letter. An empty table gives no rows.
    """
    vocabulary = checkpoint(count_words(words))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    enough = -F.col("best.less") >= 2 * F.col("n")
    forms = checkpoint(
        vocabulary.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(enough, F.col("best.form")).alias("form"), F.when(enough, -F.col("best.less")).alias("form_n"),
        )
    )
    return forms.join(_last_forms(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for the words that have a form.

    Each round doubles the steps a word has followed. Uses at least double with each step,
    so six rounds reach the end of every chain.
    """
    steps = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = checkpoint(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return steps


def spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return group_spellings(word_runs(read_table(spark, base_dir, "documents")).select("word"))
