"""Spelling variants against a comparison of all pairs of words."""

import random

from murmuration.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def all_pairs(counts):
    """The expected rows, from every pair of frequent words."""
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}
    for w in n:
        root = w
        while root in form:
            root = form[root]
        yield w, form.get(w), root, n[w], len(near[w]), n[form[w]] if w in form else None


def found(spark, counts):
    words = [(w,) for w, c in counts.items() for _ in range(c)] + [(None,)]
    return sorted(map(tuple, spelling.group_spellings(spark.createDataFrame(words, "word string")).collect()), key=str)


def test_equals_all_pairs(spark, monkeypatch):
    draw = random.Random(5)
    # Words made up for the test: few letters, so that many are near each other; long ones; other alphabets.
    counts = {"".join(draw.choice("abé") for _ in range(draw.randint(4, 7))): draw.randint(1, 40) for _ in range(300)}
    counts |= {"z" * 200: 9, "z" * 201: 3, "z" * 199 + "y": 4, "привет": 8, "превет": 3, "hello😀": 3, "hello😁": 6, "four": 50, "fours": 3}
    wanted = sorted(all_pairs(counts), key=str)
    assert found(spark, counts) == wanted
    # The same in several passes, as for a vocabulary too large for one filter.
    monkeypatch.setattr(spelling, "_WORDS_PER_PASS", 60)
    assert found(spark, counts) == wanted


def test_chain_of_forms_and_empty_table(spark):
    chain = {"aaaaa": 3, "aaaab": 6, "aaabb": 12, "aabbb": 24, "abbbb": 48, "bbbbb": 96, "bbbbbc": 192}
    assert {r[2] for r in found(spark, chain)} == {"bbbbbc"}
    assert found(spark, {}) == []


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Éa-B1c\nÉA"), (2, None), (3, ""), (None, "x")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.word_runs(docs).collect()] == [(1, "Éa"), (1, "b"), (1, "c"), (1, "Éa"), (None, "x")]
