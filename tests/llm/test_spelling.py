"""Spelling variants against all pairs of a small vocabulary."""

import random
from collections import Counter

import numpy as np
import pytest

from roadcast.llm import spelling


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.fixture(scope="module")
def words():
    r = random.Random(5)
    found = []
    for _ in range(60):
        word = "".join(r.choice("abcdeéÿ") for _ in range(r.choice([4, 5, 6, 7, 9, 30])))
        found += [word] * r.randint(2, 40)
        for _ in range(r.randint(0, 6)):
            i = r.randrange(len(word))
            found += [word[:i] + r.choice(["", "a", "ab", "é" + word[i]]) + word[i + 1:]] * r.randint(1, 12)
    return found + ["x" * 5000] * 3 + ["x" * 5001] * 9


def test_variants_equal_brute_force(spark, words):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 5 and n >= 3}
    near = {w: sorted((v for v in counts if _near(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: near[w][0] if near[w] and counts[near[w][0]] >= 2 * counts[w] else None for w in counts}

    def root(word):
        return root(form[word]) if form[word] else word

    rows = spark.createDataFrame([(w, 1, 2) for w in [*words, None, ""]], "word string, n int, code int")
    found = {r.word: r for r in spelling.spelling_variants(rows).collect()}
    assert found.keys() == counts.keys()
    for w, r in found.items():
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (form[w], root(w), counts[w], len(near[w]), counts.get(form[w]))


def test_neighbourhoods_are_complete_and_without_repeats():
    for word in ([1, 1, 2], [3], [2, 2, 2, 2], [1, 6, 5, 5, 1]):
        symbols = range(1, spelling.SYMBOLS + 1)
        all_near = {tuple(word), *(tuple(word[:i] + word[i + 1:]) for i in range(len(word))),
                    *((*word[:i], s, *word[i + 1:]) for i in range(len(word)) for s in symbols),
                    *((*word[:i], s, *word[i:]) for i in range(len(word) + 1) for s in symbols)}
        wanted = [sum(s * spelling.BASE**i for i, s in enumerate(near)) for near in all_near]
        _, found = spelling.neighbourhood(np.array([word], np.uint64))
        assert sorted(found.tolist()) == sorted(wanted)


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Ab1cÉd, x_Y"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spelling.letter_runs(docs).collect()] == ["ab", "cÉd", "x", "y"]
    assert spelling.spelling_variants(spelling.letter_runs(docs)).count() == 0
