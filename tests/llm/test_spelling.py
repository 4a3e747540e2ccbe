"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from fleetpulse.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(words: list[str]) -> set[tuple]:
    n = {word: count for word, count in Counter(words).items() if len(word) >= 6 and count >= 5}
    found = {}
    for word in n:
        near = [other for other in n if one_edit(word, other)]
        best = min(near, key=lambda other: (-n[other], other), default=None)
        leads = best is not None and n[best] >= 5 * n[word]
        found[word] = (best if leads else None, len(near), n[best] if leads else None)

    def root(word):
        while found[word][0]:
            word = found[word][0]
        return word

    return {(word, form, root(word), n[word], n_near, form_n) for word, (form, n_near, form_n) in found.items()}


def random_words(seed: int, letters: str = "abé") -> list[str]:
    rng = random.Random(seed)
    distinct = {"".join(rng.choices(letters, k=rng.randint(5, 9))) for _ in range(250)}
    return [word for word in sorted(distinct) for _ in range(rng.choice([4, 5, 6, 30, 200]))]


@pytest.mark.parametrize("words_per_index", [spelling.WORDS_PER_INDEX, 15])
def test_variants_match_all_pairs(spark, monkeypatch, words_per_index):
    monkeypatch.setattr(spelling, "WORDS_PER_INDEX", words_per_index)
    words = random_words(words_per_index) + ["é" * 40] * 5 + ["é" * 41] * 25
    found = spelling.spelling_variants(spark.createDataFrame([(w, 1) for w in words] + [(None, 1)] * 9, "word string, n int"))
    assert {tuple(row) for row in found.collect()} == expected(words)


def test_empty_vocabulary(spark):
    found = spelling.spelling_variants(spark.createDataFrame([], "word string"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert found.count() == 0


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Straßen-ÉTUDES x1abcdef, short"), (2, None), (3, "")], "doc_id int, text string")
    rows = spelling.words_of(docs).collect()
    assert sorted(tuple(row) for row in rows) == [(1, "abcdef"), (1, "straßen"), (1, "Études")]
