"""Spelling variants, held against a plain comparison of all words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from careflow.llm.spelling_variants import document_words, group_spellings


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_groups(words: list[str]) -> dict[str, tuple]:
    n = {w: c for w, c in Counter(words).items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if abs(len(v) - len(w)) < 2 and one_edit(v, w)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 2 * n[w] else None for w, v in best.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (n[w], len(near[w]), form[w], form[w] and n[form[w]], root(w)) for w in n}


def made_up_words(alphabet: str, count: int) -> list[str]:
    rng = random.Random(9)
    words = []
    for _ in range(count):
        w = "".join(rng.choices(alphabet, k=rng.randint(4, 9)))
        words += [w] * rng.choice((1, 3, 4, 9, 20, 50))
        for _ in range(3):
            at = rng.randrange(len(w))
            words += [rng.choice((w[:at] + w[at + 1:], w[:at] + "é" + w[at:], w[:at] + "a" + w[at + 1:]))] * rng.randint(2, 12)
    return words + ["aaaaa"] * 40 + ["aaaaaa"] * 9 + ["aaaaaaa"] * 4 + ["x" * 3000] * 3 + ["x" * 3001] * 8


@pytest.mark.parametrize("alphabet, count, block_words", [("abcdefgh", 250, 256), ("ab", 200, 7)])
def test_groups_match_a_plain_comparison(spark, alphabet, count, block_words):
    words = made_up_words(alphabet, count)
    rows = spark.createDataFrame([(w, "clash") for w in words] + [(None, None)] * 5, "word string, form string").repartition(5)
    got = {r.word: tuple(r)[1:] for r in group_spellings(rows, block_words=block_words).collect()}
    want = {w: (n, near, form, form_n, root) for w, (n, near, form, form_n, root) in plain_groups(words).items()}
    assert got == want


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Été l'ÉTÉ, x2y_Łódź ﬁn"), (2, None), (3, ""), (4, "Word")], "doc_id long, text string")
    got = sorted(tuple(r) for r in document_words(docs).collect())
    assert got == sorted([(1, "Été"), (1, "l"), (1, "ÉtÉ"), (1, "x"), (1, "y"), (1, "ód"), (1, "n"), (4, "word")])


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([], "word string")).collect() == []
