"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from watermill.llm import spelling


def one_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter parts two words."""
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def expected(texts: list[str | None]) -> dict:
    counts = Counter()
    for text in texts:
        counts.update(re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    n = {word: k for word, k in counts.items() if k >= 3 and len(word) >= 5}
    near = {a: [b for b in n if one_apart(a, b)] for a in n}
    best = {a: min(near[a], key=lambda b: (-n[b], b), default=None) for a in n}
    form = {a: b if b and n[b] >= 2 * n[a] else None for a, b in best.items()}

    def root(word):
        while form[word]:
            word = form[word]
        return word

    return {a: (form[a], root(a), n[a], len(near[a]), n.get(form[a])) for a in n}


@pytest.mark.parametrize("indexed", [100_000, 40])
def test_variants_are_those_of_all_pairs(spark, monkeypatch, indexed):
    monkeypatch.setattr(spelling, "INDEXED", indexed)
    rng = random.Random(5)
    stems = ["".join(rng.choices("abÀé", k=rng.randint(4, 9))) for _ in range(60)] + ["aaaaa", "aaaaaa", "aaaaaaa"]
    words = []
    for stem in stems:
        at = rng.randrange(len(stem))
        for k, variant in enumerate((stem, stem[:at] + stem[at + 1 :], stem[:at] + rng.choice("abé") + stem[at:], stem[:at] + "b" + stem[at + 1 :])):
            words += [variant] * (20 >> k)
    rng.shuffle(words)
    texts = [" ".join(words[i : i + 50]).title() for i in range(0, len(words), 50)]
    texts += [None, "", "1 2", "×÷ŷ", texts[0], texts[0], "long" * 20_000]
    documents = spark.createDataFrame([(text, 1) for text in texts], "text string, n int").repartition(3)
    found = spelling.spelling_variants(documents).collect()
    assert {row.word: (row.form, row.root, row.n, row.n_near, row.form_n) for row in found} == expected(texts)
    assert len(found) == len({row.word for row in found}) > 50


def test_no_words_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
