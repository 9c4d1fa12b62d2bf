"""Quality rules, URL filter, likelihood and toxicity on small made-up texts."""

import math
import os
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

from watermill.llm import likelihood, quality, toxicity, urls
from watermill.llm.texts import hashed_below

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [None, "", " \n ", "a b c a b c a b c", "one\ntwo\none\n\n two\ntwo", "# $ x|y <b>", "é è ü", "same", "same", "w " * 300,
         " ".join(f"the word{i} of" for i in range(60))]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, text, "own") for i, text in enumerate(TEXTS)], "doc_id long, text string, n_words string")


def test_measures_match_a_plain_count(documents):
    for row in quality.judge(documents).collect():
        text = TEXTS[row.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert [tuple(row) for row in quality.good_texts(documents).collect()] == [(10, TEXTS[10], "own")]


def test_url_rules_and_model(spark):
    rows = [("http://A.Example.com/en/1", "block"), ("http://www.example.com/en/1", "allow"), ("http://x.com/", "allow"), ("http://x.com", None),
            ("x.com/", None), (None, None), ("", None), ("http://b.net/es/?q", "block"), ("http://notnet/es/", None)]
    pages = urls.with_rule(spark.createDataFrame([(url, verdict) for url, verdict in rows], "url string, expected string"))
    assert pages.where(~F.col("rule_verdict").eqNullSafe(F.col("expected"))).count() == 0
    known = spark.createDataFrame([(f"http://{'good' if i % 2 else 'spam'}{i}.org/", i % 2 == 1) for i in range(400)], "url string, ok boolean")
    model = urls.fit_urls(known, F.col("ok"))
    clashing = pages.withColumns({"ratio": F.lit("own"), "verdict": F.lit("own")})
    judged = {row.url: row.verdict for row in urls.judge_urls(clashing, model).collect()}
    assert urls.judge_urls(clashing.where("false"), model).count() == 0
    assert judged["http://x.com/"] == "allow"
    assert model.ratio("http://good999.org/") > model.threshold > model.ratio("http://spam999.org/")


def test_likelihood_counts_and_sums_to_one_at_most(spark, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()
    rows = likelihood.score_texts(documents, F.col("doc_id") % 2 == 0, model).collect()
    tokens = {i: [*WORD.findall((text or "").lower()), "\n"] for i, text in enumerate(TEXTS)}
    counts = Counter(token for i, found in tokens.items() if i % 2 == 0 for token in found)
    total = sum(counts.values())
    for row in rows:
        own = tokens[row.doc_id]
        base = sum(math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1))) for token in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[token] > 0 for token in own), total)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_score_is_that_of_the_lattice_for_seen_and_new_words(spark, documents):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    tokens = {i: WORD.findall((text or "").lower()) for i, text in enumerate(TEXTS)}
    learned = [words for i, words in tokens.items() if i % 2 == 0]
    counts = Counter(piece for words in learned for word in words for piece in pieces.encode(word))
    size = pieces.get_piece_size()
    total = sum(counts.values()) + len(learned) + 0.5 * (size + 1)
    lattice = likelihood.Lattice({pieces.id_to_piece(i): (counts[i] + 0.5) / total for i in range(size)}, end=1.0)
    for row in likelihood.score_texts(documents, F.col("doc_id") % 2 == 0, model).collect():
        spelled = sum(lattice.log_probability(word.encode()) for word in tokens[row.doc_id])
        assert row.score == pytest.approx((spelled + math.log((len(learned) + 0.5) / total)) / math.log(10))


def test_lattice_adds_all_segmentations():
    lattice = likelihood.Lattice({"▁": 0.2, "▁a": 0.1, "a": 0.2, "b": 0.1, "ab": 0.1}, end=0.3)
    ways = 0.2 * 0.2 * 0.1 + 0.1 * 0.1 + 0.2 * 0.1
    assert lattice.log_probability(b"ab") == pytest.approx(math.log(ways * 0.3), abs=1e-3)


def test_severity_rises_with_toxic_words(spark):
    # Made up for the test: "vile" and "nasty" stand for insults.
    rows = [(i, " ".join(["plain", f"word{i}", "text"] * 5 + ["vile", "nasty"] * (i % 4)), int(i % 4 > 0)) for i in range(400)]
    df = spark.createDataFrame([*rows, (None, None, 1), (900, "", None)], "doc_id long, text string, grade int")
    model = toxicity.fit_severity(df)
    scored = toxicity.score_toxicity(df, model).where("text != ''").collect()
    assert all(row.toxic == (row.grade == 1) for row in scored)
    severity = {row.doc_id % 4: row.severity for row in scored}
    assert severity[0] < severity[1] < severity[3]
    assert toxicity.score_toxicity(df, toxicity.fit_severity(df.where("grade = 0"))).where("toxic").count() == 0


def test_samples_are_those_of_smallest_hash(spark):
    df = spark.range(20_000).withColumn("url", F.concat(F.lit("u"), "id"))
    near = df.where(hashed_below(1000, 20_000, "url"))
    assert 1000 < near.count() < 2000
    order = [F.xxhash64("url"), "url"]
    assert near.orderBy(*order).limit(1000).collect() == df.orderBy(*order).limit(1000).collect()
    assert df.where(hashed_below(1000, 500, "url")).count() == 20_000


def test_labelled_texts_are_a_bounded_share_of_the_join(spark):
    documents = spark.createDataFrame([(i, None if i % 5 == 0 else f"text {i}", "x") for i in range(100)], "doc_id long, text string, grade string")
    labels = spark.createDataFrame([(i, i % 2 if i % 3 else None) for i in range(50, 150)], "doc_id long, grade int")
    want = {(i, f"text {i}", i % 2) for i in range(50, 100) if i % 5 and i % 3}
    assert {tuple(r) for r in toxicity.labelled_texts(documents, labels).collect()} == want
    some = {tuple(r) for r in toxicity.labelled_texts(documents, labels, fit_rows=7).collect()}
    assert len(some) == 7 and some < want
