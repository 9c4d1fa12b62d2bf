"""Byte-level encoding by queries against the tiktoken library."""

import numpy as np
import pytest

from watermill.llm import byte_pairs
from watermill.llm.tokens import vocabulary_text

RANKS = "byte_bpe_multi_50k.tiktoken"
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Made up for the tests: white space of all kinds, names of special tokens, long runs, repeated texts.
ODD_TEXTS = [
    None, "", " ", "  a  b ", "a\x1cb !\x1c! x", "foo<|endoftext|>bar", "\n\n tab\t\tx　y \xa0z \n", "it's we'll 'sTation don't 123½²",
    "🙂👍🏽 日本語 한국어 𝒳𝒴 𝟙𝟚", "x" * 20_000, "abacabad" * 500, "- " * 3000, "-" * 999, "same text", "same text",
]


@pytest.fixture(scope="module")
def library():
    import tiktoken

    ranks = byte_pairs.read_ranks(vocabulary_text(RANKS))
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_are_the_librarys_and_decode_to_the_text(spark, library):
    # The clashing column ``ids`` is left out.
    rows = [(i if i != 3 else None, text, "own") for i, text in enumerate(ODD_TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    found = byte_pairs.encode_decode(documents, vocabulary_text(RANKS)).collect()
    assert len(found) == len(rows)
    for row in found:
        text = ODD_TEXTS[3 if row.doc_id is None else row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert byte_pairs.encode_decode(documents.limit(0), vocabulary_text(RANKS)).count() == 0


def test_characters_are_classed_as_by_the_library(library):
    coder = byte_pairs.byte_coder(vocabulary_text(RANKS), byte_pairs.word_pattern())
    letters = map(chr, [*range(0, 0xD800, 7), *range(0xE000, 0x20000, 7), *range(0x20000, 0x110000, 997)])
    text = "".join(f"a{x}a {x}1{x} !" for x in letters)
    assert np.frombuffer(coder.encode([text])[0], "<u4").tolist() == library.encode_ordinary(text)


def test_words_are_forgotten_when_there_are_too_many(monkeypatch, library):
    monkeypatch.setattr(byte_pairs, "KNOWN_SIZE", 10)
    coder = byte_pairs.BytePairs(vocabulary_text(RANKS), byte_pairs.word_pattern())
    for text in ("several different words", "words that are new", "several different words"):
        assert np.frombuffer(coder.encode([text])[0], "<u4").tolist() == library.encode_ordinary(text)
