"""Token operators against the tokenizers library, exact round trips and packing laws."""

import os
import zlib
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from watermill.llm import bpe, packing, token_files
from watermill.llm.tokens import library_encoder, vocabulary_text

# Made up for the tests: white space of all kinds, marks, capital sigma, special tokens, long words.
ODD_TEXTS = [
    None, "", " ", "  a  b ", "a\x1cb !\x1c! x", "ΑΣ ΟΔΟΣ Σ", "foo<|endoftext|>bar <|startoftext|>  x", "\n\n tab\t\tx　y \xa0z",
    "İstanbul's 'sTation don't 123 ½²", "é ́x", "🙂👍🏽 日本語 한국어", "ab" * 2000, "<|endoftext|>", "same text", "same text",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i if i != 3 else None, text, "kept") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_str(vocabulary_text(name))


def library_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def test_merging_pairs_gives_the_librarys_ids_and_names(documents):
    rows = bpe.encode_decode(documents, vocabulary_text("word_bpe_49k.json")).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        ids = library_ids("word_bpe_49k.json", ODD_TEXTS[3 if row.doc_id is None else row.doc_id])
        assert row.ids == ids
        assert row.decoded == library("word_bpe_49k.json").decode(ids, skip_special_tokens=False)


def test_every_character_cuts_words_as_the_library_does():
    characters = [chr(i) for i in [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200)]]
    coder = bpe.WordBpe(vocabulary_text("word_bpe_49k.json"))
    for at in range(0, len(characters), 5000):
        text = ".".join(f"a{c}a" for c in characters[at : at + 5000])
        assert np.frombuffer(coder.encode([text])[0], "<u4").tolist() == library_ids("word_bpe_49k.json", text)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_in_parts_gives_the_ids_of_the_whole(name):
    encode = library_encoder(vocabulary_text(name))
    for text in ODD_TEXTS:
        assert np.frombuffer(encode([text or ""])[0], "<u4").tolist() == library_ids(name, text)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_encoded_together_keep_their_own_ids(name):
    # Texts made up for the test: NUL characters and special tokens beside, within and between words.
    made_up = ["one \0 two\0three", "\0", "a,\0 b", "<|endoftext|> x<|startoftext|>y", "", "  ", "\u0301a \x1c b\x85c"]
    encoded = library_encoder(vocabulary_text(name))(made_up)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [library_ids(name, text) for text in made_up]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_known_words_are_not_encoded_again_for_the_signs_behind_them(name, monkeypatch):
    encode = library_encoder(vocabulary_text(name))
    letters = [chr(i) for i in range(0x21, 0x300)]
    # Made up for the test: every letter and sign beside, within and behind words.
    made_up = [f"{c} a{c} {c}a a{c}a Word{c} {c}{c}! it's{c} {c}'s" for c in letters]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encode(made_up)] == [library_ids(name, text) for text in made_up]
    asked = []
    monkeypatch.setattr(encode._encode_parts, "_encode_others", lambda parts: asked.extend(parts) or [b""] * len(parts))
    found = encode(["so unheardofword, unheardofword?!"])[0]
    assert asked == [] and np.frombuffer(found, "<u4").tolist() == library_ids(name, "so unheardofword, unheardofword?!")


def test_boundaries_survive_encoding():
    rng = np.random.default_rng(3)
    for n in (1, 2, 511, 513, 3000):
        values = np.cumsum(rng.integers(0, 2000, n))
        coded = token_files.EliasFano.encode(values)
        assert (coded.select(np.arange(n)) == values).all()
        assert len(coded.low) + len(coded.high) < n * (2 + np.log2(values[-1] / n + 2)) / 8 + 3


def test_token_files_return_every_document(spark, documents, scratch_dir):
    path = os.path.join(scratch_dir, "token-files")
    token_files.write_tokens(documents, path, vocabulary_text("byte_bpe_50k.json"), end_id=2)
    rows = token_files.read_tokens(spark, path).orderBy("start").collect()
    order = [3, *(i for i in range(len(ODD_TEXTS)) if i != 3)]
    start = 0
    for row, i in zip(rows, order, strict=True):
        ids = np.array([*library_ids("byte_bpe_50k.json", ODD_TEXTS[i]), 2], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (None if i == 3 else i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_packed_pieces_fill_sequences_without_gaps(documents):
    pieces = packing.cut_tokens(documents, vocabulary_text("word_bpe_49k.json"), end_id=1, capacity=16)
    packed = packing.pack(pieces, capacity=16)
    places: dict[int, list[tuple[int, int]]] = {}
    for row in packed.collect():
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 16
    sequences = packing.fill_sequences(packed).select(F.sum(F.octet_length("ids")) / 4).first()[0]
    assert sequences == sum(len(library_ids("word_bpe_49k.json", text)) + 1 for text in ODD_TEXTS)


def test_the_pipeline_ends_in_whole_sequences(spark, documents):
    packed = corpus_pipeline.pack_sequences(spark, documents, "")
    pieces = packed.orderBy("sequence_id", "offset").collect()
    sequences = packing.fill_sequences(packed).orderBy("sequence_id").collect()
    assert b"".join(row.ids for row in sequences) == b"".join(row.ids for row in pieces)
    assert all(len(row.ids) == 4 * row.length and zlib.crc32(row.ids) == row.ids_crc32 for row in pieces)


def test_lengths_that_cannot_be_packed_have_no_place(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 0), (4, 99), (5, 5), (5, 5)], "id long, length int").withColumn("offset", F.lit("own"))
    rows = packing.pack(df, capacity=10).collect()
    assert sorted(row.id for row in rows if row.sequence_id is None) == [2, 3, 4]
    assert len({row.sequence_id for row in rows if row.sequence_id is not None}) == 2


def test_empty_tables(spark, documents, scratch_dir):
    none = documents.where("false")
    assert bpe.encode_decode(none, vocabulary_text("word_bpe_49k.json")).count() == 0
    assert packing.pack(packing.cut_tokens(none, vocabulary_text("word_bpe_49k.json"), 1)).count() == 0
    path = os.path.join(scratch_dir, "no-tokens")
    token_files.write_tokens(none, path, vocabulary_text("byte_bpe_50k.json"), end_id=2)
    assert token_files.read_tokens(spark, path).count() == 0
