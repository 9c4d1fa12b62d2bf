"""Byte-pair encoding and decoding of whole texts with a lower-case word vocabulary.

The symbols of a word are the leaves of a segment tree that holds, for each pair of neighbours,
the rank of their merge.  The root therefore names the leftmost pair of lowest rank.  After a
merge only that pair and its two neighbours change, each along one path to the root, so a word of
n symbols takes O(n log n) steps, however long it is.
"""

from __future__ import annotations

import json
import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from watermill.llm.texts import map_batches, texts
from watermill.llm.tokens import TextEncoder, id_bytes, id_lists

WORD_END = "</w>"
# Words remembered per process.
KNOWN_WORDS = 300_000
# A leaf holds rank * 2^32 + place, so that the smallest leaf is the leftmost of the lowest rank.
PLACE_BITS = 32
PLACE = (1 << PLACE_BITS) - 1
NO_MERGE = 1 << 62


class WordBpe:
    """Encoder and decoder of one vocabulary, given as the text of its JSON file.

    The file also says how texts are normalised and cut into words.  The tokenizers library does
    that, as its Unicode tables tell which characters are letters; pairs are merged here.
    """

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        self._special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._names = {i: name for name, i in [*ids.items(), *self._special.items()]}
        self._rank, self._merged = {}, []
        for rank, (left, right) in enumerate(spec["model"]["merges"]):
            self._rank.setdefault((ids[left], ids[right]), rank)
            self._merged.append(ids[left + right])
        # A word comes as one letter for each of its bytes.
        self._last = {name[0]: i for name, i in ids.items() if name[1:] == WORD_END}
        self._inner = {letter: ids[letter] for letter in self._last}
        rules = Tokenizer.from_str(vocabulary)
        self._normalize, self._cut = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self._special_pattern = re.compile("(" + "|".join(map(re.escape, self._special)) + ")")
        self._words: dict[str, bytes] = {}
        self.encode = TextEncoder(self._encode_parts)

    def decode(self, encoded: bytes) -> str:
        """The names of the tokens, special ones included, joined by one space."""
        return " ".join(map(self._names.__getitem__, np.frombuffer(encoded, "<u4").tolist()))

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        return [self._encode_part(part) for part in parts]

    def _encode_part(self, part: str) -> bytes:
        if "<|" not in part:
            return self._encode_plain(part)
        found = self._special_pattern.split(part)
        return b"".join(id_bytes([self._special[x]]) if x in self._special else self._encode_plain(x) for x in found)

    def _encode_plain(self, text: str) -> bytes:
        word = text.strip(" \n")
        if word.isascii() and word.isalpha():  # most texts are such words, which no rule cuts
            return self._encode_word(word.lower())
        return b"".join(self._encode_word(word) for word, _ in self._cut(self._normalize(text)))

    def _encode_word(self, word: str) -> bytes:
        ids = self._words.get(word)
        if ids is None:
            ids = id_bytes(self.merge(word))
            if len(self._words) < KNOWN_WORDS:
                self._words[word] = ids
        return ids

    def merge(self, word: str) -> list[int]:
        """The ids of one word: merge the leftmost pair of lowest rank until none can be merged."""
        symbols = [self._inner[letter] for letter in word]
        symbols[-1] = self._last[word[-1]]
        n = len(symbols)
        if n == 1:
            return symbols
        rank_of = self._rank.get
        width = 1 << (n - 2).bit_length()
        tree = [NO_MERGE] * (2 * width)
        for i in range(n - 1):
            rank = rank_of((symbols[i], symbols[i + 1]))
            if rank is not None:
                tree[width + i] = rank << PLACE_BITS | i
        for node in range(width - 1, 0, -1):
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left < right else right
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def put(place: int, pair: tuple[int, int] | None) -> None:
            """Set one pair's leaf and renew the path above it as far as it changes."""
            rank = None if pair is None else rank_of(pair)
            value = NO_MERGE if rank is None else rank << PLACE_BITS | place
            node = width + place
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                node >>= 1
                value = value if value < other else other
                if tree[node] == value:
                    break
                tree[node] = value

        while (best := tree[1]) != NO_MERGE:
            i = best & PLACE
            gone = after[i]
            symbols[i], symbols[gone] = self._merged[best >> PLACE_BITS], -1
            after[i] = following = after[gone]
            if gone < n - 1:
                put(gone, None)
            if following < n:
                before[following] = i
                put(i, (symbols[i], symbols[following]))
            else:
                put(i, None)
            if (previous := before[i]) >= 0:
                put(previous, (symbols[previous], symbols[i]))
        return [symbol for symbol in symbols if symbol >= 0]


@cache
def word_coder(vocabulary: str) -> WordBpe:
    """The coder of a vocabulary; a Python process keeps it, with the words it knows, for all its tasks."""
    return WordBpe(vocabulary)


def encode_decode(df: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode every text and decode its ids again: ``key``, ``ids`` and ``decoded``.

    Rows stay as they are, repeated ones included, and other columns are left out.  A null text
    counts as empty: it has no ids and decodes to an empty text.
    """

    def make():
        coder = word_coder(vocabulary)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            encoded = coder.encode(texts(batch, text))
            decoded = pa.array(map(coder.decode, encoded), pa.string())
            return pa.RecordBatch.from_arrays([batch.column(key), id_lists(encoded), decoded], [key, "ids", "decoded"])

        return step

    kind = df.schema[key].dataType.simpleString()
    return map_batches(df.select(key, text), make, f"`{key}` {kind}, ids array<int>, decoded string")
