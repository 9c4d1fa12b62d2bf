"""Token ids of whole texts, each distinct run of characters encoded once per process.

A text is cut behind every run of characters that are not white space.  No split pattern of the
vocabularies used here reaches over such a place, so the ids of the parts, joined, are the ids of
the text.  Words repeat, so nearly every part is a dictionary look-up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable
from functools import cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# Unicode's White_Space characters.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0  -     　"
PART = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
# Parts remembered per process: enough for the frequent words, and a bound on memory.
KNOWN_PARTS = 400_000
# A word of Latin letters that stay letters in lower case, and ASCII signs behind it.
PLAIN = re.compile(r"( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+)([!-/:-@\[-`{-~]*)")
# Between parts that are encoded as one text: a word of its own.
GAP = " \0 "


def vocabulary_text(name: str, folder: str | None = None) -> str:
    """A vocabulary file of ``folder`` (default: the folder that TOKENIZER_DIR names).

    The driver reads it and tasks receive its text, a few megabytes whatever the corpus holds,
    so executors need no copy of the folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def id_bytes(ids: Iterable[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return np.fromiter(ids, "<u4").tobytes()


class TextEncoder:
    """Whole texts to id bytes, given a function that encodes a list of parts."""

    def __init__(self, encode_parts: Callable[[list[str]], list[bytes]]) -> None:
        self._encode_parts = encode_parts
        self._known: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        cut = [PART.findall(text) for text in texts]
        parts = list(chain.from_iterable(cut))
        ids = list(map(self._known.get, parts))
        missing = [i for i, own in enumerate(ids) if own is None]
        if missing:
            new = list({parts[i] for i in missing})
            found = dict(zip(new, self._encode_parts(new), strict=True))
            for i in missing:
                ids[i] = found[parts[i]]
            if len(self._known) < KNOWN_PARTS:
                self._known.update(found)
        return [b"".join(ids[start:end]) for start, end in pairwise(accumulate(map(len, cut), initial=0))]


class PlainWords:
    """Encodes parts, those that match ``PLAIN`` by the tokenizer's model alone, each word once whatever signs follow it.

    Such a part needs no split pattern: the word and the signs behind it are words of their own.
    """

    def __init__(self, tokenizer: Tokenizer, encode_others: Callable[[list[str]], list[bytes]]) -> None:
        self._encode_others, self._model = encode_others, tokenizer.model
        normalizer, cut = tokenizer.normalizer, tokenizer.pre_tokenizer.pre_tokenize_str
        self._letters: dict[int, str] = {}
        for letter in map(chr, range(0x20, 0x250)):
            if letter == " " or PLAIN.fullmatch(letter) or PLAIN.fullmatch("a" + letter):
                normal = normalizer.normalize_str(letter) if normalizer else letter
                self._letters[ord(letter)] = "".join(piece for piece, _ in cut(normal))
        self._known: dict[str, bytes] = {"": b""}

    def __call__(self, parts: list[str]) -> list[bytes]:
        plain = list(map(PLAIN.fullmatch, parts))
        others = iter(self._encode_others([part for part, found in zip(parts, plain, strict=True) if not found]))
        return [self._word(found[1]) + self._word(found[2]) if found else next(others) for found in plain]

    def _word(self, word: str) -> bytes:
        ids = self._known.get(word)
        if ids is None:
            ids = id_bytes([token.id for token in self._model.tokenize(word.translate(self._letters))])
            if len(self._known) < KNOWN_PARTS:
                self._known[word] = ids
        return ids


@cache
def library_encoder(vocabulary: str) -> TextEncoder:
    """An encoder by the tokenizers library; ``vocabulary`` is the text of its JSON file.

    A Python process keeps it, with the parts it knows, for all its tasks.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_parts(parts: list[str]) -> list[bytes]:
        return [id_bytes(x.ids) for x in tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    mark = np.frombuffer(encode_parts([GAP])[0], "<u4")
    if len(mark) != 1 or encode_parts([" "]) != [b""]:
        return TextEncoder(PlainWords(tokenizer, encode_parts))

    def encode_joined(parts: list[str]) -> list[bytes]:
        """Where white space has no ids, parts are encoded faster as one text; the id of NUL tells where each ends."""
        if not parts:
            return []
        ids = encode_parts([GAP.join(["" if "\0" in part else part for part in parts])])[0]
        ends = np.flatnonzero(np.frombuffer(ids, "<u4") == mark[0]) * 4
        found = [ids[start:end] for start, end in zip([0, *(ends + 4).tolist()], [*ends.tolist(), len(ids)], strict=True)]
        return [encode_parts([part])[0] if "\0" in part else own for part, own in zip(parts, found, strict=True)]

    return TextEncoder(PlainWords(tokenizer, encode_joined))


def id_lists(encoded: list[bytes]) -> pa.Array:
    """An Arrow column of id lists from the id bytes of each text."""
    ends = np.cumsum([0, *map(len, encoded)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
