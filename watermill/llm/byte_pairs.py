"""Byte-level BPE encoding and decoding of whole texts as DuckDB queries inside Spark tasks.

A task collects the distinct words of its texts and merges them all at once by a recursive query.
A word's tokens stand in a string, one character for each, so that two neighbours are a string of two
characters and join the merge table as such.  Every round of the recursion joins all token positions
with that table, finds each word's leftmost pair of lowest rank and contracts it, until no pair is left.
Decoding joins the token positions with the vocabulary and aggregates the pieces in their order.
"""

from __future__ import annotations

import base64
import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from watermill.llm.texts import map_batches, texts
from watermill.llm.tokens import id_lists

# The character that stands for token 0; those of the other tokens follow it.
FIRST = 0x10000
# Characters of words and ids remembered per process, a bound on memory whatever the words are like.
KNOWN_SIZE = 30_000_000

MERGE_WORDS = """
WITH RECURSIVE merging(word, tokens) AS (
    SELECT word, tokens FROM words
    UNION ALL
    SELECT word, CASE WHEN best.everywhere THEN replace(tokens, best.pair, best.merged)
                      ELSE tokens[:best.place - 1] || best.merged || tokens[best.place + 2:] END
    FROM merging JOIN (
        SELECT word, arg_min(struct_pack(pair, merged, everywhere, place), rank << 32 | place) AS best
        FROM (SELECT word, unnest(token) || unnest(token[2:]) AS pair, unnest(range(1, len(token))) AS place
              FROM (SELECT word, string_split(tokens, '') AS token FROM merging))
        JOIN merges USING (pair)
        GROUP BY word) USING (word)
)
SELECT word, arg_min(tokens, length(tokens)) AS tokens FROM merging GROUP BY word
"""

DECODE_TEXTS = """
SELECT place >> 32 AS text, string_agg(piece, '' ORDER BY place) AS decoded
FROM (SELECT text << 32 | unnest(range(len(ids))) AS place, unnest(ids) AS id FROM encoded) JOIN pieces USING (id)
GROUP BY 1
"""


def read_ranks(vocabulary: str) -> dict[bytes, int]:
    """The rank of every token, from the text of a rank file: a token in base 64 and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, vocabulary.splitlines())}


@cache
def word_pattern() -> str:
    """The split pattern of byte-level vocabularies, with the characters that the tiktoken library counts as
    letters, digits and white space; other libraries follow other editions of Unicode."""
    import tiktoken

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))

    def members(kind: str) -> np.ndarray:
        one = tiktoken.Encoding(kind, pat_str=kind, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        return np.array([ord(c) for c in one.decode(one.encode_ordinary(every))])

    def run(codes: np.ndarray) -> str:
        """One or more of these characters.  Python looks up those below U+10000 in a table, but tries the
        ranges of the others one by one, so a first look tells whether there is any need to."""
        ends = np.flatnonzero(np.diff(codes, append=-1) != 1)
        low, high = "", ""
        for start, end in zip(codes[[0, *(ends[:-1] + 1)]], codes[ends], strict=True):
            if start < 0x10000:
                low += f"\\U{start:08x}-\\U{min(end, 0xFFFF):08x}"
            if end >= 0x10000:
                high += f"\\U{max(start, 0x10000):08x}-\\U{end:08x}"
        return f"(?:[{low}]+|(?=[\U00010000-\U0010ffff])[{high}]+)+" if high else f"[{low}]+"

    letter, digit, space = members(r"\p{L}"), members(r"\p{N}"), members(r"\s")
    other = np.setdiff1d(np.array([ord(c) for c in every]), np.concatenate([letter, digit, space]))
    white = run(space)
    return f"'(?:s|t|re|ve|m|ll|d)| ?(?:{run(letter)}|{run(digit)}|{run(other)})|{white}(?!{'[^' + white[1:-1]})|{white}"


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Every pair of tokens that together are a token, with its rank.

    A pair merges ``everywhere`` in a word at once if that equals merging from left to right: no token
    that the merged one is a side of may rank lower, and no two different pairs that give it may overlap.
    """
    rows, single = [], set()
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                rows.append((left, right, rank))
                single.update(side for side in (left, right) if side > rank)
            if token[:cut] == token[-cut:] and not token[:-cut] == token[:cut] == token[cut:]:
                single.add(rank)
    return pa.table({"pair": [chr(FIRST + a) + chr(FIRST + b) for a, b, _ in rows], "merged": [chr(FIRST + r) for *_, r in rows],
                     "rank": pa.array([r for *_, r in rows], pa.int64()), "everywhere": [r not in single for *_, r in rows]})


class BytePairs:
    """Encoder and decoder of one vocabulary, given as the text of its rank file."""

    def __init__(self, vocabulary: str, pattern: str) -> None:
        import duckdb

        ranks = read_ranks(vocabulary)
        self._split = re.compile(pattern).findall
        self._letters = {byte: chr(FIRST + ranks[bytes([byte])]) for byte in range(256)}
        self._known: dict[str, bytes] = {}
        self._size = 0
        # One thread, as Spark runs a task per core, and no files beside the task.
        self._db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        pieces = pa.table({"id": pa.array(ranks.values(), pa.int32()), "piece": [token.decode("latin-1") for token in ranks]})
        for name, rows in (("merges", merge_table(ranks)), ("pieces", pieces)):
            self._db.register("given", rows)
            self._db.execute(f"CREATE TABLE {name} AS FROM given")

    def _query(self, name: str, rows: pa.Table, query: str) -> pa.Table:
        self._db.register(name, rows)
        return self._db.sql(query).to_arrow_table()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        cut = [self._split(text) for text in texts]
        if self._size > KNOWN_SIZE:
            self._known, self._size = {}, 0
        new = list(set().union(*cut).difference(self._known))
        if new:
            tokens = [word.encode().decode("latin-1").translate(self._letters) for word in new]
            merged = self._query("words", pa.table({"word": pa.array(range(len(new)), pa.int32()), "tokens": tokens}), MERGE_WORDS)
            found = merged["tokens"].to_pylist()
            ids = (np.frombuffer("".join(found).encode("utf-32-le"), "<u4") - np.uint32(FIRST)).tobytes()
            end = 0
            for word, part in zip(merged["word"].to_pylist(), found, strict=True):
                start, end = end, end + 4 * len(part)
                self._known[new[word]] = ids[start:end]
            self._size += sum(map(len, new)) + sum(map(len, tokens))
        return [b"".join(map(self._known.__getitem__, words)) for words in cut]

    def decode(self, ids: pa.Array) -> list[bytes]:
        """The bytes of each list of ids."""
        found = self._query("encoded", pa.table({"text": range(len(ids)), "ids": ids}), DECODE_TEXTS)
        decoded = [b""] * len(ids)
        for text, letters in zip(found["text"].to_pylist(), found["decoded"].to_pylist(), strict=True):
            decoded[text] = letters.encode("latin-1")
        return decoded


@cache
def byte_coder(vocabulary: str, pattern: str) -> BytePairs:
    """The coder of a vocabulary; a Python process keeps it, with the words it knows, for all its tasks."""
    return BytePairs(vocabulary, pattern)


def encode_decode(df: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode every text by the ranks of ``vocabulary`` and decode its ids again: ``key``, ``ids`` and ``decoded``.

    ``ids`` are little-endian unsigned 32-bit integers, one after the other, and ``decoded`` bytes.  The ids are those of the tiktoken library without special tokens, whose names are ordinary text.
    Rows stay as they are, repeated ones included, and other columns are left out.  A null text counts
    as empty: it has no ids and decodes to no bytes.
    """
    pattern = word_pattern()

    def make():
        coder = byte_coder(vocabulary, pattern)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = coder.encode(texts(batch, text))
            found = [pa.array(ids, pa.binary()), pa.array(coder.decode(id_lists(ids)), pa.binary())]
            return pa.RecordBatch.from_arrays([batch.column(key), *found], [key, "ids", "decoded"])

        return step

    kind = df.schema[key].dataType.simpleString()
    return map_batches(df.select(key, text), make, f"`{key}` {kind}, ids binary, decoded binary")
