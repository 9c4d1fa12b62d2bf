"""Repeats, near copies and near vectors against brute force."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from watermill.llm import near_copies as copies
from watermill.llm import repeats, vectors
from watermill.llm.components import components
from watermill.llm.darts import signatures
from watermill.llm.near_copies import near_copies, shingles
from watermill.llm.repeats import LENGTH, remove_repeats


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made up for the tests: chains of edited copies, shared passages, periodic and very short texts."""
    found = [None, "", " ", "x", "x" * 199, "x" * 200, "ab" * 400, "é" * 150, "one two three", "one  two\tTHREE"]
    text = words(1, 150)
    for i in range(25):
        text = [*text[: 6 * i], f"edit{i}", *text[6 * i + 1 :]]
        found.append(" ".join(text))
    passage = " ".join(words(2, 60))
    found += [f"{' '.join(words(10 + i, 40))} {passage} {' '.join(words(50 + i, 30))}" for i in range(8)]
    return found + [found[-1]]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, text, -1) for i, text in enumerate(texts)], "doc_id long, text string, kept int").repartition(4)


@pytest.mark.parametrize("crowded", [25_000, 3])
def test_every_byte_of_a_repeated_string_goes(documents, texts, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    bodies = [(text or "").encode() for text in texts]
    seen: dict[bytes, int] = {}
    for body in bodies:
        for i in range(len(body) - LENGTH + 1):
            seen[body[i : i + LENGTH]] = seen.get(body[i : i + LENGTH], 0) + 1
    for row in remove_repeats(documents).collect():
        body = bodies[row.doc_id]
        gone = np.zeros(len(body), bool)
        for i in range(len(body) - LENGTH + 1):
            if seen[body[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = True
        assert bytes(row.kept) == bytes(b for b, g in zip(body, gone, strict=True) if not g)
        assert sum(span.stop - span.start for span in row.spans) == gone.sum()
        assert row.n_bytes == len(body) and row.text == texts[row.doc_id]


@pytest.mark.parametrize("phrases", [50, 9000])
def test_suffix_arrays_of_any_size_find_the_repeated_strings(phrases):
    rng = random.Random(phrases)
    # Made up for the test: phrases that share stretches of a common text, some just long enough.
    common = "".join(rng.choices("ab", k=3000))
    bodies = []
    for i in range(phrases):
        start, size = rng.randrange(2700), rng.choice([150, 199, 200, 201, 240])
        bodies.append(f"{i:060d}{common[start : start + size]}{i:060d}".encode())
    rows = pd.DataFrame({"digest": range(phrases), "phrase": range(phrases), "single": [i % 7 > 0 for i in range(phrases)], "body": bodies})
    seen = Counter(body[i : i + LENGTH] for body in bodies for i in range(len(body) - LENGTH + 1))
    expected = {(k, i) for k, body in enumerate(bodies) if k % 7 for i in range(len(body) - LENGTH + 1) if seen[body[i : i + LENGTH]] > 1}
    found = repeats.sort_suffixes(rows)
    assert {(row.digest, i) for row in found.itertuples() for i in range(row.first, row.last + 1)} == expected
    assert len(found) <= phrases


def roots_of(pairs, items):
    root = {item: item for item in items}
    for _ in items:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_copies_form_the_classes_of_all_similar_pairs(documents, texts):
    sets = [set(shingles((text or "").encode()).tolist()) for text in texts]
    pairs = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    expected = roots_of(pairs, range(len(texts)))
    rows = near_copies(documents).collect()
    assert {row.doc_id: row.class_id for row in rows} == expected
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)


@pytest.fixture(scope="module")
def pages(spark):
    """Made up for the tests: pages of one template whose sections differ, with similarities around the threshold."""
    rng = random.Random(3)
    frame, sections = words(100, 350), [[words(200 + 10 * i + j, 9) for j in range(3)] for i in range(9)]
    texts = [" ".join([*frame, *(word for section in sections for word in rng.choice(section)), *words(1000 + i, rng.randint(0, 100))]) for i in range(400)]
    sets = [set(shingles(text.encode()).tolist()) for text in texts]
    pairs = [(a, b) for a in range(len(sets)) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    root = list(range(len(texts)))
    for a, b in pairs:
        if root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if x == high else x for x in root]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4), dict(enumerate(root))


def test_pages_of_one_template_find_every_similar_one(pages):
    documents, expected = pages
    assert len(set(expected.values())) > 20
    assert {row.doc_id: row.class_id for row in near_copies(documents).collect()} == expected


def test_crowded_buckets_are_compared_in_small_groups(spark, pages, monkeypatch):
    def small_groups(batches, by_group=copies.by_group):
        for rows in by_group(batches):
            assert len(rows) <= 100
            yield rows

    monkeypatch.setattr(copies, "CROWD", 40)
    monkeypatch.setattr(copies, "by_group", small_groups)
    documents, expected = pages
    text = words(5, 400)
    alike = spark.createDataFrame([(1000 + i, " ".join([*text, f"page{i}"])) for i in range(300)], documents.schema)
    found = {row.doc_id: row.class_id for row in near_copies(documents.union(alike)).collect()}
    assert found == expected | dict.fromkeys(range(1000, 1300), 1000)


def test_signatures_agree_as_often_as_weights_overlap():
    rng = np.random.default_rng(5)
    items = rng.integers(1, 1 << 63, 40, np.uint64)
    left, right = rng.uniform(0.2, 5, (2, 40))
    signed = signatures(np.repeat([0, 1], 40), np.tile(items, 2), np.concatenate([left, right]), 3, 4000)
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert abs((signed[0] == signed[1]).mean() - similarity) < 0.04
    assert not signed[2].any()


def test_components_follow_long_paths(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(90, 70), (80, 90), (5, 5)], "a long, b long")
    roots = {row.item: row.root for row in components(links).collect()}
    assert roots == {**dict.fromkeys(range(41), 0), 70: 70, 80: 70, 90: 70}


@pytest.mark.parametrize("block", [vectors.BLOCK, 7])
def test_vector_links_are_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((6, 16))
    parts = [(centres[i % 6] + 0.04 * rng.standard_normal(16)).tolist() for i in range(120)]
    # Made up for the test: vectors that cannot be compared, and copies.
    parts += [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1e200] * 16, [2e200] * 16, parts[0], parts[0]]
    labels = [i % 2 if i % 11 else None for i in range(len(parts))]
    rows = [(i, vector, label, "extra") for i, (vector, label) in enumerate(zip(parts, labels, strict=True))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, links string")
    pairs = []
    usable = [i for i, v in enumerate(parts) if v and labels[i] is not None and None not in v and np.isfinite(v).all() and any(v)]
    unit = {i: np.array(parts[i]) / max(map(abs, parts[i])) for i in usable}
    unit = {i: v / np.linalg.norm(v) for i, v in unit.items()}
    for a in usable:
        pairs += [(a, b) for b in usable if b < a and labels[a] == labels[b] and unit[a] @ unit[b] >= 0.98]
    roots = roots_of(pairs, range(len(parts)))
    found = vectors.near_vectors(df).collect()
    assert {row.vec_id: row.component_id for row in found} == roots
    assert sum(row.n_links for row in found) == 2 * len(pairs)
    assert vectors.near_vectors(df.where("false")).count() == 0


def test_buckets_suit_the_number_of_vectors():
    rng = np.random.default_rng(8)
    for rows in (0, 1_000, 30_000):
        hashing = vectors.Hashing.suited(rows, 0.98)
        one, noise = rng.standard_normal((2, 2000, 32))
        one /= np.linalg.norm(one, axis=1, keepdims=True)
        noise -= (noise * one).sum(axis=1, keepdims=True) * one
        other = 0.98 * one + (1 - 0.98**2) ** 0.5 * noise / np.linalg.norm(noise, axis=1, keepdims=True)
        met = (hashing.buckets(one) == hashing.buckets(other)).any(axis=1)
        strangers = hashing.buckets(one) == hashing.buckets(np.roll(one, 1, axis=0))
        assert met.mean() > 0.99 and strangers.mean() * rows < 100


def test_empty_tables(documents):
    none = documents.where("false")
    assert remove_repeats(none).count() == near_copies(none).count() == 0


def test_packed_hashes_come_back_in_less_space():
    rng = np.random.default_rng(5)
    for size in (0, 1, 7, 500, 20_000):
        hashes = np.unique(rng.integers(0, 1 << 32, size).astype("<u4"))
        packed = copies.packed_hashes(hashes)
        assert copies.unpacked_hashes(packed).tolist() == hashes.tolist()
        assert len(packed) <= 25 * len(hashes) / 8 + 33
    edges = np.array([0, 1, (1 << 24) - 1, 1 << 24, (1 << 32) - 2, (1 << 32) - 1], "<u4")
    assert copies.unpacked_hashes(copies.packed_hashes(edges)).tolist() == edges.tolist()


def test_phrases_are_compared_by_whole_strings():
    rng = np.random.default_rng(8)
    one, other = (rng.integers(97, 123, 260).astype(np.uint8).tobytes() for _ in range(2))

    def runs(*bodies):
        rows = pd.DataFrame({"digest": range(len(bodies)), "phrase": range(len(bodies)), "single": True, "body": bodies})
        return repeats.sort_suffixes(rows)[["digest", "first", "last"]].to_numpy().tolist()

    assert runs(one, other) == []
    assert runs(one, one[:LENGTH - 1] + other) == []
    assert runs(one, other + one[:LENGTH + 1]) == [[0, 0, 1], [1, 260, 261]]


def test_only_suffixes_from_triggers_are_sorted(monkeypatch):
    rng = np.random.default_rng(9)
    bodies = [rng.integers(97, 123, 400).astype(np.uint8).tobytes() for _ in range(50)]
    sorted_ones = []
    monkeypatch.setattr(repeats, "ranked", lambda keys, ranked=repeats.ranked: sorted_ones.append(len(keys)) or ranked(keys))
    found = repeats.sort_suffixes(pd.DataFrame({"digest": range(51), "phrase": range(51), "single": True, "body": [*bodies, bodies[0]]}))
    assert found[["digest", "first", "last"]].to_numpy().tolist() == [[0, 0, 200], [50, 0, 200]]
    # Each string is numbered once, by the suffixes beside its trigger.
    assert sorted_ones == [51 * 201]


def test_copied_texts_are_spelled_out_once(spark, monkeypatch):
    passage = " ".join(words(7, 200))
    rows = [(i, passage) for i in range(30)] + [(30, f"{passage[:600]} another end {passage[700:]}")]
    spelled = []
    monkeypatch.setattr(repeats, "repeated_runs", lambda df, mixed, runs=repeats.repeated_runs: spelled.append(df) or runs(df, mixed))
    cut = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert all(row.kept == b"" for row in cut.where("doc_id < 30").collect())
    assert spelled[0].count() == spelled[0].dropDuplicates(["digest", "phrase"]).count() > 0
