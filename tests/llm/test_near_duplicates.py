"""Near-duplicate groups against a comparison of all pairs."""

import random

import pytest

from tidemark.llm.components import connected_components
from tidemark.llm.near_duplicates import Similarity, near_duplicates

SCHEMA = "doc_id bigint, text string, component_id string"


def _shingles(text, width):
    words = [w.lower() for w in (text or "").split()]
    return {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def _expected(rows, width):
    """Components by comparing every pair."""
    sets = {i: _shingles(t, width) for i, t, _ in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


@pytest.mark.parametrize("width, small_group", [(4, 512), (5, 512), (4, 2)], ids=["four words", "five words", "large groups"])
def test_groups_equal_all_pairs(spark, monkeypatch, width, small_group):
    monkeypatch.setattr("tidemark.llm.near_duplicates.SMALL_GROUP", small_group)
    draws = random.Random(width)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", "  \n", "one", "ONE", "one two three", "One  two\tthree"]
    for _ in range(6):
        text = draws.choices(words, k=120)
        for _ in range(12):
            texts.append(" ".join(text))
            text = list(text)
            text[draws.randrange(len(text))] = draws.choice(words)
    rows = [(i * 3, t, "clash") for i, t in enumerate(texts)]
    draws.shuffle(rows)
    near = Similarity(width=width)
    out = near_duplicates(spark.createDataFrame(rows, SCHEMA), near).collect()
    assert {r.doc_id: tuple(r)[1:] for r in out} == _expected(rows, width)
    assert len(out) == len(rows)


def test_repeated_and_missing_ids_and_no_rows(spark):
    text = " ".join(map(str, range(30)))
    rows = [(1, text, ""), (1, text, ""), (2, text, ""), (None, text, "")]
    out = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in out if r.doc_id) == [
        (1, 1, True), (1, 1, True), (2, 1, False)]
    assert [(r.component_id, r.kept) for r in out if r.doc_id is None] == [(None, True)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100), (50, 60), (60, 50), (5, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "u bigint, v bigint")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 50: 50, 60: 50}
