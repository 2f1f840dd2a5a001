import random

import numpy as np
import pytest

from clickwork.llm import chosen_paths
from test_near_duplicates import family, groups_by_all_pairs, word_set


@pytest.mark.parametrize("few_sets,depths", [(16, chosen_paths.DEPTHS), (4, (1, 2))])
def test_groups_equal_all_pairs(documents, monkeypatch, odd_texts, few_sets, depths):
    """In the second case large nodes branch on, and at last are compared block by block."""
    monkeypatch.setattr(chosen_paths, "FEW_SETS", few_sets)
    monkeypatch.setattr(chosen_paths, "NODE_ITEMS", 2_000_000 if few_sets == 16 else 1000)
    monkeypatch.setattr(chosen_paths, "DEPTHS", depths)
    rng = random.Random(8)
    texts = odd_texts + family(rng, 90) + family(rng, 40, words=60, edits=2) + family(rng, 5, words=12, edits=1)
    for _ in range(60):
        texts += family(rng, 2, words=rng.randrange(30, 200), edits=4)
    texts += [texts[20], texts[20].upper(), "one", "ONE", "other word", " ".join(f"u{i}" for i in range(300))]
    got = {r["doc_id"]: r for r in chosen_paths.path_groups(documents(texts)).collect()}
    sets = [word_set(t) for t in texts]
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i]["component_id"] for i in range(len(texts))] == groups_by_all_pairs(sets, 85)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got.values())


def test_repeated_and_missing_ids(documents):
    text = "a b c d e f g h i j k l m n o p q r s t u v w x y z"
    rows = chosen_paths.path_groups(documents([text, text, text + " end", None, "another text"], ids=[7, 7, None, 7, 7])).collect()
    assert sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"]) for r in rows) == [
        (0, 23, 7), (7, 0, 7), (7, 1, 7), (7, 22, 7), (7, 22, 7)]
    assert chosen_paths.path_groups(documents([])).count() == 0


def test_one_tree_keeps_most_pairs_at_the_threshold():
    rng, kept = np.random.default_rng(0), 0
    for _ in range(400):
        items = np.unique(rng.integers(0, 2**63, 1085, np.uint64))
        tokens = np.stack([chosen_paths.minwise_tokens(items[:-85]), chosen_paths.minwise_tokens(items[85:])])
        rows, nodes = chosen_paths.descend(tokens, np.arange(2), np.repeat(rng.integers(0, 2**63, 1, np.uint64), 2), 3, 85)
        kept += bool(set(nodes[rows == 0]) & set(nodes[rows == 1]))
    assert kept > 250  # similarity 0.84
