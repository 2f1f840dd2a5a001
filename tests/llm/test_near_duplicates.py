import random
import re

import numpy as np
import pytest

from clickwork.llm import ngram_join
from clickwork.llm.components import connected_components
from clickwork.llm.prefix_tree import link_sets


def word_set(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + width]) for i in range(len(words) - width + 1))


def groups_by_all_pairs(sets, percent=80):
    lowest = list(range(len(sets)))

    def find(i):
        while lowest[i] != i:
            i = lowest[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and sets[j] and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                x, y = find(i), find(j)
                lowest[max(x, y)] = min(x, y)
    return [find(i) for i in range(len(sets))]


def family(rng, size, words=120, edits=3):
    """A made-up text and versions of it with some words exchanged, so that many pairs are near the threshold."""
    base = [f"w{rng.randrange(5000)}" for _ in range(words)]
    out = []
    for _ in range(size):
        text = list(base)
        for _ in range(rng.randrange(edits + 1)):
            text[rng.randrange(words)] = f"x{rng.randrange(10**6)}"
        out.append(" ".join(text))
    return out


@pytest.mark.parametrize("block_items", [200_000, 1500])
def test_groups_equal_all_pairs(documents, monkeypatch, odd_texts, block_items):
    """The second case cuts the families into blocks."""
    monkeypatch.setattr(ngram_join, "BLOCK_ITEMS", block_items)
    rng = random.Random(5)
    texts = odd_texts + family(rng, 60) + family(rng, 25, words=40, edits=1) + family(rng, 5, words=7)
    texts += [texts[20], texts[20].upper(), "one", "ONE", "other word", " ".join(f"u{i}" for i in range(300))]
    got = {r["doc_id"]: r for r in ngram_join.similar_groups(documents(texts)).collect()}
    sets = [word_set(t) for t in texts]
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i]["component_id"] for i in range(len(texts))] == groups_by_all_pairs(sets)


def test_repeated_rows_and_empty_table(documents):
    text = "a b c d e f g h"
    got = ngram_join.similar_groups(documents([text, text, text, None], ids=[7, 7, 3, 7])).collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == [
        (3, 4, 3), (7, 0, 7), (7, 4, 3), (7, 4, 3)]
    assert ngram_join.similar_groups(documents([])).count() == 0


def test_prefix_tree_connects_what_all_pairs_connect():
    rng = random.Random(2)
    for _ in range(40):
        base = rng.sample(range(200), 30)
        sets = [np.array(sorted({*rng.sample(base, rng.randrange(18, 31)), *rng.sample(range(200, 260), rng.randrange(4))}))
                for _ in range(25)]
        want = groups_by_all_pairs([frozenset(s.tolist()) for s in sets], 70)
        lowest = list(range(len(sets)))
        for a, b in link_sets(sets, list(range(len(sets))), 70):
            x, y = lowest[a], lowest[b]
            lowest = [min(x, y) if v in (x, y) else v for v in lowest]
        assert lowest == want


def test_connected_components(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(0, 60)] + [(100 + i, 100) for i in range(1, 40)] + [(500, 500)]
    rng.shuffle(edges)
    found = connected_components(spark.createDataFrame(edges, "a long, b long").repartition(7))
    got = {r["node"]: r["root"] for r in found.collect()}
    assert got == {**{i: 0 for i in range(61)}, **{100 + i: 100 for i in range(40)}, 500: 500}
