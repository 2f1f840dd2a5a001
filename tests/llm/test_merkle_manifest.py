import hashlib

import pytest
from pyspark.sql import functions as F

from clickwork.llm import merkle_manifest as manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(*fields):
    return sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i:i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


def siblings_of(levels, index):
    found = []
    for level in levels[:-1]:
        run = range(index - index % 3, min(index - index % 3 + 3, len(level)))
        found += [level[i] for i in run if i != index]
        index //= 3
    return found


@pytest.mark.parametrize("leaves,height", [(1, 0), (1, 3), (2, 1), (9, 2), (10, 3), (20, 3), (27, 3), (28, 4), (5, 4)])
def test_log_positions_are_the_order_of_completion(leaves, height):
    names = [f"{i:064d}".encode() for i in range(leaves)]
    log, want = manifest.append_log(names, height), []

    def write(level, index):
        if level:
            for child in range(3 * index, 3 * index + 3):
                if child * 3 ** (level - 1) < leaves:
                    write(level - 1, child)
        want.append((level, index))
    write(height, 0)
    assert len(log) == 64 * len(want)
    assert [manifest.log_position(level, index, leaves, height) for level, index in want] == list(range(len(want)))
    assert [log[64 * manifest.log_position(0, i, leaves, height):][:64] for i in range(leaves)] == names


@pytest.mark.parametrize("block_levels", [1, 6])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, block_levels):
    """With blocks of three leaves the trees need several rounds of builders."""
    monkeypatch.setattr(manifest, "LEVELS", block_levels)
    sizes = {"a": 31, "b": 1, None: 2, "é": 9, "Z": 4}
    rows = [(i * 7 % 101, s, None if i % 5 == 0 else "en", i, ["some\ntext", None, "", "漢字 " * i][i % 4], "extra")
            for k, (s, n) in enumerate(sizes.items()) for i in range(100 * k, 100 * k + n)]
    rows += [rows[0], (None, "a", None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string, root string")
    trees = {}
    for doc_id, source, lang, n, text, _ in rows:
        trees.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf_of(doc_id, source, lang, n, text)))
    names = sorted(trees, key=lambda s: b"" if s is None else b"=" + s.encode())
    levels = {s: levels_of([leaf for *_, leaf in sorted(trees[s])]) for s in names}
    top = levels_of([levels[s][-1][0] for s in names])
    want = sorted((s or "", leaf, levels[s][-1][0], top[-1][0], "".join(siblings_of(levels[s], i) + siblings_of(top, k)))
                  for k, s in enumerate(names) for i, leaf in enumerate(levels[s][0]))
    proofs = manifest.document_proofs(docs, F.replace("text", F.lit("\n"), F.lit("")))
    got = proofs.withColumn("all", manifest.siblings(F.col("proof"))).withColumn(
        "own", manifest.folded_root(F.col("leaf"), F.col("proof"))).withColumn(
        "theirs", manifest.folded_root(F.col("received"), F.col("proof"))).collect()
    assert sorted((r["source"] or "", r["leaf"], r["subroot"], r["root"], r["all"]) for r in got) == want
    assert all(r["own"] == r["root"] and (r["theirs"] == r["root"]) == (r["received"] == r["leaf"]) for r in got)
    texts = {leaf_of(*r[:5]): r[4] for r in rows}
    assert all((r["received"] == r["leaf"]) == ("\n" not in (texts[r["leaf"]] or "")) for r in got)


def test_no_documents(documents):
    assert manifest.document_proofs(documents([]).withColumn("n_chars", F.lit(1))).count() == 0
