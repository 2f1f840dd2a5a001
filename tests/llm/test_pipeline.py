import random

import corpus_pipeline

QUESTION = "A train leaves the station with 120 passengers and travels 45 km before Anna gets off at the last stop"


def test_all_stages_on_a_small_corpus(spark, tmp_path):
    """Made-up texts: good ones, poor ones full of symbols, copies, a benchmark item and an invented address."""
    rng = random.Random(6)
    words = ["the", "house", "stands", "near", "a", "river", "where", "old", "boats", "pass", "and", "people", "walk", "by"]
    good = [" ".join(rng.choices(words, k=80)) for _ in range(400)]
    poor = [" ".join(w + rng.choice(["###", "$$$", "|||"]) for w in rng.choices(words, k=80)) for _ in range(300)]
    special = [good[3], good[4] + " end", f"{good[5]} {QUESTION} {good[6]}", f"{good[7]} write to anna.weber@example.org {good[8]}"]
    texts = good + poor + special
    rows = [(i, t, "en", f"s{i % 3}", len(t), "own") for i, t in enumerate(texts)]
    tables = {
        "documents": spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, score string"),
        "labels": spark.createDataFrame([(i, int(i < 400)) for i in range(700)], "doc_id long, quality int"),
        "benchmark": spark.createDataFrame([(1, QUESTION)], "item_id long, text string")}
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    got = {r["doc_id"]: r for r in mixed.collect()}
    assert len(set(got) & set(range(400, 700))) < 15 and len(set(got) & set(range(400))) > 385
    assert {3, 4} <= set(got) and not {700, 701, 702} & set(got)
    assert "anna.weber" not in got[703]["text"] and "@" in got[703]["text"]
    assert all(r["text"] == texts[i] and r["score"] == "own" for i, r in got.items() if i < 700)


def test_documents_are_told_apart_by_id_and_text(spark, tmp_path):
    """Made-up rows: a repeated delivery, copies with and without id, and another text under the id of a copy."""
    rng = random.Random(7)
    text = {name: " ".join(f"{name}{rng.randrange(10_000)}" for _ in range(60)) for name in "abcd"}
    rows = [(1, text["a"]), (1, text["a"]), (2, text["a"] + " end"), (2, text["b"]), (None, text["a"]), (None, text["c"]),
            (None, text["c"]), (3, None), (3, None), (4, ""), (5, f"{text['d']} {QUESTION}"), (5, text["d"] + text["b"]),
            (None, f"{QUESTION} {text['b']}")]
    docs = spark.createDataFrame([(*r, 9, 1) for r in rows], "doc_id long, text string, n_replaced int, room int")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in got.collect()), key=str) == sorted(
        {(1, text["a"]), (2, text["b"]), (None, text["c"]), (3, None), (4, ""), *rows[10:]}, key=str)
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted(((r["doc_id"], r["text"]) for r in clean), key=str) == sorted([*rows[:10], rows[11]], key=str)
    safe = corpus_pipeline.replace_private_data(spark, docs, "").collect()
    assert len(safe) == len(rows) and {(r["n_replaced"], r["room"]) for r in safe} == {(9, 1)}
