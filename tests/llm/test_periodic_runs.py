import random

from clickwork.llm.periodic_runs import find_runs, periodic_runs, strongest_run


def runs_by_trial(words):
    """Extends every pair of places one period apart, and keeps the shortest period of each stretch."""
    n, found = len(words), {}
    for period in range(1, n // 4 + 1):
        i = 0
        while i + period < n:
            end = i
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - i + period
            if end > i and length >= max(6, 4 * period):
                found.setdefault((i, length), period)
            i = max(end, i) + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_trial_of_all_periods():
    rng, some = random.Random(3), 0
    for case in range(1500):
        words = []
        while len(words) < rng.choice([5, 30, 120]):
            part = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randrange(1, 9))]
            words += part * rng.choice([1, 1, 3, 4, 5, 9])
            words += part[:rng.randrange(len(part) + 1)]
        want = runs_by_trial(words)
        some += len(want) > 1
        assert find_runs(words) == want, words
    assert some > 300
    assert find_runs(["a"] * 5) == [] and find_runs(["a"] * 6) == [(0, 6, 1)]


def test_long_repetitions_take_little_time():
    assert find_runs(["a"] * 30_000) == [(0, 30_000, 1)]
    phrase = [f"w{i}" for i in range(7000)]
    assert find_runs(["x"] + phrase * 4 + ["y"]) == [(1, 28_000, 7000)]


def test_texts_and_odd_rows(documents, odd_texts):
    texts = odd_texts + ["A b\tA b A\nb A b end", "a a a a a a b b b b b b b", "A a A a A a"]
    got = {r["doc_id"]: r for r in periodic_runs(documents(texts)).withColumn("best", strongest_run("runs")).collect()}
    n = len(odd_texts)
    assert [(tuple(r), got[n]["text"]) for r in got[n]["runs"]] == [((0, 8, 2), "A b end")]
    assert got[n + 1]["text"] == "a b" and tuple(got[n + 1]["best"]) == (6, 7, 1)
    assert got[n + 2]["runs"] == [] and got[n + 2]["best"] is None
    assert got[0]["text"] == "" == got[2]["text"] and got[5]["text"] == "word"
    assert periodic_runs(documents([])).count() == 0
