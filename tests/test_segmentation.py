import random

from clickwork.operators.segmentation import cut_names, learn_words
from clickwork.plans import brands

# invented names: a place, one to three characters, a trade and a company form
PLACES, TRADES, FORMS = ["东滨", "南湖", "西岭", "北川"], ["贸易", "食品", "科技", "物流"], ["公司", "有限公司", "有限责任公司", "股份有限公司", "集团"]


def planted(rng):
    own = "".join(rng.choices("甲乙丙丁戊己庚辛壬癸子丑寅卯辰巳午未申酉", k=rng.randrange(1, 4)))
    return rng.choice(PLACES), own, rng.choice(TRADES), rng.choice(FORMS)


def test_planted_words_are_recovered(spark):
    rng = random.Random(2)
    names = list({"".join(parts): parts for parts in (planted(rng) for _ in range(1500))}.items())
    table = spark.createDataFrame([(n,) for n, _ in names] * 2, "name string")
    words = learn_words(table)
    counts = {r["word"]: r["count"] for r in words.collect()}
    for word in PLACES + TRADES:
        assert counts[word] == sum(n.count(word) for n, _ in names)
    got = {r["name"]: r["words"] for r in cut_names(table, words).collect()}
    assert len(got) == len(names) and all("".join(w) == n for n, w in got.items())
    assert sum(got[n][0] == p[0] and got[n][-2:] == [p[2], p[3]] for n, p in names) > 0.97 * len(names)


def test_brackets_letters_and_odd_names(spark):
    table = spark.createDataFrame([("ABC12贸易(东滨)公司",), ("",), (None,), ("甲",), ("x 甲 [",), ("（）",)], "name string")
    got = {r["name"]: r["words"] for r in cut_names(table, learn_words(table)).collect()}
    assert got["ABC12贸易(东滨)公司"][0] == "ABC12" and {"(", ")"} <= set(got["ABC12贸易(东滨)公司"])
    assert got[""] == [] and got[None] is None and got["甲"] == ["甲"] and got["（）"] == ["（", "）"]
    assert all("".join(w) == n and all(w) for n, w in got.items() if n)


def test_company_forms_begin_a_word(spark, small_dir):
    rows = brands.company_name_words(spark, small_dir.replace("sf0.001", "sf0.1")).collect()
    right = total = 0
    for name, words in rows:
        form = next((f for f in ["股份有限公司", "有限责任公司", "有限公司", "公司"] if name.endswith(f)), None)
        if form:
            total += 1
            right += any("".join(words[-k:]) == form for k in ((1,) if form == "公司" else (1, 2)))
    assert total > 1000 and right >= 0.9 * total
