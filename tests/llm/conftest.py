import pytest

ODD_TEXTS = [None, "", " \n\t ", "one", "short text here", "word " * 3000, "ÄÖ ü ß 漢字 \u0000 end"]


@pytest.fixture
def documents(spark):
    """Makes a documents table from texts; ids count from 0 unless given, and extra columns carry awkward names."""
    def make(texts, ids=None, sources=None):
        ids = range(len(texts)) if ids is None else ids
        sources = ["a"] * len(texts) if sources is None else sources
        rows = [(i, t, "en", s, 7, "x", 1.5) for i, t, s in zip(ids, texts, sources)]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, n_words int, batch string, score double")
    return make


@pytest.fixture
def odd_texts():
    return list(ODD_TEXTS)
