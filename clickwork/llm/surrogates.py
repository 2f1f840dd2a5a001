"""Replace personal data and secrets by surrogates of the same kind and form.

Every found value is put through a keyed permutation of the values of its form:
digits become digits, small letters small letters, vowels of a name vowels of the
same script. So a phone number stays one, a valid card number stays valid, and a
name keeps its script, its case and its ending, which often tells the gender.
Names are recognised after a form of address, and then wherever the text repeats them.

The permutation needs no table of replacements. One value has the same surrogate
in every document, so mentions still refer to each other, and two values never
share one; :func:`surrogate_collisions` checks that over a whole corpus.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwork.llm.words import pieces
from clickwork.sources.tables import read_table

#: Forms of address in English, German, French and Spanish, followed by a name.
TITLES = ["Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Herrn", "Frau", "Monsieur", "Madame", "Mademoiselle",
          "Mme", "Señor", "Señora", "Señorita", "Sr", "Sra", "Don", "Doña", "Господин", "Госпожа"]

_NAME = r"[^\W\d_a-zà-öø-ÿа-я][^\W\d_]+(?:[-'’][^\W\d_]+)*"
_FINDERS: list[tuple[str, Callable[[str], bool], re.Pattern]] = [
    ("email", lambda t: "@" in t, re.compile(r"[\w.+%-]+@[\w-]+(?:\.[\w-]+)+")),
    ("key", lambda t: "AKIA" in t or "ASIA" in t, re.compile(r"\b(?<=AKIA|ASIA)?(?:AKIA|ASIA)([0-9A-Z]{16})\b")),
    ("secret", lambda t: "=" in t or ":" in t, re.compile(
        r"(?i)\b(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)\b[\"']?\s*[=:]\s*[\"']?"
        r"([^\s\"',;]{6,})")),
    ("ip", lambda t: True, re.compile(
        r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)")),
    ("card", lambda t: True, re.compile(r"(?<![\d-])[2-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\d-])")),
    ("social", lambda t: "-" in t, re.compile(r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])")),
    ("phone", lambda t: True, re.compile(
        r"(?<![\w.+-])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})|\(\d{2,4}\)|\d{3}(?=[ .-]\d{3}[ .-]\d{4}))"
        r"(?:[ .-]?\d{2,4}){2,4}(?![\w-])")),
    ("name", lambda t: any(title in t for title in TITLES), re.compile(
        rf"\b(?:(?:{'|'.join(TITLES)})\b\.?[ \t]+)+({_NAME}(?:[ \t]+{_NAME}){{0,2}})")),
]
_NEEDS_DIGITS = {"key", "ip", "card", "social", "phone"}
_DIGIT = re.compile(r"\d")
_LETTERS = re.compile(r"[^\W\d_]+")

_PLAIN = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
_HEX = ["0123456789abcdef"]
#: Letters of names by script and sound.
_SOUNDS = ["aeiou", "bcdfghklmnprstvw", "jqxyz", "äöüéèêáíóúàâîôûëï", "çñß", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ"]
_SOUNDS += [s.upper() for s in _SOUNDS if s.upper().lower() == s]


def _permute(key: bytes, kind: str, text: str, classes: list[str], fixed: int = 0) -> str:
    """A keyed permutation of all texts of one form: every letter stays in its class.

    Even and odd places are shifted in turn by amounts that depend on the other ones, as in a Feistel
    cipher. The last ``fixed`` characters stay.
    """
    chars = list(text)
    spots = [(i, c, c.index(ch)) for i, ch in enumerate(chars[:len(chars) - fixed]) for c in classes if ch in c]
    values = [v for _, _, v in spots]
    form = "".join(f"{i}.{len(c)}{c[0]}" for i, c, _ in spots).encode()
    for turn in range(10):
        other = ",".join(map(str, values[1 - turn % 2::2])).encode()
        for n, k in enumerate(range(turn % 2, len(values), 2)):
            if n % 16 == 0:
                stream = blake2b(b"|".join((kind.encode(), form, other, b"%d %d" % (turn, n))), key=key).digest()
            shift = int.from_bytes(stream[n % 16 * 4:n % 16 * 4 + 4], "big")
            values[k] = (values[k] + shift) % len(spots[k][1])
    for (i, c, _), v in zip(spots, values):
        chars[i] = c[v]
    return "".join(chars)


def _valid_card(text: str) -> bool:
    digits = [int(c) for c in reversed(text) if c.isdigit()]
    return sum(digits[::2] + [d * 2 - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0


def _name_word(key: bytes, word: str) -> str:
    """The surrogate of one word of a name; in capitals it is the same one in capitals."""
    shouted = len(word) > 1 and word.isupper()
    out = _permute(key, "name", word.capitalize() if shouted else word, _SOUNDS, fixed=int(len(word) > 3))
    return "".join(c.upper() if len(c.upper()) == 1 else c for c in out) if shouted else out


def surrogate(key: bytes, kind: str, value: str) -> str:
    """The replacement for a value. Names are replaced word by word, so a surname alone still fits the full name."""
    if kind == "name":
        return _LETTERS.sub(lambda m: _name_word(key, m[0]), value)
    if kind == "email":
        user, _, host = value.partition("@")
        name, _, top = host.rpartition(".")
        return f"{_permute(key, kind, user, _PLAIN)}@{_permute(key, 'host', name, _PLAIN)}.{top}"
    if kind == "ip":
        octets = "".join(map(chr, map(int, value.split("."))))
        return ".".join(str(ord(c)) for c in _permute(key, kind, octets, ["".join(map(chr, range(256)))]))
    classes = _HEX if kind == "secret" and re.fullmatch("[0-9a-f]+", value) else _PLAIN
    out = _permute(key, kind, value, classes)
    while kind == "card" and _valid_card(out) != _valid_card(value):
        out = _permute(key, kind, out, classes)  # on to the next value of the same sort, which stays one to one
    return out


def _free_matches(form: re.Pattern, text: str, taken: list[tuple[int, int, str]], start: int, stop: int) -> Iterator[re.Match]:
    """Matches whose value lies outside ``taken``. One that runs into a taken place is sought again before and after it."""
    while m := form.search(text, start, stop):
        a, b = m.span(m.lastindex or 0)
        hit = min(((x, y) for x, y, _ in taken if a < y and x < b), default=None)
        if hit is None:
            yield m
            start = m.end()
        else:
            if m.start() < hit[0]:
                yield from _free_matches(form, text, taken, m.start(), hit[0])
            start = hit[1]


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the values to replace, in order, without overlaps; earlier kinds go first.

    A long number is a card number only if its check digit is right; others are order numbers and the like.
    """
    found: list[tuple[int, int, str]] = []
    digits = _DIGIT.search(text) is not None
    for kind, possible, form in _FINDERS:
        if (digits or kind not in _NEEDS_DIGITS) and possible(text):
            found += [(*m.span(m.lastindex or 0), kind) for m in _free_matches(form, text, found, 0, len(text))
                      if kind != "card" or _valid_card(m[0])]
    names = {w for a, b, kind in found if kind == "name" for w in _LETTERS.findall(text[a:b])}
    names = {w for w in names if len(w) > 1 and w[0].isupper() and w not in TITLES}
    if names:
        spellings = names | {w.upper() for w in names} | {w.capitalize() for w in names}
        taken = sorted(found)
        gaps = zip([0, *(b for _, b, _ in taken)], [*(a for a, _, _ in taken), len(text)])
        found += [(*m.span(), "name") for a, b in gaps for m in _LETTERS.finditer(text, a, b) if m[0] in spellings]
    return sorted(found)


def replace_entities(text: str, key: bytes) -> tuple[str, int]:
    parts, at, entities = [], 0, find_entities(text)
    for start, end, kind in entities:
        parts += [text[at:start], surrogate(key, kind, text[start:end])]
        at = end
    return "".join([*parts, text[at:]]), len(entities)


def with_surrogates(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with replaced values in ``column`` and their number in ``n_replaced``.

    A null text stays null with 0 replacements; rows and other columns stay as they are, except that a column
    ``n_replaced`` is replaced. Keep the key secret: who has it can undo the replacement.
    """
    secret = blake2b(key.encode()).digest()
    docs = docs.drop("n_replaced")
    names = [f"_{i}" for i in range(len(docs.columns))]
    place = docs.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            done = [(None, 0) if t is None else replace_entities(t, secret) for t in batch.column(place).to_pylist()]
            columns = batch.columns
            columns[place] = pa.array([t for t, _ in done], columns[place].type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array([n for _, n in done], pa.int32())],
                                             [*names, "n_replaced"])
    plain = docs.toDF(*names)
    schema = T.StructType([*plain.schema, T.StructField("n_replaced", T.IntegerType())])
    return plain.mapInArrow(run, schema).toDF(*docs.columns, "n_replaced")


def surrogate_collisions(docs: DataFrame, key: str) -> DataFrame:
    """``kind, surrogate, originals``: surrogates that stand for more than one value. There should be none."""
    secret = blake2b(key.encode()).digest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            seen = {(kind, t[a:b]) for t in batch.column(0).to_pylist() if t for a, b, kind in find_entities(t)}
            rows = [(kind, value, surrogate(secret, kind, value)) for kind, value in sorted(seen)]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in range(3)],
                                             ["kind", "value", "surrogate"])
    found = docs.select(F.col("text").cast("string")).mapInArrow(run, "kind string, value string, surrogate string")
    return (found.distinct().groupBy("kind", "surrogate").agg(F.count("*").alias("originals")).where("originals > 1"))


def private_documents(spark: SparkSession, sf_dir: str, key: str = "replace this key") -> DataFrame:
    """All documents with surrogates: ``doc_id, text, n_replaced``."""
    return with_surrogates(read_table(spark, sf_dir, "documents").select("doc_id", "text"), key)
