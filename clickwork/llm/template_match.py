"""Find benchmark questions in documents, also when their numbers, names or units were changed.

Texts are compared as templates: numbers, quantities, units and names become
typed placeholders. Windows of ``WIDTH`` template words are hashed and joined
with those of the benchmark. So are windows of the plain words, whatever their
case: text in capitals or full of numbers is found as well. Enough windows with their own values prove a copy.
Otherwise what stood in the placeholders decides: in a copy with new parameters
nearly every old value has one new value wherever it occurs, while a chance match
of templates mixes them up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from clickwork.llm.words import pieces, window_hashes
from clickwork.sources.tables import read_table

WIDTH = 8
SHORTEST = 4  # words of an item
MATCHED_WORDS = 13  # template words that a document and an item must have in common
MIXED_VALUES = 0.2  # part of the placeholders that may break the one-to-one map of values; one always may
BITMAP_BITS = 24  # of the filter that spares documents without any match the join
REMEMBERED_WORDS = 300_000

#: Units of measure, time and money, singular and plural, that stand alone or right after a number.
UNITS = frozenset("""
mm cm m km in ft yd mi mg g kg t oz lb lbs ml l s sec min h hr hrs km/h mph m/s w kw v a hz j kj cal kcal pa
meter meters metre metres kilometer kilometers kilometre kilometres mile miles inch inches foot feet yard yards
gram grams kilogram kilograms pound pounds ounce ounces ton tons liter liters litre litres gallon gallons
second seconds minute minutes hour hours day days week weeks month months year years degrees percent
dollar dollars cent cents euro euros usd eur gbp % $ € £ °c °f
""".split())
#: English words for small numbers.
NUMBER_WORDS = frozenset("""
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
""".split())

#: Units that are more often ordinary words; they don't make a window poor in text.
_COMMON_UNITS = np.array([xxh3_64_intdigest(u) >> 4 for u in ("a", "in", "s", "second")], np.uint64)

_WORD, _NUMBER, _UNIT, _QUANTITY, _NAME = range(5)
_EDGES = ".,;:!?\"'()[]{}«»“”„‘’¿¡"
_QUANTITY_FORM = re.compile(r"[+\-$€£]?\d[\d.,:/]*([^\d\W]*|[%°$€£]\w?)")
_PLACEHOLDERS = np.array([0, *(xxh3_64_intdigest(f"<{k}>") for k in ("number", "unit", "quantity", "name"))], np.uint64)


class _Codes(dict):
    """Word -> 60 bits of its hash, kind (2 bits), capitalised, ends a sentence."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        core = word.strip(_EDGES)
        low, kind = core.lower(), _WORD
        if low in UNITS:
            kind = _UNIT
        elif low in NUMBER_WORDS:
            kind = _NUMBER
        elif core[:2].strip("+-$€£")[:1].isdigit() and (form := _QUANTITY_FORM.fullmatch(core)):
            kind = _QUANTITY if form[1] else _NUMBER
        ends = word.rstrip("\"')]}»”’")[-1:] in (".", "!", "?", ":")
        code = (xxh3_64_intdigest(low.encode("utf-8", "surrogatepass")) >> 4 << 4) + kind * 4 + core[:1].isupper() * 2 + ends
        self[word] = code
        return code


def readings(text: str | None, codes: _Codes) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the template words, and of the values in placeholders (0 elsewhere), in three readings.

    The first has placeholders for numbers, units and names, where a name is a capitalised word that doesn't
    begin a sentence. The second takes names as words, since capitals mean nothing in a title or a text in
    capitals. The third has no placeholders.
    """
    words = text.split() if text else []
    code = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    kind = (code >> np.uint64(2)).astype(np.int64) & 3
    inside = ~np.r_[True, (code[:-1] & np.uint64(1)) == 1][:len(code)]
    named = np.where((kind == _WORD) & inside & (code & np.uint64(2) > 0), _NAME, kind)
    value = code >> np.uint64(4)
    return [(np.where(k > 0, _PLACEHOLDERS[k], value), np.where(k > 0, value, np.uint64(0)))
            for k in (named, kind, np.zeros_like(kind))]


def _tells_enough(values: np.ndarray) -> bool:
    """Whether a window is more than placeholders, which would say nothing about the text."""
    return np.count_nonzero(values) - np.count_nonzero(np.isin(values, _COMMON_UNITS)) <= WIDTH // 2


def _windows(known: np.ndarray | None, short: tuple[int, ...] = ()):
    """Rows ``id, hash, at, slots, named, width`` of the windows that tell enough; or, given ``known``, of those whose bit is set.

    ``named`` marks windows of the first reading. Later readings add only windows that differ from it. An item
    shorter than a window is a window of its own length, of plain words; ``short`` has the lengths to look for.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _Codes()
        bits = None if known is None else np.unpackbits(known.value, bitorder="little")
        for batch in pieces(batches):
            ids, hashes, places, slots, named, widths = [], [], [], [], [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                before = None
                for words, values in readings(text, codes):
                    h = window_hashes(words, WIDTH)
                    fresh = np.ones(len(h), bool) if before is None else h != before
                    if bits is not None:
                        at = np.flatnonzero(fresh & (bits[(h >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)] > 0)).tolist()
                    else:
                        at = [i for i in np.flatnonzero(fresh).tolist() if _tells_enough(values[i:i + WIDTH])]
                    ids += [key] * len(at)
                    hashes += h[at].view(np.int64).tolist() if at else []
                    places += at
                    slots += [values[i:i + WIDTH].view(np.int64).tolist() for i in at]
                    named += [before is None] * len(at)
                    widths += [WIDTH] * len(at)
                    before = h
                for width in short if bits is not None else [len(words)] if SHORTEST <= len(words) < WIDTH else []:
                    h = window_hashes(words, width)
                    if bits is not None:
                        h = h[bits[(h >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)] > 0]
                    for one in np.unique(h).view(np.int64).tolist():
                        ids.append(key)
                        hashes.append(one)
                        places.append(0)
                        slots.append([])
                        named.append(False)
                        widths.append(width)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(hashes, pa.int64()), pa.array(places, pa.int32()),
                 pa.array(slots, pa.list_(pa.int64())), pa.array(named, pa.bool_()), pa.array(widths, pa.int32())],
                ["id", "hash", "at", "slots", "named", "width"])
    return run


_SCHEMA = "id long, hash long, at int, slots array<long>, named boolean, width int"


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """Bits of the windows' leading hash bits; 2 MB whatever the size of the benchmark."""
    place = F.shiftrightunsigned("hash", 64 - BITMAP_BITS) + 1
    rows = (hashes.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
    bits = np.zeros((1 << BITMAP_BITS) // 8, np.uint8)
    for row in rows:
        start = (row["bucket"] - 1) * 4096
        bits[start:start + 4096] = np.frombuffer(row["bits"], np.uint8)
    return bits


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, matched_words, item_words, same_values``: benchmark items that documents contain.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns are
    ignored. A document contains an item if they share ``MATCHED_WORDS`` words or template words in windows at
    one distance, or all windows of a shorter item, and either so many windows have the same values, or the values in the
    placeholders correspond one to one but for ``MIXED_VALUES``.
    ``same_values`` is false for copies with changed values. Repeated rows count once. An item of fewer
    than ``WIDTH`` words matches documents that have its words in a row; one of fewer than ``SHORTEST`` is ordinary
    language and matches nothing, like a null text.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    items = items.where("item_id is not null").mapInArrow(_windows(None), _SCHEMA).distinct()
    known = spark.sparkContext.broadcast(_bitmap(items))
    short = tuple(r["width"] for r in items.where(F.col("width") < WIDTH).select("width").distinct().collect())
    found = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
             .mapInArrow(_windows(known, short), _SCHEMA).drop("named", "width").distinct())
    items = items.select("hash", F.col("id").alias("item_id"), F.col("at").alias("item_at"), F.col("slots").alias("old"), "named", "width")
    template_at = F.when(F.col("named"), F.col("item_at"))
    lengths = items.groupBy("item_id").agg(F.countDistinct("item_at").alias("windows"),
                                           F.countDistinct(template_at).alias("templates"),
                                           (F.max("item_at") + F.max("width")).alias("item_words"),
                                           F.max("width").alias("item_width"))
    pairs = found.join(items, "hash").withColumnRenamed("id", "doc_id")
    swaps = F.filter(F.arrays_zip("old", "slots"), lambda x: x["old"] != 0)
    places = F.filter(F.transform("old", lambda x, i: F.when(x != 0, F.col("item_at") + i)), lambda x: x.isNotNull())
    aligned = pairs.groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.countDistinct("item_at").alias("matched"), F.countDistinct(template_at).alias("matched_templates"),
        F.countDistinct(F.when(F.col("old") == F.col("slots"), F.col("item_at"))).alias("unchanged"),
        F.size(F.array_distinct(F.flatten(F.collect_set(places)))).alias("placeholders"),
        F.array_distinct(F.flatten(F.collect_set(swaps))).alias("swaps"))
    olds, news = F.array_distinct(F.col("swaps.old")), F.array_distinct(F.col("swaps.slots"))
    mixed = F.size("swaps") - F.least(F.size(olds), F.size(news))
    same = ~F.exists("swaps", lambda x: x["old"] != x["slots"])
    needed = F.lit(MATCHED_WORDS - WIDTH + 1)
    enough = ((F.col("matched") >= F.least("windows", needed))
              | (F.col("matched_templates") > 0) & (F.col("matched_templates") >= F.least("templates", needed)))
    copied = ((F.col("unchanged") >= F.least("windows", needed))
              | (mixed <= F.greatest(F.lit(1), F.col("placeholders") * MIXED_VALUES)))
    return (aligned.join(lengths, "item_id").where(enough & copied)
            .groupBy("doc_id", "item_id", "item_words", "item_width")
            .agg((F.max("matched") + F.col("item_width") - 1).cast("int").alias("matched_words"), F.max(same).alias("same_values"))
            .select("doc_id", "item_id", "matched_words", "item_words", "same_values"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return benchmark_matches(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
