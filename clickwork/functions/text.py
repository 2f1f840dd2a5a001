"""Tokenising short names, including unspaced Chinese text.

Without a segmentation lexicon, a run of Han characters is split into single
characters, and runs of other letters, digits and underscores form one word
(Unicode-aware; Java's ``\\w`` is ASCII only). Words are lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII and full-width brackets removed before tokenising
BRACKETS = r"[()\[\]{}（）【】［］｛｝〔〕<>《》]"
# company-form suffixes removed from names, longest first
COMPANY_SUFFIXES = ["有限责任公司", "有限公司", "公司"]
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}_&&[^\p{IsHan}]]+"


def strip_brackets(c: Column) -> Column:
    return F.regexp_replace(c, BRACKETS, " ")


def strip_suffixes(c: Column) -> Column:
    return F.regexp_replace(c, "|".join(COMPANY_SUFFIXES), " ")


def word_tokens(c: Column) -> Column:
    """Lower-cased word tokens in order, repeats kept."""
    return F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), 0)


def name_tokens(c: Column, drop_suffixes: bool = True) -> Column:
    """Tokens of a company name with brackets (and company-form suffixes) removed."""
    text = strip_brackets(c)
    if drop_suffixes:
        text = strip_suffixes(text)
    return word_tokens(text)
