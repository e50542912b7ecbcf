"""Text normalization and templating."""

import string
import sys
import unicodedata
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    char_length,
    concat,
    lit,
    lower,
    octet_length,
    regexp_replace,
    split,
    substring,
    transform,
    translate,
    when,
)

# Hangul syllables are decomposed arithmetically using these ranges (Unicode Standard, section 3.12).
_FIRST_SYLLABLE = 0xAC00
_SYLLABLE = "[\uac00-\ud7a3]"
_LEADING_CONSONANTS = "".join(map(chr, range(0x1100, 0x1113)))
_VOWELS = "".join(map(chr, range(0x1161, 0x1176)))
_TRAILING_CONSONANTS = "".join(map(chr, range(0x11A8, 0x11C3)))


def fold(text: Column | str) -> Column:
    """Fold case and accents: lowercase, canonically decompose and strip combining marks.

    Whitespace is preserved. Plain ASCII, the common case, skips the decomposition.
    """
    lowered = lower(text)
    stripped = regexp_replace(
        translate(lowered, *_build_accent_mapping()), r"\p{M}", ""
    )
    return (
        when(octet_length(text) == char_length(text), lowered)
        .when(lowered.rlike(_SYLLABLE), _decompose_hangul(stripped))
        .otherwise(stripped)
    )


def fill_template(template: str, values: Mapping[str, Column]) -> Column:
    """Fill each ``{name}`` placeholder in ``template``; return null if any value used is null."""
    parts = []
    for literal, name, _, _ in string.Formatter().parse(template):
        parts.append(lit(literal))
        if name:
            parts.append(values[name].cast("string"))
    return concat(*parts)


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Build ``translate`` arguments mapping lowercase characters to their single NFD base letter."""
    mapping = {}
    for char in filter(unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))):
        parts = unicodedata.normalize("NFD", char)
        base = "".join(
            part for part in parts if not unicodedata.category(part).startswith("M")
        )
        if len(base) == 1 and base != char and char == char.lower():
            mapping[char] = base
    return "".join(mapping), "".join(mapping.values())


def _decompose_hangul(text: Column) -> Column:
    num_trailing = len(_TRAILING_CONSONANTS) + 1

    def get_jamo(alphabet: str, index: Column) -> Column:
        return substring(lit(alphabet), index.cast("int") + 1, 1)

    def decompose(char: Column) -> Column:
        index = F.ascii(char) - _FIRST_SYLLABLE
        jamo = concat(
            get_jamo(_LEADING_CONSONANTS, index / (num_trailing * len(_VOWELS))),
            get_jamo(_VOWELS, index / num_trailing % len(_VOWELS)),
            when(
                index % num_trailing > 0,
                get_jamo(_TRAILING_CONSONANTS, index % num_trailing - 1),
            ).otherwise(""),
        )
        return when(char.rlike(_SYLLABLE), jamo).otherwise(char)

    return array_join(transform(split(text, ""), decompose), "")
