"""Text normalization for case- and accent-insensitive comparison."""

import functools
import unicodedata

from ticketlake.functions.columns import Sql, let, sql_string

# The highest code point with a canonical decomposition.
_LAST_COMPOSED = 0x2FA1D
# Hangul syllable code points are ordered by leading consonant, vowel and optional final consonant.
_FIRST_SYLLABLE, _LAST_SYLLABLE = 0xAC00, 0xD7A3
_LEADS = range(0x1100, 0x1113)
_VOWELS = range(0x1161, 0x1176)
_FINALS = range(0x11A8, 0x11C3)


@functools.cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return parallel strings of precomposed characters and their base letters, for use with ``translate``."""
    composed, bases = [], []
    for character in filter(
        unicodedata.decomposition, map(chr, range(_LAST_COMPOSED + 1))
    ):
        parts = unicodedata.normalize("NFD", character)
        letters = [
            part for part in parts if not unicodedata.category(part).startswith("M")
        ]
        if len(letters) == 1 and letters[0] != character:
            composed.append(character)
            bases.append(letters[0])
    return "".join(composed), "".join(bases)


def _decompose_hangul(text: Sql) -> Sql:
    def get_jamo(code_points: range, index: Sql) -> Sql:
        return f"substring('{''.join(map(chr, code_points))}', INT({index}) + 1, 1)"

    syllable_pattern = f"'[{chr(_FIRST_SYLLABLE)}-{chr(_LAST_SYLLABLE)}]'"
    n_finals = len(_FINALS) + 1
    syllable_index = f"(ascii(_character) - {_FIRST_SYLLABLE})"
    parts = [
        get_jamo(_LEADS, f"{syllable_index} DIV {n_finals * len(_VOWELS)}"),
        get_jamo(_VOWELS, f"{syllable_index} DIV {n_finals} % {len(_VOWELS)}"),
        get_jamo(_FINALS, f"pmod({syllable_index} - 1, {n_finals})"),
    ]
    decompose_lambda = f"_character -> IF(_character RLIKE {syllable_pattern}, {' || '.join(parts)}, _character)"
    decomposed = f"array_join(transform(regexp_extract_all(_text, '(?s).', 0), {decompose_lambda}), '')"
    return let(
        "_text", text, f"IF(_text RLIKE {syllable_pattern}, {decomposed}, _text)"
    )


def fold_case_and_accents(text: Sql) -> Sql:
    """Lowercase the text and strip accents, handling both precomposed characters and combining marks."""
    composed, bases = map(sql_string, _build_accent_mapping())
    unaccented = (
        rf"regexp_replace(translate({text}, {composed}, {bases}), r'\p{{M}}+', '')"
    )
    return f"lower(IF(octet_length({text}) = length({text}), {text}, {_decompose_hangul(unaccented)}))"


def words(text: Sql) -> Sql:
    """Tokenize the normalized text into runs of a-z and 0-9, in order. Null input yields an empty array."""
    return f"coalesce(regexp_extract_all({fold_case_and_accents(text)}, '[a-z0-9]+', 0), array())"


def hashed_word_set(text: Sql) -> Sql:
    """Return sorted 64-bit hashes of the distinct words, so that equal word sets produce equal arrays."""
    return f"sort_array(array_distinct(transform({words(text)}, _word -> xxhash64(_word))))"
