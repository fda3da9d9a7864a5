"""Small test corpora. All text is synthetic: nonsense words with deliberate duplicates and corruption."""

import random
import re
import string
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

_SYLLABLES = "ba ke li mo nu pra sté vor zu qui ñe da ho ßi wen".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id bucket kept component count shard slot piece start length item n_words n_removed old lane tile".split()

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    "",
    " \t\r\n",
    "\n\n",
    "word",
    "WORD",
    "two words",
    "--- *** ---\n--- *** ---",
    "nul\x00byte and\u00a0no-break\u2003spaces \u2028 here\x0band\x0cthere\x1c \x85 too  ",
    "😀 漢字かな 한국어 İstanbul ẞ e\u0301\r\nsecond line\r\n",
    "a" * 700,
    "ab " * 300,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


class TextGenerator:
    """Generates synthetic text and randomly edited variants of it."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def word(self) -> str:
        return "".join(self.random.choices(_SYLLABLES, k=self.random.randint(1, 4)))

    def line(self, n_words: int) -> str:
        return " ".join(self.word() for _ in range(n_words)).capitalize() + "."

    def text(self, n_lines: int, n_words: int = 25) -> str:
        return "\n".join(self.line(n_words) for _ in range(n_lines))

    def reworded(self, text: str, n_edits: int) -> str:
        words = text.split(" ")
        for pos in self.random.sample(range(len(words)), n_edits):
            words[pos] = self.word()
        return " ".join(words)

    def misspelled(self, text: str, n_edits: int) -> str:
        for _ in range(n_edits):
            pos = self.random.randrange(len(text))
            inserted, n_deleted = self.random.choice([("x", 0), ("y", 1), ("", 1)])
            text = text[:pos] + inserted + text[pos + n_deleted :]
        return text

    def numbered(self, texts: Iterable[str | None]) -> dict[int, str | None]:
        """Return ``texts`` plus ``EDGE_CASE_TEXTS``, keyed by random positive and negative ids."""
        texts = [*texts, *EDGE_CASE_TEXTS]
        return dict(zip(self.random.sample(range(-(2**40), 2**40), len(texts)), texts))


def create_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    return create_df(spark, "doc_id long, text string", texts.items()).repartition(3)


def create_dirty_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Create a documents DataFrame with added duplicate rows, null-text versions, null ids and conflicting columns."""
    sampled_rows = list(texts.items())[::4]
    dirty_rows = [
        *sampled_rows,
        *[(doc_id, None) for doc_id, _ in sampled_rows],
        *[(None, text) for _, text in sampled_rows],
    ]
    df = create_df(
        spark, "doc_id long, text string", [*texts.items(), *dirty_rows]
    ).repartition(3)
    return df.selectExpr("*", *[f"'other' AS `{name}`" for name in CONFLICTING_COLUMNS])


def brute_force_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, by brute force."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return {node: min(component) for node, component in components.items()}


def edit_distance(pattern: str, text: str, anywhere: bool = False) -> int:
    """Compute the Levenshtein distance over the full DP table. With ``anywhere``, use the closest substring of ``text``."""
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row) if anywhere else row[-1]
