import itertools

import pyarrow as pa

from tests.llm.corpora import (
    TextGenerator,
    create_documents_df,
    lower,
    brute_force_components,
    create_dirty_documents_df,
    split_words,
)
from tests.support import rows
from ticketlake.llm import near_dedup
from ticketlake.llm.near_dedup import (
    MinHashConfig,
    near_duplicate_groups,
    shingle_sets,
    minhash_signatures,
)
from ticketlake.llm.texts import from_arrow


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(lower(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_near_dedup(texts: dict, width: int) -> list[tuple]:
    doc_shingles = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    pairs = itertools.combinations(filter(doc_shingles.get, doc_shingles), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(doc_shingles[a] & doc_shingles[b])
        >= 4 * len(doc_shingles[a] | doc_shingles[b])
    ]
    roots = brute_force_components(doc_shingles, edges)
    return [
        (doc_id, len(doc_shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in sorted(doc_shingles)
    ]


def test_matches_brute_force_on_dirty_input(spark):
    generator, texts = TextGenerator(1), []
    for size in (2, 4, 8, 8, 400):
        texts.append(generator.text(size))
        texts += [
            texts[-1].upper(),
            *[generator.reworded(texts[-1], n_edits) for n_edits in (0, 1, 2, 3, 5, 8)],
        ]
    for _ in range(15):
        texts.append(
            generator.reworded(texts[16] if len(texts) == 40 else texts[-1], 3)
        )
    texts = generator.numbered(texts)
    assert rows(
        near_duplicate_groups(create_dirty_documents_df(spark, texts))
    ) == brute_force_near_dedup(texts, 5)


def test_finds_all_near_duplicates_in_large_cluster(large_spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_TILE_WEIGHT", 5000)
    generator = TextGenerator(2)
    original = generator.text(4)
    texts = generator.numbered(
        [generator.reworded(original, 1 + i % 4) for i in range(160)] + [original] * 80
    )
    expected = brute_force_near_dedup(texts, 4)
    assert (
        rows(
            near_duplicate_groups(
                create_documents_df(large_spark, texts), MinHashConfig(shingle_words=4)
            )
        )
        == expected
    )
    assert 20 < sum(row[3] for row in expected) < 120


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    texts = {
        1: make_text("a", 100),
        2: make_text("a", 80),
        3: make_text("b", 100),
        4: make_text("b", 79),
    }
    assert rows(
        near_duplicate_groups(create_documents_df(spark, texts)), "component_id"
    ) == [(1,), (1,), (3,), (4,)]


def test_minhash_signatures_approximate_jaccard_similarity():
    generator = TextGenerator(3)
    texts = [generator.text(20)]
    texts.append(generator.reworded(texts[0], 25))
    signature_a, signature_b = minhash_signatures(
        shingle_sets(from_arrow(pa.array(texts)), 5), 4000
    )
    a, b = (shingles(text, 5) for text in texts)
    assert abs((signature_a == signature_b).mean() - len(a & b) / len(a | b)) < 0.03
