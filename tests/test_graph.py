import itertools
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tests.support import connect_duckdb, create_df, get_executed_plan, rows
from ticketlake import schemas
from ticketlake.audits.people import find_duplicate_people
from ticketlake.operators import graph, similarity
from ticketlake.reports import queries
from ticketlake.statements import load_statement


def reference_components(edges) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components: dict[int, set] = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def jaccard(left: list, right: list) -> Fraction:
    return Fraction(len(set(left) & set(right)), len({*left, *right}) or 1)


def word_sets(rng: random.Random, count: int) -> list[list[int]]:
    """Generate mostly short token sets from a small vocabulary, with some on either side of the indexing size limit."""
    sizes = [
        rng.choice([0, 1, 3, 4, 4, 5, 6, 7] * 4 + [14, 16, 17, 20])
        for _ in range(count)
    ]
    return [
        sorted(
            hash((word, 1)) for word in rng.sample(range(12 if size < 8 else 22), size)
        )
        for size in sizes
    ]


@pytest.mark.parametrize("edges_per_piece", [8, 1000])
def test_connected_components_handle_chains_hubs_reversed_edges_and_self_loops(
    spark, edges_per_piece
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    edges = [
        *itertools.pairwise(range(-5, 25)),
        *[(100, spoke) for spoke in range(101, 160)],
        (201, 200),
        (200, 201),
        (7, 7),
    ]
    expected = reference_components(edges)
    sizes = Counter(expected.values())
    components_df = graph.connected_components(
        create_df(spark, "a long, b long", edges), edges_per_piece
    )
    assert rows(components_df) == sorted(
        (node, component, sizes[component]) for node, component in expected.items()
    )


def test_pagerank_matches_power_iteration(large_spark):
    edges = [
        (0, 1, 3),
        (0, 2, 1),
        (1, 0, 1),
        (1, 3, 1),
        *[(0, spoke, 2) for spoke in range(4, 9)],
        (9, 0, 1),
    ]
    weights = np.zeros((10, 10))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    expected = np.full(10, 0.1)
    for _ in range(3):
        expected = 0.015 + 0.85 * expected @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    ranks_df = graph.pagerank(
        create_df(large_spark, "source long, target long, weight long", edges),
        iterations=3,
    )
    assert [score for _, score in rows(ranks_df)] == pytest.approx(list(expected))


def test_communities_have_high_modularity_and_are_labeled_by_min_member_id(
    spark, data_dir
):
    edges = (
        connect_duckdb(data_dir)
        .sql(load_statement("collaboration_pairs"))
        .filter("shared_tickets >= 2")
        .fetchall()
    )
    members = rows(queries.working_communities(spark, data_dir))
    labels = {person_id: label for person_id, _, label in members}
    node_strengths = Counter()
    community_strengths = Counter()
    for a, b, weight, *_ in edges:
        node_strengths.update({a: weight, b: weight})
    for person_id, strength in node_strengths.items():
        community_strengths[labels[person_id]] += strength
    internal_weight = sum(
        2 * weight for a, b, weight, *_ in edges if labels[a] == labels[b]
    )

    assert {person_id: strength for person_id, strength, _ in members} == node_strengths
    assert all(
        label <= person_id and labels[label] == label
        for person_id, label in labels.items()
    )
    assert (
        internal_weight / community_strengths.total()
        - sum(
            (total / community_strengths.total()) ** 2
            for total in community_strengths.values()
        )
        > 0.6
    )


@pytest.mark.parametrize("corpus_size", [20, 200], ids=["few matches", "many matches"])
def test_top_k_similar_returns_exact_scores_and_approximates_brute_force(
    spark, corpus_size
):
    rng = random.Random(5)
    query_sets = word_sets(rng, 80)
    corpus = word_sets(rng, corpus_size)
    matches_df = similarity.find_top_k_similar(
        *[
            create_df(spark, "id long, words array<long>", enumerate(sets))
            for sets in (query_sets, corpus)
        ],
        3,
        Fraction(1, 2)
    )

    matches = rows(matches_df)
    assert all(
        score == float(jaccard(query_sets[query_id], corpus[match_id]))
        for query_id, match_id, score in matches
    )
    top_scores = [
        score
        for words in query_sets
        for score in sorted(jaccard(words, candidate) for candidate in corpus)[-3:]
        if score >= 0.5
    ]
    assert (
        len({match[:2] for match in matches}) == len(matches)
        and min(score for *_, score in matches) >= 0.5
    )
    assert max(Counter(query_id for query_id, *_ in matches).values()) <= 3
    assert sum(score for *_, score in matches) >= 0.95 * sum(top_scores)


def test_similar_resolved_tickets_approximate_brute_force_top_k(spark, data_dir):
    all_pairs_sql = """
        WITH titles AS (
            SELECT *, regexp_extract_all(lower(strip_accents(titulo)), '[a-z0-9]+') AS words
            FROM bronze_tickets WHERE len(words) > 0)
        SELECT a.id_chamado, len(list_intersect(a.words, b.words)) / list_unique(a.words || b.words) AS similarity
        FROM titles a, titles b
        WHERE a.situacao IN (1, 4, 5, 6) AND b.situacao IN (2, 3) AND similarity >= 0.5
        QUALIFY row_number() OVER (PARTITION BY a.id_chamado ORDER BY similarity DESC) <= 3"""
    matches_df = queries.similar_resolved_tickets(spark, data_dir)
    ((exact_total,),) = (
        connect_duckdb(data_dir).sql(all_pairs_sql).sum("similarity").fetchall()
    )
    assert (
        0.95 * exact_total
        <= rows(matches_df, "sum(similarity)")[0][0]
        <= exact_total + 1e-6
    )


def test_near_duplicate_edges_yield_same_components_as_brute_force(spark):
    rng = random.Random(6)
    # Block 0 has two dense time buckets surrounded by sparse ones; block 1 is sparse throughout.
    records = [
        (
            i,
            int(i % 8 == 0),
            rng.choice([rng.randrange(100, 300)] * 5 + [rng.randrange(700)]),
            words,
        )
        for i, words in enumerate(word_sets(rng, 400))
    ]
    df = create_df(spark, "id long, block long, time long, words array<long>", records)
    threshold = Fraction(7, 10)
    reference_edges = [
        (a[0], b[0])
        for a, b in itertools.combinations(records, 2)
        if a[1] == b[1] and abs(a[2] - b[2]) <= 100 and jaccard(a[3], b[3]) >= threshold
    ]
    edges_df = similarity.find_near_duplicate_edges(
        df, ["block"], 100, threshold, min_crowd=64
    )
    assert "anchor" in get_executed_plan(edges_df)
    assert reference_components(rows(edges_df)) == reference_components(reference_edges)


def test_pair_generation_for_common_name_is_repartitioned(spark):
    pairs_df = find_duplicate_people(
        create_df(
            spark, schemas.PEOPLE, [(person_id, "Ana", None) for person_id in range(60)]
        )
    )
    assert re.search(
        r"hashpartitioning\(first#\d+L, \d\d+\), REPARTITION_BY_NUM",
        get_executed_plan(pairs_df),
    )
    assert pairs_df.count() == 60 * 59 // 2
