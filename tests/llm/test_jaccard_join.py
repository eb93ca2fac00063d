import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from demandcast.llm.components import connected_components
from demandcast.llm.count_rtree import CountRTree
from demandcast.llm.jaccard_join import shingle_join
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    lowercase_ascii,
    make_document_rows,
    generate_prose,
    words,
)


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for edge in edges:
        min_root, max_root = sorted(roots[node] for node in edge)
        if min_root != max_root:
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return roots


def brute_force_jaccard_join(rows, width, threshold):
    def get_shingles(tokens):
        return {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, 1))
        } - {()}

    shingle_sets = [
        (doc_id, get_shingles(words(lowercase_ascii(text))))
        for doc_id, text, *_ in rows
    ]
    sets_with_id = [
        (doc_id, shingles) for doc_id, shingles in shingle_sets if doc_id is not None
    ]
    pairs = (
        (a, b, Fraction(len(x & y), len(x | y)))
        for (a, x), (b, y) in combinations(sets_with_id, 2)
        if x & y
    )
    edges = {
        (min(a, b), max(a, b)): jaccard
        for a, b, jaccard in pairs
        if jaccard >= threshold and a != b
    }
    roots = find_connected_components(dict(sets_with_id), edges)
    return (
        Counter(
            (doc_id, len(shingles), roots.get(doc_id))
            for doc_id, shingles in shingle_sets
        ),
        edges,
    )


def apply_random_edits(rng, text, n_edits):
    tokens = text.split()
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = rng.choice(
            ["", "new", f"w{rng.random()}", "two more"]
        )
    return " ".join(tokens)


@pytest.mark.parametrize(
    "width, similarity, part_documents",
    [(3, "0.9", 128), (5, "0.8", 6), (1, "0.5", 16)],
)
def test_clusters_and_pairs_match_brute_force(spark, width, similarity, part_documents):
    rng = random.Random(width)
    near_duplicates = [
        apply_random_edits(rng, generate_prose(n % 4, 90), rng.randrange(6))
        for n in range(160)
    ]
    edit_chain = [generate_prose(7, 100)]
    for _ in range(30):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    boilerplate = [
        f"{generate_prose(8, 60)} {generate_prose(100 + n, n % 14)}" for n in range(50)
    ]
    texts = [
        *near_duplicates,
        *edit_chain,
        *boilerplate,
        "ONE",
        "a b",
        "A\nb",
        "a b c",
        "",
        "tie tie tie tie tie",
    ]
    rng.shuffle(texts)
    rows = [
        *EDGE_CASE_ROWS,
        *make_document_rows(texts),
        (9010, EDGE_CASE_ROWS[5][1][500:], None, None),
    ]
    result = shingle_join(
        create_documents_df(spark, rows), width, float(similarity), part_documents
    )
    expected_clusters, edges = brute_force_jaccard_join(
        rows, width, Fraction(similarity)
    )
    assert Counter(result.classes().drop("document").collect()) == expected_clusters
    duplicate_ids = {
        larger_id for (_, larger_id), jaccard in edges.items() if jaccard == 1
    }
    assert {row.doc_id for row in result.copies.collect()} == duplicate_ids
    expected_pairs = [
        (*pair, float(jaccard))
        for pair, jaccard in edges.items()
        if duplicate_ids.isdisjoint(pair)
    ]
    assert sorted(result.pairs().collect()) == sorted(expected_pairs)


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{letter}{n}" for n in range(size))
        for letter, size in zip("aabb", (12, 11, 11, 10))
    ]
    clusters_df = (
        shingle_join(create_documents_df(spark, make_document_rows(texts)), 3, 0.9)
        .classes()
        .drop("document")
    )
    assert sorted(clusters_df.collect()) == [
        (0, 10, 0),
        (1, 9, 0),
        (2, 9, 2),
        (3, 8, 3),
    ]


@pytest.mark.parametrize("count", [1, 8, 9, 65, 200])
def test_rtree_candidates_equal_pairs_satisfying_jaccard_bound(count):
    rng = np.random.default_rng(count)
    points = rng.poisson(rng.uniform(1, 30, (count, 1)), (count, 6)) + 1
    expected = [
        [a, b]
        for a, b in combinations(range(count), 2)
        if 5 * np.minimum(points[a], points[b]).sum()
        >= 4 * np.maximum(points[a], points[b]).sum()
    ]
    assert (
        sorted(map(sorted, CountRTree(points).possible_pairs(Fraction(4, 5)).tolist()))
        == expected
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((500, n) for n in range(400, 600))]
    edges += [(rng.randrange(700, 900), rng.randrange(700, 900)) for _ in range(150)]
    expected = {
        node: root
        for node, root in find_connected_components(range(900), edges).items()
        if node != root
    }
    assert sorted(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    ) == list(expected.items())
