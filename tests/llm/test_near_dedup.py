"""Tests for near-duplicate clustering against brute force, and for weighted MinHash accuracy."""

import math
from collections import Counter, defaultdict
from itertools import combinations
from random import Random
from statistics import fmean

import numpy as np
import pytest

from ledgermill.llm.near_dedup import (
    SimilarityConfig,
    cluster_near_duplicates,
    near_duplicates,
    drop_near_duplicates,
)
from ledgermill.llm.shingles import shingle_words
from ledgermill.llm.weighted_minhash import WeightedMinHashSampler
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    make_document_rows,
    prose,
    with_extra_columns,
)
from tests.support import assert_rows, read_records


def classes_by_brute_force(rows):
    counts, postings = {}, defaultdict(list)
    for text in {text for _, text in rows}:
        words = shingle_words(text)
        counts[text] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
        for shingle in counts[text]:
            postings[shingle].append(text)

    idf = {
        shingle: 1 + math.log((1 + len(counts)) / (1 + len(postings[shingle])))
        for shingle in postings
    }

    def build_tfidf_vector(term_counts):
        informative_idfs = sorted(
            idf[shingle]
            for shingle in term_counts
            if len(postings[shingle]) <= len(counts) / 2
        )
        interquartile = informative_idfs[
            len(informative_idfs) // 4 : len(informative_idfs)
            - len(informative_idfs) // 4
        ]
        idf_cap = fmean(interquartile) if interquartile else math.inf
        return {
            shingle: count * min(idf[shingle], idf_cap)
            for shingle, count in term_counts.items()
        }

    def compute_overlap(a, b):
        return sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())

    vectors = {
        text: build_tfidf_vector(term_counts) for text, term_counts in counts.items()
    }
    totals = {text: compute_overlap(vector, vector) for text, vector in vectors.items()}
    clusters = {text: frozenset([text]) for text in counts}
    candidate_groups = set(map(tuple, postings.values()))
    for a, b in {pair for texts in candidate_groups for pair in combinations(texts, 2)}:
        if (overlap := compute_overlap(vectors[a], vectors[b])) >= 0.8 * (
            totals[a] + totals[b] - overlap
        ):
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    ids_by_cluster = defaultdict(list)
    for doc_id, text in rows:
        ids_by_cluster[clusters[text]].append(doc_id)
    return [
        (doc_id, min(members), len(members))
        for members in ids_by_cluster.values()
        for doc_id in members
    ]


@pytest.mark.parametrize("size", [3, 200, 5_000])
def test_minhash_match_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    sampler = WeightedMinHashSampler(bands=200, rows=5)
    elements = np.arange(size, dtype=np.uint64)
    a = rng.uniform(0.1, 30, size)
    b = a * rng.uniform(0.3, 2, size)
    b[: size // 3] = 0
    nonzero = rng.permutation(np.flatnonzero(b))
    matches = sampler.samples(elements, a) == sampler.samples(
        elements[nonzero], b[nonzero]
    )
    similarity = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert matches.mean() == pytest.approx(similarity, abs=0.05)


def test_sample_dataset_matches_brute_force(spark, datasets):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_records(datasets["sf0.01"], "documents")
    ]
    expected = classes_by_brute_force(rows)
    assert len({row[1] for row in expected}) < len({text for _, text in rows})
    assert_rows(near_duplicates(spark, datasets["sf0.01"]), expected)


def test_skewed_candidates_across_tiles_match_brute_force(spark, tiny_tasks):
    rng, base = Random(1), prose(1, 200)
    variants = [
        replace_words(base, *rng.sample(range(200), rng.randint(1, 5)), mark=f"v{n}x")
        for n in range(40)
    ]
    edited_variants = [
        replace_words(text, rng.randrange(200), mark="twin") for text in variants
    ]
    chain = [
        replace_words(prose(2, 300), *range(0, 10 * steps, 10))
        for steps in range(0, 30, 2)
    ]
    rows = make_document_rows(
        [*variants, *edited_variants, *[base] * 60, *chain, *map(prose, range(10, 200))]
    )
    expected = classes_by_brute_force([row[:2] for row in rows])
    assert {2, len(chain)} < {size for _, _, size in expected}
    clusters = cluster_near_duplicates(
        documents(spark, rows), SimilarityConfig(shingles_per_tile=3_000)
    )
    assert_rows(clusters, expected)


def test_edits_are_not_penalized_more_in_large_clusters(spark):
    def make_cluster(seed, size):
        rng, base = Random(seed), prose(seed, 200)
        variants = [
            replace_words(base, *rng.sample(range(200), 3), mark=f"v{n}x")
            for n in range(size - 1)
        ]
        return [base, *variants]

    rows = make_document_rows(
        [*make_cluster(1, 300), *make_cluster(2, 3), *map(prose, range(10, 510))]
    )
    clusters = cluster_near_duplicates(documents(spark, rows)).filter("class_size > 1")
    assert_rows(
        clusters.select("class_id", "class_size").distinct(), [(0, 300), (300, 3)]
    )


def test_downweights_shared_boilerplate(spark):
    # Any two of these texts have an unweighted Jaccard similarity of 82%.
    texts = [f"{prose(0, 96)} {prose(seed, 10)}" for seed in range(1, 60)]
    clusters = cluster_near_duplicates(
        documents(spark, make_document_rows([*texts, texts[0].upper() + "!"]))
    )
    assert_rows(clusters.filter("class_size > 1"), [(0, 0, 2), (59, 0, 2)])


def test_deduplicates_edge_cases_by_smallest_id_per_cluster(spark):
    long_duplicate = (11, replace_words(prose(8, 60_000), 5, 59_000), "c")
    blank_rows = [(2, "", None), (3, " \t\r\n\x0b\x0c", "a"), (None, None, None)]
    expected = set(EDGE_CASE_ROWS).difference(blank_rows, [(None, prose(4), "b")])
    deduped = drop_near_duplicates(documents(spark, [*EDGE_CASE_ROWS, long_duplicate]))
    assert_rows(deduped, with_extra_columns(expected))


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
