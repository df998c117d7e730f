import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, make_df, collect_list
from tillroll.llm import jaccard, queries, signature_tree
from tillroll.sources.datasets import load


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    )


def all_links(sets: list[frozenset], threshold: Fraction) -> list[tuple[int, int]]:
    p, q = threshold.as_integer_ratio()
    pairs = itertools.combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and len(a & b) * (p + q) >= (len(a) + len(b)) * p
    ]


def brute_force_components(n_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    labels = list(range(n_nodes))
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.choice(
            ([], ["the"], [f"new{rng.random()}"])
        )
    return " ".join(words)


def make_edge_case_corpus() -> list[str | None]:
    """Build a corpus of duplicates, borderline near-duplicates, a long edit chain, shared passages and short texts."""
    rng = random.Random(1)
    original = generate_text(120, 1)
    passage = generate_text(70, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        "A",
        "a b",
        "a b c d",
        "a b c d e",
        apply_random_edits(EDGE_CASE_TEXTS[-1], 50, rng),
    ]
    texts += [original] * 5 + [
        apply_random_edits(original, rng.randint(1, 5), rng) for _ in range(120)
    ]
    texts += itertools.accumulate(
        range(40),
        lambda text, _: apply_random_edits(text, 2, rng),
        initial=generate_text(120, 3),
    )
    texts += [
        f"{passage} {generate_text(rng.randint(1, 60), 100 + seed)}"
        for seed in range(60)
    ]
    rng.shuffle(texts)
    return texts


@given(
    st.lists(st.frozensets(st.integers(0, 7), min_size=1), min_size=1, max_size=40),
    st.sampled_from([Fraction(1, 3), Fraction(4, 5), Fraction(1)]),
)
def test_signature_tree_pairs_match_brute_force(seed_sets, threshold):
    sets = [
        frozenset(20 * seed + offset for seed in seeds for offset in range(20))
        for seeds in seed_sets
    ]
    tokens = np.array([token for s in sets for token in s])
    sizes = np.array([len(s) for s in sets])
    pairs = signature_tree.find_similar_sets(tokens, sizes, threshold).tolist()
    assert sorted((min(a, b), max(a, b)) for a, b, _ in pairs) == all_links(
        sets, threshold
    )
    assert all(overlap == len(sets[a] & sets[b]) for a, b, overlap in pairs)


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_local_connected_components_match_brute_force(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert signature_tree.find_component_roots(
        30, left, right
    ).tolist() == brute_force_components(30, edges)


@pytest.mark.parametrize(
    "settings",
    [
        jaccard.JaccardSettings(),
        jaccard.JaccardSettings(4, 0.85, block_sets=6, block_shingles=900),
    ],
)
def test_groups_match_brute_force(spark, settings):
    texts = make_edge_case_corpus()
    sets = [shingles(text, settings.width) for text in texts]
    labels = brute_force_components(len(sets), all_links(sets, settings.ratio))
    expected = [
        (doc_id, len(shingle_set), labels[doc_id])
        for doc_id, shingle_set in enumerate(sets)
    ]
    assert (
        sorted(collect_list(jaccard.groups(documents(spark, texts), settings)))
        == expected
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    texts = make_edge_case_corpus()
    settings = jaccard.JaccardSettings(block_sets=20)
    sets = [shingles(text, settings.width) for text in texts]
    canonical_ids = [sets.index(shingle_set) for shingle_set in sets]
    edges = [
        (a, b)
        for a, b in all_links(sets, settings.ratio)
        if canonical_ids[a] == a and canonical_ids[b] in (a, b)
    ]
    expected = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in edges
    ]
    assert (
        sorted(collect_list(jaccard.pairs(documents(spark, texts), settings)))
        == expected
    )


def test_link_counts_match_brute_force(spark):
    texts = make_edge_case_corpus()
    settings = jaccard.JaccardSettings(block_sets=20)
    degrees = collect_multiset(
        itertools.chain(
            *all_links(
                [shingles(text, settings.width) for text in texts], settings.ratio
            )
        )
    )
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    result_df = jaccard.link_counts(
        make_df(spark, "doc_id long, text string", rows), settings
    )
    assert collect_multiset(result_df) == collect_multiset(
        (doc_id, degrees[doc_id]) for doc_id, _ in rows
    )


def test_total_cell_size_is_linear_for_large_near_duplicate_group(spark, monkeypatch):
    rng = random.Random(1)
    original = generate_text(150, 1)
    cell_sizes = []
    texts = [apply_random_edits(original, 2, rng) for _ in range(1500)] + [original]
    original_links_in = jaccard._Join.links_in

    def record_cell_sizes(join, cells, spanning):
        cell_sizes.extend(collect_multiset(cells, "neighbourhood", "cell").values())
        return original_links_in(join, cells, spanning)

    monkeypatch.setattr(jaccard._Join, "links_in", record_cell_sizes)
    groups_df = jaccard.groups(
        documents(spark, texts), jaccard.JaccardSettings(block_sets=25)
    )
    assert set(collect_list(groups_df, "component_id")) == {0}
    assert max(cell_sizes) < 100 and sum(cell_sizes) < 10 * len(texts)


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    words = generate_text(24, 1).split()
    rows = [
        (5, words),
        (3, words[:20]),
        (3, words[:20]),
        (9, words[:16]),
        (7, []),
        (8, []),
        (None, words),
        (4, words),
    ]
    df = make_df(
        spark,
        "doc_id long, text string",
        [(doc_id, " ".join(doc_words)) for doc_id, doc_words in rows],
    )
    df = with_conflicting_columns(df, "id size version component_id count row stays")
    deduped_df = jaccard.remove_near_duplicates(df)
    assert deduped_df.columns == df.columns and collect_multiset(
        deduped_df, "doc_id"
    ) == collect_multiset([3, 9, 7, 8, None])


def test_sample_document_groups_match_brute_force(spark, samples):
    data_dir = str(samples / "sf0.001")
    ids, texts = zip(
        *sorted(collect_list(load(spark, data_dir, "documents"), "doc_id", "text")),
        strict=True,
    )
    sets = [shingles(text, 4) for text in texts]
    labels = brute_force_components(len(sets), all_links(sets, Fraction(85, 100)))
    expected = [
        (doc_id, len(s), ids[label])
        for doc_id, s, label in zip(ids, sets, labels, strict=True)
    ]
    assert (
        sorted(collect_list(queries.near_duplicate_groups(spark, data_dir))) == expected
    )
