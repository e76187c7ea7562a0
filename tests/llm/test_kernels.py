"""Test the array kernels against naive reference implementations."""

import itertools
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotledger.llm.kernels import arrays, bin_packing, suffixes
from lotledger.llm.kernels.boosting import fit_boosted_trees
from lotledger.llm.kernels.prefix_tree import PrefixTree
from lotledger.llm.kernels.product_code import ProductCode
from lotledger.llm.kernels.pruned_graph import build_graph, robust_prune
from lotledger.llm.kernels.statistics import text_statistics
from lotledger.llm.kernels.words import Words, rolling_hashes
from tests.llm.corpora import min_reachable_ids

hypothesis_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


def byte_texts_strategy(alphabet: bytes, max_length: int):
    return st.lists(
        st.lists(st.sampled_from(alphabet), max_size=max_length).map(bytes),
        min_size=1,
        max_size=6,
    )


@hypothesis_settings
@given(
    byte_texts_strategy(b"ab\0\xc3 \t\v\n", 40)
    | byte_texts_strategy(b"aaaaaaaaaaab ", 60)
)
def test_words_match_builtin_split_and_hash_consistently(texts):
    words = Words.of(pa.array([b"sliced off", *texts])[1:])
    word_bytes = [
        words.data[start:stop].tobytes()
        for start, stop in zip(words.starts, words.stops)
    ]
    assert word_bytes == [word for text in texts for word in text.split()]
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(word_bytes, hashes))) == len(set(word_bytes)) == len(set(hashes))


@hypothesis_settings
@given(st.lists(st.integers(0, 2), min_size=1, max_size=25))
def test_rolling_hashes_match_iff_contents_match(tokens):
    starts, stops = np.array(list(itertools.combinations(range(len(tokens) + 1), 2))).T
    hashes = rolling_hashes(arrays.mix64(np.array(tokens)), starts, stops).tolist()
    contents = [tuple(tokens[start:stop]) for start, stop in zip(starts, stops)]
    assert len(set(zip(contents, hashes))) == len(set(contents)) == len(set(hashes))


@hypothesis_settings
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 2**62))))
def test_varints_round_trip(int_lists):
    values = np.array(sum(int_lists, []), np.int64)
    offsets = arrays.lengths_to_offsets(np.array(list(map(len, int_lists)), np.int64))
    decoded = arrays.from_varints(arrays.to_varints(values, offsets))
    assert (decoded[0].tolist(), decoded[1].tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=4, max_size=4), min_size=1, max_size=60
    )
)
def test_multikey_quicksort_matches_builtin_sort(strings):
    order = suffixes.multikey_quicksort(np.array(strings))
    assert sorted(order) == list(range(len(strings)))
    assert [strings[row] for row in order] == sorted(strings)


@hypothesis_settings
@given(byte_texts_strategy(b"aaab", 80))
def test_each_window_has_one_content_defined_anchor(texts):
    window_size = 14
    prefix_length = 8
    window_counts = Counter()
    anchor_offsets = {}
    for text_index, start, anchor, stop in zip(
        *suffixes.sample_anchors(pa.array(texts), window_size, prefix_length)
    ):
        for window_start in range(start, stop - window_size + 1):
            window_counts[text_index, window_start] += 1
            assert 0 <= anchor - window_start <= window_size - prefix_length
            assert (
                anchor_offsets.setdefault(
                    texts[text_index][window_start : window_start + window_size],
                    anchor - window_start,
                )
                == anchor - window_start
            )
    assert window_counts == Counter(
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - window_size + 1)
    )


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 1)),
        min_size=1,
        max_size=14,
    ),
    st.sampled_from([Fraction(1, 2), Fraction(3, 4), Fraction(1)]),
)
def test_prefix_tree_join_returns_spanning_forest_of_similar_sets(sets, threshold):
    rows = np.arange(len(sets))
    sizes = np.array([len(shared) + num_unique for shared, num_unique in sets])
    overlaps = {
        (a, b): len(sets[a][0] & sets[b][0]) for a, b in itertools.combinations(rows, 2)
    }
    similar_pairs = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if overlap >= threshold * int(sizes[a] + sizes[b] - overlap)
    ]
    tree = PrefixTree(
        [np.array(sorted(shared), ">u8").tobytes() for shared, _ in sets],
        sizes,
        rows.tolist(),
    )
    edges = list(tree.join(rows, rows.copy(), threshold))
    assert min_reachable_ids(rows, edges) == min_reachable_ids(rows, similar_pairs)
    assert len(edges) == len(rows) - len(set(min_reachable_ids(rows, similar_pairs)))


def min_bin_count(lengths: list[int], capacity: int, loads: tuple = ()) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {
        tuple(sorted((*loads[:i], load + first, *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
    }
    return min(
        min_bin_count(rest, capacity, candidate)
        for candidate in candidates
        if candidate[-1] <= capacity
    )


@hypothesis_settings
@given(st.lists(st.integers(1, 23), min_size=1, max_size=8), st.integers(23, 24))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    loads = np.bincount(
        bin_packing.best_fit_decreasing(np.array(lengths), capacity), lengths
    )
    assert 0 < loads.min() and loads.max() <= capacity
    lower_bound = bin_packing.lower_bound(np.array(lengths), capacity)
    assert (
        sum(lengths) / capacity
        <= lower_bound
        <= min_bin_count(lengths, capacity)
        <= len(loads)
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert bin_packing.lower_bound(np.full(30, 34), 100) == 15
    assert bin_packing.lower_bound(np.array([70] * 10 + [31] * 9), 100) == 13


def test_best_fit_selects_tightest_bin():
    assert bin_packing.best_fit_decreasing(
        np.array([70, 45, 45, 10]), 100
    ).tolist() == [0, 1, 1, 1]


def test_list_decoding_finds_all_filters_above_threshold():
    code = ProductCode.design(32, 2, 1500, cosine=0.9, recall=0.9, seed=1)
    unit_vectors = np.random.default_rng(2).normal(size=(40, 32))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    directions = np.array(
        [sum(codewords) for codewords in itertools.product(*code.blocks)]
    )
    filters, offsets = code.decode(unit_vectors)
    assert len(code.blocks) == 3
    for scores, actual in zip(
        unit_vectors @ directions.T, np.split(filters, offsets[1:-1])
    ):
        assert (
            actual.tolist()
            == np.flatnonzero(
                scores >= min(code.cap, np.sort(scores)[-code.least])
            ).tolist()
        )


def test_pruning_prefers_diverse_neighbours_and_relaxation_keeps_long_edges():
    points = np.array([[0, 0], [1, 0], [1.1, 0], [0, 2], [10, 0]], np.float32)
    candidates = np.array([[4, 3, 2, 1, 1, 0]])
    assert robust_prune(points, np.array([0]), candidates, 4, 1.0).tolist() == [
        [1, 3, 0, 0]
    ]
    assert robust_prune(points, np.array([0]), candidates, 4, 1.2).tolist() == [
        [1, 3, 4, 0]
    ]


@pytest.mark.parametrize("count", [1, 2, 300])
def test_graph_has_bounded_degree_and_all_nodes_are_reachable(count):
    edges = build_graph(
        np.random.default_rng(3).normal(size=(count, 6)).astype(np.float32), 4, 8, 1.2
    )
    visited = {0}
    while len(expanded := visited | set(edges[list(visited)].ravel())) > len(visited):
        visited = expanded
    assert edges.shape == (count, 5) and len(visited) == count


def test_boosting_learns_feature_interaction_and_matches_tree_traversal():
    rows = np.random.default_rng(4).uniform(size=(3000, 4))
    labels = (rows[:, 1] > 0.3) ^ (rows[:, 3] > 0.6)
    model = fit_boosted_trees(rows[:2000], labels[:2000], trees=30, depth=3, rate=0.3)
    assert ((model.predict(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.97
    for row in rows[:20]:
        log_odds = model.base
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            log_odds += leaves[node - len(features)]
        assert model.predict(row[None])[0] == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_text_statistics_match_hand_computed_values():
    actual = text_statistics(pa.array([b"", b"Go on now.\n\nGo on now.\n#1 ok", b" "]))
    expected = {
        "bytes": 28,
        "words": 8,
        "upper_case": 2 / 28,
        "symbols": 1 / 28,
        "word_length": 20 / 8,
        "short_words": 5 / 8,
        "capitalised_sentences": 2 / 3,
        "repeated_words": 3 / 8,
        "repeated_pairs": 2 / 7,
        "lines_ending_sentence": 2 / 3,
        "repeated_lines": 1 / 3,
    }
    assert {name: actual[name][1] for name in expected} == pytest.approx(expected)
    assert {values[0] for values in actual.values()} == {0}
