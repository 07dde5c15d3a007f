import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    make_edge_case_documents,
    generate_words,
)
from tollflow.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_similar_documents,
)
from tollflow.llm.region_join import join_regions
from tollflow.llm.voronoi import ANY, MetricJoin, Region, count_candidate_pairs
from tollflow.session import materialize


def _brute_force_components(sets, threshold):
    """Return each set's size, component id (lowest connected id) and link count."""
    component_ids, link_counts = {key: key for key in sets}, dict.fromkeys(sets, 0)
    for left, right in combinations(sets, 2):
        n_shared = len(sets[left] & sets[right])
        if n_shared and n_shared >= threshold * (
            len(sets[left]) + len(sets[right]) - n_shared
        ):
            link_counts[left], link_counts[right] = (
                link_counts[left] + 1,
                link_counts[right] + 1,
            )
            low, high = sorted([component_ids[left], component_ids[right]])
            component_ids = {
                key: low if value == high else value
                for key, value in component_ids.items()
            }
    return {key: (len(sets[key]), component_ids[key], link_counts[key]) for key in sets}


def _compute_expected_components(texts, config):
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"\S+", (text or "").encode().lower())
        starts = range(max(len(words) - config.shingle_words + 1, bool(words)))
        shingle_sets[doc_id] = {
            tuple(words[i : i + config.shingle_words]) for i in starts
        }
    return _brute_force_components(shingle_sets, config.ratio)


def _generate_near_duplicates(seed, n_clusters, n_members, size, edits):
    """Generate clusters of sequences by copying and lightly editing earlier cluster members."""
    rng, members = random.Random(seed), []
    for _ in range(n_clusters):
        cluster = [rng.sample(range(10 * size), size)]
        while len(cluster) < n_members:
            variant = list(rng.choice(cluster))
            for _ in range(rng.randint(0, edits)):
                variant[rng.randrange(len(variant))] = rng.randrange(10 * size)
            cluster.append(variant[rng.randint(0, 1) :])
        members += cluster
    rng.shuffle(members)
    return members


def _to_record_batch(sets):
    columns = {
        "doc_id": list(range(len(sets))),
        "region": ["all"] * len(sets),
        "side": [ANY] * len(sets),
        "size": list(map(len, sets)),
        "copies": [1] * len(sets),
        "shingles": list(map(sorted, sets)),
        "earlier": pa.array([[]] * len(sets), pa.list_(pa.int64())),
    }
    return pa.record_batch(columns)


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(17, 20), Fraction(1)])
def test_recursive_join_finds_each_link_exactly_once(seed, threshold):
    sets = list(
        map(
            set,
            _generate_near_duplicates(
                seed, 1 + 2 * seed, 300 // (1 + 2 * seed), size=40, edits=4
            ),
        )
    )
    _, component_ids, link_counts = zip(
        *_brute_force_components(dict(enumerate(sets)), threshold).values()
    )
    region = Region.of(_to_record_batch(sets))
    assert np.array_equal(
        MetricJoin(threshold, count_links=True).join(region),
        [component_ids, link_counts],
    )
    assert np.array_equal(
        MetricJoin(threshold, count_links=False).join(region)[0], component_ids
    )


def test_pivots_prune_most_cross_cluster_pairs():
    region = Region.of(
        _to_record_batch(
            list(map(set, _generate_near_duplicates(0, 5, 80, size=60, edits=3)))
        )
    )
    split = MetricJoin(Fraction(17, 20), True).divide(
        region, region.take(np.arange(16))
    )
    assert (
        sum(count_candidate_pairs(part.side) for part in split.parts)
        < count_candidate_pairs(region.side) / 4
    )


def test_dense_cluster_is_connected_without_pairwise_comparison():
    region = Region.of(
        _to_record_batch([{*range(100), 100 + member} for member in range(500)])
    )
    split = MetricJoin(Fraction(17, 20), False).divide(
        region, region.take(np.arange(8))
    )
    assert len(split.linked_rows) == 500
    assert not any(count_candidate_pairs(part.side) for part in split.parts)


def test_oversized_region_is_split_across_tasks(spark):
    sets = list(map(set, _generate_near_duplicates(1, 4, 60, size=40, edits=3)))
    members = spark.createDataFrame(pa.table(_to_record_batch(sets)))
    join = MetricJoin(Fraction(4, 5), count_links=True)
    forest = join_regions(members, join, materialize, task_weight=6_000)
    expected = _brute_force_components(dict(enumerate(sets)), join.threshold)
    assert dict(forest.groupBy("doc_id").sum("links").collect()) == {
        key: n_links for key, (_, _, n_links) in expected.items() if n_links
    }


@pytest.mark.parametrize("count_links", [True, False])
def test_near_duplicate_clusters_match_brute_force(spark, count_links):
    footer = generate_words(0, 12)
    members = _generate_near_duplicates(
        2, 2, 90, size=90, edits=2
    ) + _generate_near_duplicates(3, 40, 2, size=30, edits=1)
    texts = {
        3 * i: " ".join([*map(str, words), *footer]) for i, words in enumerate(members)
    }
    config = SimilarityConfig(4, 0.85)
    result = cluster_similar_documents(
        documents(spark, texts), config, count_links, task_weight=5_000
    )
    expected = _compute_expected_components(texts, config)
    assert {doc_id: row[1:] for doc_id, row in index_by_id(result).items()} == {
        doc_id: values[: 2 + count_links] for doc_id, values in expected.items()
    }


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(40)]
    texts = {
        1: words[:20],
        2: words[:17],
        3: words[20:],
        4: words[20:36],
        5: ["W1"],
        6: ["w1"],
    }
    docs = documents(
        spark, {doc_id: " ".join(doc_words) for doc_id, doc_words in texts.items()}
    )
    result = index_by_id(cluster_similar_documents(docs, SimilarityConfig(1, 0.85)))
    assert [result[doc_id].component_id for doc_id in texts] == [1, 1, 3, 4, 5, 5]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    result = index_by_id(cluster_similar_documents(docs))
    assert {
        doc_id: row[1:] for doc_id, row in result.items()
    } == _compute_expected_components(EDGE_CASE_TEXTS, SimilarityConfig())
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert set(index_by_id(deduped_df)) == set(EDGE_CASE_TEXTS) - {2, 2**63 - 1}


def test_handles_empty_input(spark):
    assert cluster_similar_documents(documents(spark, {})).collect() == []
