from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_edge_case_documents
from tollflow.llm import packing
from tollflow.llm.packing_plan import Pack, non_negative_least_squares, plan_packs
from tollflow.llm.queries import get_packing_encoder


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**12]), min_size=1, max_size=40)
)
def test_plan_allocates_exactly_one_slot_per_item(counts):
    slots = Counter()
    for sizes, repeats in plan_packs(np.array([0, *counts]), depth=3):
        assert repeats > 0 and 0 < sum(sizes.elements()) <= len(counts)
        slots.update({size: count * repeats for size, count in sizes.items()})
    assert slots == +Counter(dict(enumerate(counts, 1)))


def test_least_squares_finds_optimal_packing_that_best_fit_misses():
    histogram = np.array([0, 0, 0, 200, 100, 0, 0, 0, 0, 0, 0])
    assert plan_packs(histogram, depth=3) == [Pack(Counter({4: 1, 3: 2}), 100)]
    assert sum(pack.repeats for pack in plan_packs(histogram, depth=1)) == 117


@pytest.mark.parametrize("seed", range(5))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    combinations = rng.integers(0, 30, (80, 3))
    target = rng.random(30) ** 4
    matrix = np.stack(
        [np.bincount(sizes, minlength=30) for sizes in combinations], axis=1
    )[1:]
    repeats = non_negative_least_squares(combinations, target)
    gradient = matrix.T @ (target[1:] - matrix @ repeats)
    assert repeats.min() >= 0 and gradient.max() < 1e-7
    np.testing.assert_allclose(gradient[repeats > 0], 0, atol=1e-7)


def test_sequences_preserve_all_tokens_of_edge_case_documents(spark):
    encoder = get_packing_encoder(spark)
    packed = packing.pack(
        packing.chunk_documents(make_edge_case_documents(spark), encoder, 1000), 1000
    )
    starts = {
        (row.sequence_id, row.offset): row.start for row in packed.drop("ids").collect()
    }
    chunks_by_doc = defaultdict(dict)
    for row in packing.build_sequences(packed, pad_id=7, window=1000).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        offset = 0
        for doc_id, length in zip(row.doc_ids, row.lengths):
            chunks_by_doc[doc_id][starts[row.sequence_id, offset]] = ids[
                offset : offset + length
            ]
            offset += length
        assert ids[offset:] == [7] * (0 if offset.bit_count() == 1 else 1000 - offset)

    tokenizer = Tokenizer.from_str(encoder.definition.value)
    assert chunks_by_doc.keys() == EDGE_CASE_TEXTS.keys()
    for doc_id, chunks in chunks_by_doc.items():
        expected = tokenizer.encode(
            EDGE_CASE_TEXTS[doc_id] or "", add_special_tokens=False
        ).ids
        assert [token for _, chunk in sorted(chunks.items()) for token in chunk] == [
            *expected,
            2,
        ]


def test_skewed_lengths_pack_efficiently_regardless_of_partitioning(spark):
    length = when(col("id") % 3 == 0, 1000).otherwise(1 + pmod(F.hash("id"), lit(3000)))
    chunks = spark.range(9000).select(
        col("id").alias("doc_id"), lit(0).alias("start"), length.alias("length")
    )
    packed = sorted(packing.pack(chunks).collect())
    assert packed == sorted(packing.pack(chunks.repartition(3)).collect())
    n_sequences = len({row.sequence_id for row in packed})
    assert max(row.sequence_id for row in packed) == n_sequences - 1
    assert sum(row.length for row in packed) > 0.99 * 4096 * n_sequences


def test_rejects_chunk_longer_than_context_window(spark):
    chunks = spark.createDataFrame(
        [(1, 0, 4097)], "doc_id long, start long, length long"
    )
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack(chunks)


def test_handles_empty_input(spark):
    chunks = packing.chunk_documents(documents(spark, {}), get_packing_encoder(spark))
    assert packing.pack(chunks).collect() == []
