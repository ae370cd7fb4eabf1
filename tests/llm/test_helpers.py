"""Tests for word hashing, batching, the key filter and connected components."""

from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import create_documents_df
from tests.support.spark import create_df, collect_as_dict
from tidegate.llm.batches import map_column
from tidegate.llm.components import EDGES_SCHEMA, components
from tidegate.llm.key_filter import KeyFilter
from tidegate.llm.words import TokenizedTexts, fold_non_whitespace


@given(
    st.lists(st.none() | st.text("aAbé😀. \n ", max_size=12), min_size=1, max_size=6)
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()), fold_non_whitespace)
    expected_tokens = [(text or "").casefold().split() for text in texts]
    assert np.diff(tokenized.bounds).tolist() == [
        len(tokens) for tokens in expected_tokens
    ]
    pairs = set(zip(sum(expected_tokens, []), tokenized.hashes().tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})


def test_map_column_uses_small_batches_and_preserves_other_columns(spark):
    docs = create_documents_df(
        spark, ["x" * 100_000] * 40, "SIZE", "a.b", "twice", "twice"
    ).coalesce(1)

    def measure_batch_bytes(texts):
        return [[pc.sum(pc.binary_length(texts)).as_py()] * len(texts)]

    result = map_column(docs, "text", measure_batch_bytes, "size long")
    assert result.columns == ["doc_id", "size", "a.b", "twice", "twice"]
    sizes = collect_as_dict(result, "doc_id", "size")
    assert len(sizes) == 40 and max(sizes.values()) <= 400_000


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    key = F.xxhash64("id")
    key_filter = KeyFilter.of(spark.range(50_000), key)
    filtered_df = spark.range(300_000).filter(key_filter.may_hold(key))
    assert filtered_df.filter("id < 50000").count() == 50_000
    assert filtered_df.count() < 50_050


@pytest.mark.usefixtures("as_on_a_cluster")
def test_components_handles_paths_and_high_degree_node_with_few_edges_per_task(spark):
    shuffled_ids = Random(1).sample(range(1000, 1300), 300)
    edges = [(n, n + 1) for n in range(299)] + list(zip(shuffled_ids, shuffled_ids[1:]))
    edges += [(5000, n) for n in range(2000, 2600)] + [(-7, -7)]
    expected = {n: 0 for n in range(300)} | dict.fromkeys(shuffled_ids, 1000) | {-7: -7}
    expected |= dict.fromkeys([5000, *range(2000, 2600)], 2000)
    result = components(create_df(spark, edges * 2, EDGES_SCHEMA), edges_per_task=200)
    assert collect_as_dict(result, "node", "component") == expected
