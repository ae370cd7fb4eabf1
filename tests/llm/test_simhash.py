"""Test SimHash and its vantage-point tree search against brute-force pairwise comparison."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import create_documents_df, generate_text
from tests.support.spark import create_df, collect_rows
from tidegate.llm import queries
from tidegate.llm.components import components
from tidegate.llm.simhash import compute_fingerprints, simhash_components
from tidegate.llm.vantage_trees import (
    find_close_pairs,
    iter_leaves,
    assign_shard_tiles,
    find_spanning_pairs,
)


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hash_counts = Counter(
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    )
    bit_counts = [
        sum(count for h, count in hash_counts.items() if h >> bit & 1)
        for bit in range(64)
    ]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(shingles)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def brute_force_close_pairs(fingerprints, max_distance):
    values = np.array(sorted(set(fingerprints)))
    is_close = (
        np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= max_distance
    )
    return [
        (int(values[a]), int(values[b])) for a, b in np.argwhere(np.triu(is_close, 1))
    ]


def reference_classes(fingerprints, max_distance=3):
    clusters = {value: {value} for value in fingerprints}
    for a, b in brute_force_close_pairs(fingerprints, max_distance):
        if clusters[a] is not clusters[b]:
            clusters[a] |= clusters[b]
            clusters.update(dict.fromkeys(clusters[b], clusters[a]))
    return clusters


def reference_components(rows):
    fingerprint_rows = [
        (doc_id, to_signed_int64(reference_fingerprint(text))) for doc_id, text in rows
    ]
    clusters = reference_classes([value for _, value in fingerprint_rows])
    rows_with_id = [
        (doc_id, value) for doc_id, value in fingerprint_rows if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (i for i, other in rows_with_id if other in clusters[value]),
                default=None,
            ),
        )
        for doc_id, value in fingerprint_rows
    ]


def flip_random_bits(rng, value, bits, positions=range(64)):
    return value ^ sum(1 << bit for bit in rng.sample(positions, bits))


@pytest.fixture(scope="module")
def prints():
    """Return fingerprints: random near pairs, a dense cluster, a long chain and shared low bits."""
    rng = Random(1)
    values = [rng.getrandbits(64) for _ in range(1200)] + [0, 2**64 - 1, 2**63]
    values += [flip_random_bits(rng, value, rng.randint(1, 6)) for value in values]
    values += [
        flip_random_bits(rng, values[0], rng.randint(1, 3), range(20, 44))
        for _ in range(1500)
    ]
    values += [rng.getrandbits(16) << 40 | 77 for _ in range(600)]
    for _ in range(300):
        values.append(flip_random_bits(rng, values[-1], 3))
    return sorted(set(map(to_signed_int64, values)))


def table(spark, fingerprints):
    return create_df(spark, [(value,) for value in fingerprints], "fingerprint long")


@pytest.mark.parametrize(
    ("limit", "shard_size"), [(1, 4096), (3, 64), (3, 4096), (4, 256)]
)
def test_close_pairs_match_brute_force(spark, prints, limit, shard_size):
    pairs = (
        find_close_pairs(table(spark, prints), limit, shard_size).toArrow().to_pydict()
    )
    assert sorted(zip(pairs["node"], pairs["partner"])) == brute_force_close_pairs(
        prints, limit
    )
    assert max(pairs["distance"]) == limit


@pytest.mark.usefixtures("as_on_a_cluster")
def test_spanning_pairs_preserve_components_with_fewer_edges(spark, prints):
    edges_df = find_spanning_pairs(table(spark, prints), 3, 512)
    expected = {
        (v, min(cluster))
        for v, cluster in reference_classes(prints).items()
        if len(cluster) > 1
    }
    assert set(collect_rows(components(edges_df))) == expected
    assert edges_df.count() < len(brute_force_close_pairs(prints, 3)) / 4


def test_unsplittable_dense_cluster_is_partitioned_into_bounded_tiles(spark):
    dense_cluster = {
        to_signed_int64(1 << a | 1 << b) for a in range(32, 64) for b in range(32, 64)
    }
    tile_sizes_df = (
        assign_shard_tiles(table(spark, dense_cluster), 3, 32)
        .groupBy("tree", "shard", "tile")
        .count()
    )
    assert tile_sizes_df.agg(F.max("count")).first()[0] < len(dense_cluster) * 0.6
    actual = collect_rows(
        find_close_pairs(table(spark, dense_cluster), 3, 32), "node", "partner"
    )
    assert actual == Counter(brute_force_close_pairs(dense_cluster, 3))


def test_triangle_inequality_pruning_scales_subquadratically():
    def count_comparisons(size):
        values = np.sort(
            np.random.default_rng(size).integers(2**64, size=size, dtype=np.uint64)
        )
        return sum(len(leaf) ** 2 for leaf in iter_leaves(values, 0, 3))

    small_input_cost = count_comparisons(10_000)
    large_input_cost = count_comparisons(80_000)
    assert large_input_cost < small_input_cost * 8**1.3
    assert large_input_cost < 80_000**2 / 100


def test_components_match_reference_on_edge_case_rows(spark):
    text = generate_text(1, 600)
    long_text = "Ab  c\nDÉ " * 60_000 + "x" * 300_000 + " " + generate_text(2)
    rows = list(
        enumerate([None, "", " \t\r\n\x0b\x0c", "One", "one TWO", "a b\x1cc d É"])
    )
    rows += [
        (10, text),
        (10, text),
        (9, text.upper()),
        (8, text + " more"),
        (9, generate_text(3)),
    ]
    rows += [(None, text), (None, generate_text(4)), (20, long_text), (21, "a b c d")]
    docs_df = create_documents_df(spark, rows, "fingerprint", "component_id", "copies")
    assert collect_rows(simhash_components(docs_df)) == Counter(
        reference_components(rows)
    )
    assert simhash_components(docs_df.filter("false")).isEmpty()


def test_invalid_utf8_is_hashed_as_raw_bytes(spark):
    # The invalid UTF-8 text is synthetic.
    docs_df = spark.sql("SELECT 1L AS doc_id, CAST(X'41FF2062' AS STRING) AS text")
    assert compute_fingerprints(docs_df).first()[1] == to_signed_int64(
        xxhash.xxh64_intdigest(b"a\xff b", 42)
    )


def test_query_matches_reference_on_sample_documents(spark, sample_dir, sample_texts):
    expected = reference_components(sample_texts.items())
    actual = collect_rows(queries.simhash_classes(spark, sample_dir))
    assert actual == Counter(
        (doc_id, f"{value % 2**64:016x}", component_id)
        for doc_id, value, component_id in expected
    )
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
