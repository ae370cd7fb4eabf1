"""Tests for the Merkle manifest against a pure-Python reference implementation."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import plain_merkle as plain
from tests.llm.support import shuffled_columns, with_junk_columns
from tests.support.spark import create_df, collect_as_dict, collect_rows
from tidegate.llm.interval_forest import compute_merkle_root
from tidegate.llm.manifest import ManifestLayout, Manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def make_doc_row(doc_id, lang="en", text="Text"):
    return (doc_id, "web", lang, len(text or ""), text)


def build(spark, tmp_path, rows, **layout):
    docs = with_junk_columns(
        create_df(spark, rows, SCHEMA), "leaf", "rank", "tree", "key", "digest", "name"
    )
    return Manifest.build(
        docs.repartition(3), str(tmp_path / "manifest"), ManifestLayout(**layout)
    )


def assert_matches_reference_tree(manifest, rows):
    expected = plain.build_manifest_entries(
        [dict(zip(plain.FIELDS, row)) for row in rows], manifest.layout.fanout
    )
    actual = [
        (*row[:4], tuple(map(tuple, row.proof))) for row in manifest.proofs().collect()
    ]
    assert Counter(actual) == Counter((row["doc_id"], *rest) for row, *rest in expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_proofs_match_reference_across_subtree_sizes(spark, tmp_path, assert_native):
    langs = [None, "", "-", "Z", "a", "é", "￿", "\U0001f600", "de", "en"]
    sizes = [1, 2, 7, 8, 9, 63, 64, 65, 1, 600]
    rows = [
        make_doc_row(10 * n - 30 + i, langs[i])
        for i, size in enumerate(sizes)
        for n in range(size)
    ]
    rows += [
        (None,) * 5,
        make_doc_row(None),
        make_doc_row(9),
        make_doc_row(9),
        make_doc_row(9, text=""),
        make_doc_row(9, text=None),
    ]
    rows.append(make_doc_row(2**40, text="湖 " * 400_000))
    manifest = build(spark, tmp_path, rows)
    assert_matches_reference_tree(manifest, rows)
    assert_native(manifest.proofs())
    assert not any(
        {"proof", "text"} & columns for columns in shuffled_columns(manifest.proofs())
    )


def test_intervals_are_nested_and_reopened_manifest_preserves_layout(spark, tmp_path):
    rows = [make_doc_row(n) for n in range(10)]
    manifest = Manifest.open(spark, build(spark, tmp_path, rows, fanout=3).folder)
    assert sorted(collect_rows(manifest.of_rows.nodes(), "level", "low", "high")) == [
        *((1, 0, 3), (1, 3, 6), (1, 6, 9), (1, 9, 10)),
        *((2, 0, 9), (2, 9, 10), (3, 0, 10)),
    ]
    assert_matches_reference_tree(manifest, rows)
    assert collect_rows(manifest.subroots()) == {("en", 10, manifest.root): 1}
    roots_df = manifest.proofs().select(
        compute_merkle_root(F.col("leaf"), F.col("proof"))
    )
    assert collect_rows(roots_df) == {(manifest.root,): 10}
    with pytest.raises(FileExistsError):
        build(spark, tmp_path, rows)


def test_verification_fails_for_tampered_and_unknown_rows(spark, tmp_path):
    rows = [make_doc_row(n, "en" if n % 2 else None) for n in range(12)] + [
        make_doc_row(7, text="Twin"),
        make_doc_row(None),
    ]
    # The tampered rows are synthetic test data.
    tampered = [
        make_doc_row(1, text="text"),
        make_doc_row(2, ""),
        (3, None, "en", 4, "Text"),
        make_doc_row(7, "de"),
        make_doc_row(99),
    ]
    docs = with_junk_columns(
        create_df(spark, rows + rows[:1] + tampered, SCHEMA), "shown", "proof", "root"
    )
    manifest = build(spark, tmp_path, rows)
    assert manifest.missing_from(docs).isEmpty()
    assert collect_rows(
        manifest.missing_from(docs.filter("text <> 'Twin'")), "doc_id"
    ) == {(7,): 1}
    result = manifest.verify(docs)
    expected = [(row[0], True) for row in rows + rows[:1]] + [
        (row[0], False) for row in tampered
    ]
    assert collect_rows(result, "doc_id", "verified") == Counter(expected)
    assert collect_rows(result.filter("doc_id = 99"), "leaf", "folded_root") == {
        (None, None): 1
    }


def test_single_leaf_is_the_root(spark, tmp_path):
    manifest = build(spark, tmp_path, [make_doc_row(5)])
    assert manifest.root == plain.digest("1:5", "3:web", "2:en", "1:4", "4:Text")
    row = manifest.verify(create_df(spark, [make_doc_row(5)], SCHEMA)).first()
    assert (row.proof, row.verified) == ([], True)


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark, tmp_path):
    manifest = build(spark, tmp_path, [])
    assert manifest.root is None
    assert manifest.proofs().isEmpty()
    result = manifest.verify(create_df(spark, [make_doc_row(5)], SCHEMA))
    assert collect_as_dict(result, "doc_id", "verified") == {5: False}
