"""Tests for license name and notice detection, and the underlying containment join."""

from collections import Counter
from itertools import pairwise, product
from random import Random

import pytest

from tests.llm.support import (
    assert_columns_match_sql,
    collect_by_id,
    create_documents_df,
    generate_text,
)
from tests.support.spark import create_df, collect_as_dict, collect_rows
from tidegate.llm.containment import containment_join
from tidegate.llm.license_templates import TEMPLATES, LicenseTemplate
from tidegate.llm.licenses import NoticeConfig, find_matching_blocks, scan_licenses
from tidegate.llm.queries import document_licenses
from tidegate.sql_statements import build_statement


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("percent", [50, 70, 100])
def test_containment_join_matches_brute_force(spark, percent):
    rng = Random(percent)
    tokens = [f"t{n}" for n in range(40)]
    weights = [1 / (n + 1) for n in range(40)]
    templates = [set(rng.choices(tokens[:30], weights[:30], k=n)) for n in range(25)]
    blocks = [sorted(set(rng.choices(tokens, weights, k=n % 60))) for n in range(400)]
    expected = Counter(
        (n, m, len(template.intersection(block)) / len(template))
        for n, block in enumerate(blocks)
        for m, template in enumerate(templates)
        if template
        and 100 * len(template.intersection(block)) >= percent * len(template)
    )
    blocks_df = create_df(
        spark, [*enumerate(blocks), (-1, None)], "block long, tokens array<string>"
    )
    assert (
        collect_rows(containment_join(blocks_df, templates, percent / 100))
        == expected
        != Counter()
    )


def test_each_notice_is_labelled_at_any_offset(spark):
    cases = [(template, offset) for template in TEMPLATES for offset in (0, 60, 121)]
    texts = [
        f"{generate_text(1, offset)} {template.text.replace(' ', chr(10) + ' * ')} {generate_text(2, 200)}"
        for template, offset in cases
    ]
    actual = collect_by_id(scan_licenses(create_documents_df(spark, texts)))
    for doc_id, (template, _) in enumerate(cases):
        base_labels = set(actual[doc_id]["base_labels"].split(",")) - {""}
        assert actual[doc_id]["labels"] == ",".join(
            sorted(base_labels | {template.label})
        )
        assert actual[doc_id]["score"] == 1


def test_reworded_notice_matches_in_both_overlapping_blocks(spark):
    notice = next(template.text for template in TEMPLATES if template.label == "bsd")
    docs = create_documents_df(
        spark, [f"{'x ' * 70}{notice.replace('binary', 'compiled')} {'y ' * 200}"]
    )
    actual = collect_rows(
        find_matching_blocks(docs), "first_word", "label", "containment"
    )
    assert actual == {(0, "bsd", 28 / 30): 1, (64, "bsd", 28 / 30): 1}


def test_reordered_notice_words_do_not_match(spark):
    texts = [
        "We reserved a table for all guests and talked about human rights.",
        "The MIT student was released after driving under the influence without a license.",
    ]
    assert collect_rows(
        scan_licenses(create_documents_df(spark, texts)), "labels", "score"
    ) == {("", 0.0): 2}


def test_long_template_matches_itself_at_any_offset(spark):
    config = NoticeConfig([LicenseTemplate("long", "long", generate_text(7, 300))])
    texts = [
        f"{'x ' * offset}{generate_text(7, 300)}{' y' * (offset % 5 * 150)}"
        for offset in range(0, 1100, 7)
    ]
    actual = collect_rows(
        scan_licenses(create_documents_df(spark, texts), config), "labels", "score"
    )
    assert actual == {("long", 1.0): len(texts)}
    with pytest.raises(ValueError, match="two words"):
        NoticeConfig([LicenseTemplate("short", "short", "Copyright")])


def test_blocks_and_labels_match_brute_force(spark):
    rng = Random(3)

    def generate_random_text(count):
        return " ".join(rng.choices("abcdefg", k=count))

    specs = [("x", 4, 8), ("x", 6, 8), ("y", 9, 32), ("y", 25, 32), ("z", 5, 8)]
    templates = {
        LicenseTemplate(str(size), family, generate_random_text(size)): stride
        for family, size, stride in specs
    }
    texts = [generate_random_text(count) for count in range(150)]
    matches = []
    for (doc_id, text), (template, stride) in product(
        enumerate(texts), templates.items()
    ):
        bigrams = set(pairwise(template.text.split()))
        words = text.split()
        for start in range(0, max(len(words) - stride, 1), stride):
            overlap = len(
                bigrams.intersection(pairwise(words[start : start + 2 * stride]))
            )
            if 10 * overlap >= 7 * len(bigrams):
                score = overlap / len(bigrams), len(bigrams)
                matches.append((doc_id, start // stride, template, score))
    docs = create_documents_df(spark, texts)
    config = NoticeConfig(list(templates), threshold=0.7)
    actual = collect_rows(
        find_matching_blocks(docs, config), "doc_id", "block", "label", "containment"
    )
    assert actual == Counter(
        (doc_id, block, template.label, score[0])
        for doc_id, block, template, score in matches
    )

    for doc_id, labels in collect_as_dict(
        scan_licenses(docs, config), "doc_id", "labels"
    ).items():
        doc_matches = [match[1:] for match in matches if match[0] == doc_id]
        best_labels = {
            label
            for block, (label, family, _), score in doc_matches
            if all(
                s <= score
                for b, other, s in doc_matches
                if other.family == family and abs(b - block) < 2
            )
        }
        assert labels == ",".join(sorted(best_labels))


def test_edge_case_rows(spark):
    texts = [
        None,
        "",
        "MIT-License, mit\nlicense; CC_BY",
        "émit license ＭＩＴ license cc",
    ]
    texts += [f"{'word ' * 200_000}All rights reserved", (5, "cc by"), (5, "cc by")]
    texts += [(None, "all rights reserved")]
    docs = create_documents_df(
        spark, texts, "words", "labels", "score", "tokens", "found_id"
    )
    assert collect_rows(scan_licenses(docs)) == {
        (0, 0, 0, None, None, "", "", 0.0): 1,
        (1, 0, 0, None, None, "", "", 0.0): 1,
        (2, 6, 3, 0, 4, "cc-by,mit", "cc-by,mit", 0.0): 1,
        (3, 5, 0, None, None, "", "", 0.0): 1,
        (4, 200_003, 0, None, None, "", "all-rights-reserved", 1.0): 1,
        (5, 2, 1, 0, 0, "cc-by", "cc-by", 0.0): 2,
        (None, 3, 0, None, None, "", "all-rights-reserved", 1.0): 1,
    }


def test_no_documents_and_no_templates(spark):
    assert scan_licenses(create_documents_df(spark, [])).count() == 0
    result = scan_licenses(
        create_documents_df(spark, ["the MIT License"]), NoticeConfig(templates=())
    )
    assert collect_rows(result, "labels", "score") == {("mit", 0.0): 1}


def test_license_names_in_sample_documents_match_sql(spark, sample_dir, assert_native):
    result = document_licenses(spark, sample_dir)
    assert_native(result)
    assert_columns_match_sql(result, build_statement("license_names"), sample_dir)
