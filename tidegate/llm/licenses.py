"""Detect licence names and notices in documents.

Names are matched as exact phrases. Notices are matched with a containment join between text blocks
and templates, which tolerates minor rewording and comment markers. Containment is the fraction of a
template's *tokens* (word bigrams) that occur in a block. Blocks overlap by half and are sized per
template family, so that the family's longest template always fits within a single block.

Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters.

Edge cases: a null text is treated as empty and has no labels. Every row gets a result, and rows with
the same ``doc_id``, including null, share their notices. Texts are never truncated, and an empty
table produces no rows. Other columns are not read.
"""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegate.functions.literals import literal_array
from tidegate.llm.containment import containment_join
from tidegate.llm.frames import (
    with_columns_evaluated_once,
    concat_sorted_distinct,
    left_join_by_doc_id,
)
from tidegate.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate
from tidegate.storage import materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BLOCKS_TYPE = "array<struct<block: int, first_word: int, tokens: array<string>>>"


@dataclass(frozen=True)
class NoticeConfig:
    """The ``templates`` to detect and the containment ``threshold`` a block must meet to match."""

    templates: Sequence[LicenseTemplate] = TEMPLATES
    threshold: float = 0.9

    def __post_init__(self) -> None:
        if any(len(_tokenize_template(template)) < 2 for template in self.templates):
            raise ValueError("A template needs at least two words")

    def strides(self) -> list[int]:
        """Return each template's block stride in words, which is half the block length.

        Strides leave room for inserted words, and are powers of two so that families can share them.
        """
        max_words: Counter[str] = Counter()
        for template in self.templates:
            max_words[template.family] = max(
                max_words[template.family], len(_tokenize_template(template))
            )
        return [
            1 << (max_words[t.family] * 9 // 8).bit_length() for t in self.templates
        ]

    def token_sets(self) -> list[set[str]]:
        """Return the distinct tokens of each template, prefixed with its block stride."""
        return [
            {f"{stride} {bigram}" for bigram in _template_bigrams(template)}
            for template, stride in zip(self.templates, self.strides())
        ]


def _tokenize_template(template: LicenseTemplate) -> list[str]:
    return re.findall(_WORD_PATTERN, template.text.encode().lower().decode())


def _template_bigrams(template: LicenseTemplate) -> set[str]:
    return set(map(" ".join, pairwise(_tokenize_template(template))))


DEFAULT_NOTICE_CONFIG = NoticeConfig()


def find_matching_blocks(
    docs: DataFrame, config: NoticeConfig = DEFAULT_NOTICE_CONFIG
) -> DataFrame:
    """Return every (block, template) pair that meets the containment threshold.

    The columns are ``doc_id``, the zero-based ``block`` and ``first_word`` indexes, the
    ``template`` index, its ``label``, ``family`` and ``size``, and the ``containment``.
    """
    return _match_templates(_parse_documents(docs, config), config)


def scan_licenses(
    docs: DataFrame, config: NoticeConfig = DEFAULT_NOTICE_CONFIG
) -> DataFrame:
    """Return the licences detected in each row of ``docs``.

    ``n_base`` counts licence name matches, ``first_word`` and ``last_word`` are the start positions
    of the first and last match, and ``base_labels`` lists the matched labels. ``labels`` adds notice
    labels, and ``score`` is the highest notice containment, or 0. When templates of one family match
    in the same or overlapping blocks, the highest containment wins, then the largest template; ties
    are all kept.
    """
    parsed_df = _parse_documents(docs, config)
    match_quality = F.struct("containment", "size")
    family_window = Window.partitionBy("doc_id", "family").orderBy("block")
    notices_df = (
        _match_templates(parsed_df, config)
        .withColumn(
            "best", F.max(match_quality).over(family_window.rangeBetween(-1, 1))
        )
        .filter(match_quality == F.col("best"))
        .groupBy("doc_id")
        .agg(
            F.collect_set("label").alias("noticed"), F.max("containment").alias("score")
        )
    )
    return left_join_by_doc_id(parsed_df, notices_df).select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min("names.start").cast("long").alias("first_word"),
        F.array_max("names.start").cast("long").alias("last_word"),
        concat_sorted_distinct(F.col("names.label")).alias("base_labels"),
        concat_sorted_distinct(
            F.concat("names.label", F.ifnull("noticed", F.array()))
        ).alias("labels"),
        F.ifnull("score", F.lit(0.0)).alias("score"),
    )


def _parse_documents(docs: DataFrame, config: NoticeConfig) -> DataFrame:
    """Scan the texts once, materializing licence name matches and each block's template tokens."""
    lowercased = F.translate(
        F.ifnull("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.col("words")
    words_expr = F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)
    by_stride = defaultdict(list)
    for template, stride in zip(config.templates, config.strides()):
        by_stride[stride].append(_template_bigrams(template))
    vocabulary = sorted(
        {word for template in config.templates for word in _tokenize_template(template)}
    )

    def get_bigram(word: Column, index: Column) -> Column:
        next_word = F.get(words, index + 1)
        in_vocabulary = word.isin(vocabulary) & next_word.isin(vocabulary)
        return F.when(in_vocabulary, F.concat_ws(" ", word, next_word))

    words_df = with_columns_evaluated_once(
        docs.select("doc_id", "text"), words=words_expr
    )
    bigrams_df = with_columns_evaluated_once(
        words_df, pairs=F.transform(words, get_bigram)
    )
    blocks = (
        _split_into_blocks(stride, by_stride[stride], config.threshold)
        for stride in by_stride
    )
    parsed_df = with_columns_evaluated_once(
        bigrams_df, occurring=F.array_distinct(F.array_compact("pairs"))
    ).select(
        "doc_id",
        F.size(words).cast("long").alias("n_words"),
        F.concat(
            *(_find_phrase_positions(words, *phrase) for phrase in PHRASES.items())
        ).alias("names"),
        F.concat(F.array().cast(_BLOCKS_TYPE), *blocks).alias("blocks"),
    )
    return materialize(parsed_df, "licence-blocks")


def _split_into_blocks(
    stride: int, bigram_sets: Sequence[set[str]], threshold: float
) -> Column:
    """Split the ``pairs`` column into blocks, keeping only the tokens found in ``bigram_sets``."""
    known_bigrams = sorted(set().union(*bigram_sets))

    def build_block(start: Column, index: Column) -> Column:
        block_bigrams = F.slice("pairs", start + 1, 2 * stride - 1)
        matches = F.array_distinct(
            F.filter(block_bigrams, lambda bigram: bigram.isin(known_bigrams))
        )
        tokens = F.transform(
            matches, lambda bigram: F.concat(F.lit(f"{stride} "), bigram)
        )
        return F.struct(
            index.alias("block"), start.alias("first_word"), tokens.alias("tokens")
        )

    last_start = F.greatest(F.size("pairs") - stride - 1, F.lit(0))
    blocks = F.transform(F.sequence(F.lit(0), last_start, F.lit(stride)), build_block)
    # The length filter also holds for the whole text, so most texts can skip block splitting.
    n_matches = F.size(F.filter("occurring", lambda bigram: bigram.isin(known_bigrams)))
    return F.when(
        n_matches >= int(threshold * min(map(len, bigram_sets))), blocks
    ).otherwise(F.array())


def _find_phrase_positions(words: Column, phrase: str, label: str) -> Column:
    """Return the ``start`` and ``label`` of each exact match of ``phrase`` in ``words``."""
    terms = phrase.split()
    starts = F.filter(
        F.sequence(F.lit(0), F.size(words) - 1),
        lambda i: (words[i] == terms[0])
        & (F.slice(words, i + 1, len(terms)) == F.lit(terms)),
    )
    return F.transform(
        F.when(F.array_contains(words, terms[0]), starts).otherwise(F.array()),
        lambda start: F.struct(start.alias("start"), F.lit(label).alias("label")),
    )


def _match_templates(parsed_df: DataFrame, config: NoticeConfig) -> DataFrame:
    blocks_df = parsed_df.select("doc_id", F.inline("blocks"))
    token_sets = config.token_sets()
    metadata = (
        {"label": template.label, "family": template.family, "size": len(tokens)}
        for template, tokens in zip(config.templates, token_sets)
    )
    metadata_array = literal_array(
        metadata, StructType.fromDDL("label string, family string, size int")
    )
    return (
        containment_join(blocks_df, token_sets, config.threshold)
        .withColumn("about", metadata_array[F.col("template")])
        .select("doc_id", "block", "first_word", "template", "about.*", "containment")
    )
