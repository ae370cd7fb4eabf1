"""Exact set-containment join between a large table of blocks and a list of templates.

A block matches a template if it contains at least a ``threshold`` fraction of the template's
tokens; ``needed`` is that minimum overlap as a token count. With all sets sorted by ascending
global token frequency, three filters prune candidate pairs without false negatives:

- prefix: the first common token must precede the last ``needed - 1`` tokens of both sets, so only
  each template's rare tokens are indexed;
- length: the block must have at least ``needed`` tokens;
- position: both sets must have at least ``needed`` tokens remaining, counting the common token.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidegate.functions.literals import literal_array, literal_table
from tidegate.llm.frames import with_columns_evaluated_once
from tidegate.operators.joins import lookup

_INDEX_SCHEMA = "token int, template int, template_tokens array<int>, template_position int, needed int"


def containment_join(
    blocks: DataFrame, templates: Sequence[Collection[str]], threshold: float
) -> DataFrame:
    """Return one row per block-template match, with the ``template`` index and ``containment``.

    ``blocks`` is scanned twice. Its ``tokens`` column must hold distinct strings and is dropped
    from the output. An empty template matches nothing.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The containment threshold must be above 0 and at most 1")
    threshold_ratio = Fraction(threshold).limit_denominator(10_000)
    # Encode each token as its negated frequency rank so that rare tokens sort first.
    tokens_by_frequency = _sort_tokens_by_frequency(blocks, set().union(*templates))
    token_ids = {
        token: -rank for rank, token in enumerate(tokens_by_frequency, start=1)
    }
    prefix_index = []
    for template_id, tokens in enumerate(templates):
        sorted_ids = sorted({token_ids[token] for token in tokens})
        needed = math.ceil(threshold_ratio * len(sorted_ids))
        prefix = sorted_ids[: len(sorted_ids) - needed + 1]
        prefix_index += [
            (token, template_id, sorted_ids, i, needed)
            for i, token in enumerate(prefix)
        ]
    min_needed = min((entry[-1] for entry in prefix_index), default=1)

    vocabulary = literal_array(tokens_by_frequency, StringType())
    encoded = F.transform(
        "tokens", lambda token: -F.array_position(vocabulary, token).cast("int")
    )
    passthrough_cols = [name for name in blocks.columns if name != "tokens"]
    block_size = F.size("ordered")
    template_size = F.size("template_tokens")
    probes = with_columns_evaluated_once(
        blocks, ordered=F.sort_array(F.array_remove(encoded, 0))
    ).select(
        *passthrough_cols,
        "ordered",
        F.posexplode(
            F.slice("ordered", 1, F.greatest(block_size - min_needed + 1, F.lit(0)))
        ).alias("position", "token"),
    )
    max_overlap = F.least(
        block_size - F.col("position"), template_size - F.col("template_position")
    )
    candidates = (
        lookup(
            probes,
            literal_table(blocks.sparkSession, prefix_index, _INDEX_SCHEMA),
            "token",
        )
        .filter(block_size >= F.col("needed"))
        .filter(max_overlap >= F.col("needed"))
    )
    common = F.col("common")
    # Keep each pair only at its first common token to avoid a deduplication shuffle.
    return (
        with_columns_evaluated_once(
            candidates, common=F.array_intersect("ordered", "template_tokens")
        )
        .filter((common[0] == F.col("token")) & (F.size(common) >= F.col("needed")))
        .select(
            *passthrough_cols,
            "template",
            (F.size(common) / template_size).alias("containment"),
        )
    )


def _sort_tokens_by_frequency(blocks: DataFrame, vocabulary: set[str]) -> list[str]:
    """Sort template tokens by descending block frequency. Only their counts are collected."""
    tokens = blocks.select(F.explode("tokens").alias("token"))
    vocabulary_tokens = tokens.filter(F.col("token").isin(sorted(vocabulary)))
    counts = dict(vocabulary_tokens.groupBy("token").count().collect())
    return sorted(vocabulary, key=lambda token: (-counts.get(token, 0), token))
