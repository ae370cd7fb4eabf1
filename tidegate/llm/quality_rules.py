"""Quality rules that filter documents by their distance from a per-language profile.

Base rules reject documents that are very short or highly repetitive. The rest are compared with
the *profile* of their language using the Jensen-Shannon distance of two histograms: character
classes, to detect all-caps and symbol-heavy text, and common words, to detect keyword lists. Words
are split on ASCII whitespace.

The profile table has one row per language, supports any number of languages, and is best learned
from vetted documents. Language labels can be wrong, so an outlier for its own profile is kept if it
matches another vetted profile. Unvetted profiles apply only to their own language, so low-quality
text under one label cannot affect results under another. Languages without a profile are checked
against the base rules only.

Edge cases: a null text has no words and is rejected, and a null ``lang`` is treated as a regular
label. Texts are never truncated. Empty input returns no rows. Rows are evaluated individually; in
:func:`filter_by_quality`, rows that share a ``doc_id`` (including null) are all dropped if any of
them is rejected. Other columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegate.llm.frames import (
    semi_join_by_doc_id,
    with_columns_evaluated_once,
    bind_once,
    anti_join_by_doc_id,
)
from tidegate.operators.bloom import BloomFilter
from tidegate.operators.joins import lookup
from tidegate.storage import materialize

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"

# Each character is whitespace, a plain letter, in one of these three classes, or "other".
_PLAIN_OR_SPACE = r"[a-z\x20\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_CHAR_CLASSES = (
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    r"""[.,;:!?¿¡'"\p{Pd}\p{Pi}\p{Pf}()…。、，]""",
)

# Common words are stop words such as articles and particles, which are short.
_COMMON_WORD_LENGTH = 5

# A text with a lower share of common words is not in that language, so its word counts are ignored.
_MIN_COMMON_SHARE = 0.02

_BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
PROFILE_SCHEMA = "lang string, words array<string>, word_shares array<double>, class_shares array<double>"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules and settings for learning profiles.

    Attributes:
        min_words: Minimum word count. Shorter texts are rejected.
        max_repeat_percent: Maximum percentage of words covered by repeated trigrams.
        max_class_distance, max_word_distance: Maximum distances, from 0 to 1, for a long text.
            Shorter texts get extra tolerance for sampling noise in their histograms.
        min_counts_per_bin: Minimum average count per bin for a histogram to be evaluated.
        common_words: Number of words in a profile.
        min_documents: Minimum number of texts passing the base rules to build a language's profile.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.25
    max_word_distance: float = 0.25
    min_counts_per_bin: int = 3
    common_words: int = 15
    min_documents: int = 3


DEFAULT_RULES = QualityRules()


def learn_profiles(
    vetted_docs: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Learn one profile per ``lang`` from all ``vetted_docs`` that pass the base rules.

    A profile contains the language's common ``words``, their ``word_shares`` with a final bin for
    all other words, and the ``class_shares``. Shares are medians, so they are robust to low-quality
    and duplicate texts as long as those make up less than half of the input.
    """
    return _build_profiles(_compute_text_metrics(vetted_docs, rules), rules)


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    profiles: DataFrame | None = None,
    vetted_ids: DataFrame | None = None,
) -> DataFrame:
    """Return quality metrics and a keep/reject decision for each row of ``docs``.

    ``profiles`` come from :func:`learn_profiles`. If omitted, each language's profile is learned
    from its documents whose ``doc_id`` is in ``vetted_ids``. If there are too few, an unvetted
    profile is learned from all of its documents.

    The output columns are ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept``, ``profile_lang`` (the profile used), and
    ``class_distance`` and ``word_distance``, which are null when not evaluated.
    """
    metrics = _compute_text_metrics(docs, rules)
    vetted_profiles = profiles
    if profiles is None and vetted_ids is None:
        profiles = _build_profiles(metrics, rules)
    elif profiles is None:
        ids = vetted_ids.select(F.col("doc_id").cast(metrics.schema["doc_id"].dataType))
        vetted_metrics = semi_join_by_doc_id(
            BloomFilter.of(ids, "doc_id").sift(metrics), ids
        )
        vetted_profiles = _build_profiles(
            materialize(vetted_metrics, "vetted-figures"), rules
        )
        profiles = vetted_profiles.union(
            _build_profiles(
                lookup(metrics, vetted_profiles, "lang", "left_anti"), rules
            )
        )
    scored = _with_profile_fit(lookup(metrics, profiles, "lang", "left"), rules)
    if vetted_profiles is not None:
        scored = _with_fallback_profile_fit(
            scored.select(*metrics.columns, "fit"), vetted_profiles, rules
        )
    return scored.select(
        "doc_id",
        *_BASE_METRICS,
        "base_failed",
        (~F.col("base_failed") & ~F.col("fit.far")).alias("kept"),
        *(
            f"fit.{name}"
            for name in ("profile_lang", "class_distance", "word_distance")
        ),
    )


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    profiles: DataFrame | None = None,
    vetted_ids: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality`, preserving all columns."""
    rejected_ids = (
        evaluate_quality(docs, rules, profiles, vetted_ids)
        .filter("NOT kept")
        .select("doc_id")
    )
    return anti_join_by_doc_id(docs, materialize(rejected_ids, "rejected"))


def _with_profile_fit(pairs: DataFrame, rules: QualityRules) -> DataFrame:
    """Add a ``fit`` column comparing each row's metrics with its joined profile, which may be null."""

    def score_histogram(
        counts: Column, total: Column, shares: Column, max_distance: float
    ) -> Column:
        n_bins = F.size(shares)
        # Twice the expected divergence of a sample of this size from its own distribution.
        noise_tolerance = F.try_divide(n_bins - 1, total) / (4 * math.log(2))

        def apply_threshold(divergence: Column) -> Column:
            is_outlier = divergence > max_distance**2 + noise_tolerance
            return F.struct(
                F.sqrt(divergence).alias("distance"), is_outlier.alias("far")
            )

        is_long_enough = shares.isNotNull() & (
            total >= rules.min_counts_per_bin * n_bins
        )
        return F.when(
            is_long_enough,
            bind_once(_js_divergence(counts, total, shares), apply_threshold),
        )

    n_chars = F.col("n_chars")
    n_words = F.col("n_words")
    class_shares = F.col("class_shares")
    word_shares = F.col("word_shares")
    distances = with_columns_evaluated_once(
        pairs,
        by_class=score_histogram(
            F.col("class_counts"), n_chars, class_shares, rules.max_class_distance
        ),
        by_word=score_histogram(
            _word_histogram(), n_words, word_shares, rules.max_word_distance
        ),
    )
    fit = F.struct(
        F.ifnull(F.col("by_class.far") | F.col("by_word.far"), F.lit(False)).alias(
            "far"
        ),
        F.col("by_word.distance").alias("word_distance"),
        F.col("by_class.distance").alias("class_distance"),
        F.when(word_shares.isNotNull(), F.col("lang")).alias("profile_lang"),
    )
    return distances.withColumn("fit", fit)


def _with_fallback_profile_fit(
    scored: DataFrame, profiles: DataFrame, rules: QualityRules
) -> DataFrame:
    """Replace each outlier's ``fit`` with the closest fit within the thresholds, if there is one.

    A text is compared only with profiles it shares a word with. Identical metrics are deduplicated
    before scoring.
    """
    metric_cols = ["n_chars", "n_words", "class_counts", "short_words"]
    needs_fallback = F.col("fit.far") & ~F.col("base_failed")
    metrics_hash = F.when(
        needs_fallback, F.sha2(F.to_json(F.struct(*metric_cols)), 256)
    )
    fallback_cols = {
        "case": metrics_hash,
        "short_words": F.when(needs_fallback, F.col("short_words")),
    }
    scored = materialize(scored.withColumns(fallback_cols), "first-opinions")
    outliers = scored.filter("case IS NOT NULL")

    unique_metrics = outliers.select("case", *metric_cols).dropDuplicates(["case"])
    unique_metrics = materialize(unique_metrics, "doubtful-figures")
    profile_words = profiles.select("lang", F.explode("words").alias("word"))
    candidates = lookup(
        unique_metrics.select("case", _explode_short_words()), profile_words, "word"
    )
    pairs = lookup(
        unique_metrics.join(candidates.select("case", "lang").distinct(), "case"),
        profiles,
        "lang",
    )
    matches = _with_profile_fit(pairs, rules).filter(~F.col("fit.far"))
    best_fits = materialize(
        matches.groupBy("case").agg(F.min("fit").alias("better")), "better-fits"
    )
    rescored = lookup(outliers, best_fits, "case", "left").withColumn(
        "fit", F.ifnull("better", "fit")
    )
    return scored.filter("case IS NULL").unionByName(rescored.drop("better"))


def _with_words(docs: DataFrame) -> DataFrame:
    filled_cols = (F.ifnull(name, F.lit("")).alias(name) for name in ("lang", "text"))
    return with_columns_evaluated_once(
        docs.select("doc_id", *filled_cols),
        words=F.regexp_extract_all("text", F.lit(_WORD), 0),
    )


def _compute_text_metrics(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Materialize each text's base metrics, character class counts and short words in one scan.

    ``short_words`` is a single string with a space on both sides of each word. This is much smaller
    than an array and lets words be counted with a substring search.
    """
    words = F.col("words")
    tokenized = with_columns_evaluated_once(
        _with_words(docs),
        windows=_candidate_duplicate_windows(words),
        short=F.filter(words, lambda word: F.length(word) <= _COMMON_WORD_LENGTH),
        lines=F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD)),
        marks=F.regexp_replace("text", _PLAIN_OR_SPACE, ""),
        n_chars=F.length("text"),
        word_chars=F.length(F.concat_ws("", words)).cast("long"),
    )
    with_counts = with_columns_evaluated_once(
        tokenized,
        repeats=F.sort_array(
            _filter_adjacent_duplicates(F.col("windows"), itemgetter("text"))["start"]
        ),
        in_class=F.array(
            *(F.size(F.regexp_extract_all("marks", F.lit(c), 0)) for c in _CHAR_CLASSES)
        ),
    )
    repeat_starts = F.col("repeats")
    n_marks = F.length("marks")
    # Each repeated trigram contributes the words before the next one starts, up to three.
    words_covered = F.transform(
        repeat_starts,
        lambda start, i: F.least(F.get(repeat_starts, i + 1) - start, F.lit(3)),
    )
    other_class_counts = F.array(
        F.col("n_chars") - F.col("word_chars"),
        F.col("word_chars") - n_marks,
        n_marks - _array_sum(F.col("in_class")),
    )
    metrics = with_counts.select(
        "doc_id",
        "lang",
        "n_chars",
        F.size(words).cast("long").alias("n_words"),
        "word_chars",
        F.regexp_count("marks", F.lit(_SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        _array_sum(words_covered).alias("n_repeat_words"),
        F.concat("in_class", other_class_counts).alias("class_counts"),
        F.concat(F.lit(" "), F.array_join("short", "  "), F.lit(" ")).alias(
            "short_words"
        ),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | is_repetitive
    return materialize(metrics.withColumn("base_failed", base_failed), "text-figures")


def _candidate_duplicate_windows(words: Column) -> Column:
    """Return the ``text`` and ``start`` of trigrams with a duplicate hash, sorted by text.

    Sorting hash and start packed into one long is much cheaper than sorting text, and leaves few
    candidates.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def pack_key(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(start)), 32) + start

    def unpack_window(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("text"), start.alias("start")
        )

    starts = F.when(
        F.size(words) > 2, F.sequence(F.lit(0), F.size(words) - 3)
    ).otherwise(F.array())
    keys = F.sort_array(F.transform(starts, pack_key))
    candidates = bind_once(
        keys,
        lambda keys: _filter_adjacent_duplicates(
            keys, lambda key: F.shiftright(key, 32)
        ),
    )
    return F.sort_array(F.transform(candidates, unpack_window))


def _filter_adjacent_duplicates(
    values: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Keep array elements whose ``key_fn`` value equals that of the previous or next element."""

    def matches_neighbour(value: Column, i: Column) -> Column:
        matches_prev, matches_next = (
            key_fn(value) == key_fn(F.get(values, i + offset)) for offset in (-1, 1)
        )
        return matches_prev | matches_next

    return F.filter(values, matches_neighbour)


def _build_profiles(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    def compute_shares(kind: str, counts: Column, total_col: str) -> Column:
        # Rounding bounds the exact median's state to about 1,000 values regardless of row count.
        rounded = F.transform(
            counts, lambda count: F.round(F.try_divide(count, F.col(total_col)), 3)
        )
        return F.struct(F.lit(kind).alias("kind"), rounded.alias("shares"))

    def compute_word_shares(counts: Column) -> Column:
        in_language = F.element_at(counts, -1) <= (1 - _MIN_COMMON_SHARE) * F.col(
            "n_words"
        )
        return F.when(in_language, compute_shares("word", counts, "n_words"))

    def normalize_medians(kind: str) -> Column:
        bins = F.collect_list(F.when(F.col("kind") == kind, F.struct("bin", "median")))
        medians = F.sort_array(bins)["median"]
        total = _array_sum(medians, "double")
        return F.transform(medians, lambda median: F.try_divide(median, total)).alias(
            f"{kind}_shares"
        )

    valid_metrics = metrics.filter("NOT base_failed")
    common_words = _common_words(valid_metrics, rules)
    class_shares = compute_shares("class", F.col("class_counts"), "n_chars")
    profiles = (
        lookup(valid_metrics, common_words, "lang")
        .select(
            "lang",
            F.inline(
                F.array(bind_once(_word_histogram(), compute_word_shares), class_shares)
            ),
        )
        .select("lang", "kind", F.posexplode("shares").alias("bin", "share"))
        .groupBy("lang", "kind", "bin")
        .agg(F.median("share").alias("median"), F.count("share").alias("texts"))
        .filter(F.col("texts") >= max(rules.min_documents, 1))
        .groupBy("lang")
        .agg(normalize_medians("word"), normalize_medians("class"))
        .filter(F.size("word_shares") > 0)
    )
    return materialize(common_words.join(profiles, "lang"), "profiles")


def _common_words(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the short lowercase ``words`` with the highest document frequency per ``lang``."""
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words = (
        metrics.select("lang", _explode_short_words())
        .filter(F.col("word").rlike(rf"\A{_PLAIN_OR_SPACE}\z"))
        .groupBy("lang", "word")
        .count()
        .withColumn("rank", rank)
        .filter(F.col("rank") <= rules.common_words)
    )
    sorted_words = F.sort_array(F.collect_list("word")).alias("words")
    return materialize(top_words.groupBy("lang").agg(sorted_words), "common-words")


def _explode_short_words() -> Column:
    distinct_words = F.array_distinct(
        F.regexp_extract_all("short_words", F.lit(_WORD), 0)
    )
    return F.explode(distinct_words).alias("word")


def _word_histogram() -> Column:
    """Count each of a profile's ``words`` in a text, with a final bin for all other words."""

    def count_occurrences(word: Column) -> Column:
        padded = F.concat(F.lit(" "), word, F.lit(" "))
        removed_bytes = F.octet_length("short_words") - F.octet_length(
            F.replace("short_words", padded)
        )
        return (removed_bytes / F.octet_length(padded)).cast("long")

    counts = F.transform("words", count_occurrences)
    return bind_once(
        counts,
        lambda bins: F.concat(bins, F.array(F.col("n_words") - _array_sum(bins))),
    )


def _js_divergence(counts: Column, total: Column, shares: Column) -> Column:
    """Compute the Jensen-Shannon divergence (squared distance) in bits, or null if ``total`` is 0."""

    def compute_term(observed: Column, expected: Column) -> Column:
        mean = (observed + expected) / 2
        kl_terms = (
            F.when(p > 0, p * F.log2(p / mean)).otherwise(0)
            for p in (observed, expected)
        )
        return sum(kl_terms) / 2

    terms = F.zip_with(
        F.transform(counts, lambda count: count / total), shares, compute_term
    )
    return F.when(total > 0, F.abs(_array_sum(terms, "double")))


def _array_sum(values: Column, data_type: str = "long") -> Column:
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)
