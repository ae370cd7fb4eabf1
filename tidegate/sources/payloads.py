"""Parse the site's saved JSON responses: the blacklist, item subscribers and site statistics.

Each record has an ID and the raw response body in ``payload``. The body can be anything a web
server returns, including an error page or a truncated document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegate.functions import strict_json
from tidegate.operators.sizing import repartition_if_small
from tidegate.storage import materialize

_ID_COLUMNS = ("doc_id", "response_id", "fetch_id", "qid")


def read_saved_responses(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read JSON Lines files with one saved response per line.

    A corrupt *record* fails the read, since it indicates a failed write, not a failed request.
    """
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def read_blacklist_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one raw blacklist document per file into ``doc_id`` and ``payload`` columns."""
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("doc_id"),
        F.col("value").alias("payload"),
    )


def blacklist_entries(documents_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, 1-based ``position`` and ``qid`` for each string in a valid document."""
    elements = F.posexplode(_extract_array_elements(documents_df)).alias(
        "index", "element"
    )
    return (
        documents_df.select("doc_id", elements)
        .select(
            "doc_id",
            (F.col("index") + 1).alias("position"),
            strict_json.as_string(F.col("element")).alias("qid"),
        )
        .filter(F.col("qid").isNotNull())
    )


def find_invalid_blacklists(documents_df: DataFrame) -> DataFrame:
    """Return the documents whose payload is not a JSON array."""
    return documents_df.filter(_extract_array_elements(documents_df).isNull())


def extract_subscriber_sites(responses_df: DataFrame) -> Column:
    """Return an array with the site, or null, of each subscriber to the requested item.

    The array itself is null if the response is invalid.
    """
    subscribers = _extract_subscribers(responses_df, "struct<site:variant>")
    return F.transform(subscribers["site"], strict_json.as_string)


def extract_subscriber_count(responses_df: DataFrame) -> Column:
    """Return the size of :func:`extract_subscriber_sites` without the cost of extracting sites."""
    return F.array_size(_extract_subscribers(responses_df, "struct<>"))


def split_responses(responses_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the responses once, returning one row per subscriber entry and the invalid responses.

    Valid responses are deduplicated by ``response_id``.
    """
    sites = F.col("sites")
    parsed_df = repartition_if_small(responses_df).withColumn(
        "sites", extract_subscriber_sites(responses_df)
    )
    pruned_df = parsed_df.withColumn(
        "payload", F.when(sites.isNull(), F.col("payload"))
    )
    materialized_df = materialize(pruned_df, "responses")
    entries_df = (
        materialized_df.dropDuplicates(["response_id"])
        .select("response_id", "qid", F.posexplode(sites).alias("index", "site"))
        .select("response_id", (F.col("index") + 1).alias("position"), "qid", "site")
    )
    return entries_df, materialized_df.filter(sites.isNull()).drop(sites)


def find_invalid_responses(responses_df: DataFrame) -> DataFrame:
    """The subscriber responses that hold no list for their own item."""
    return responses_df.filter(extract_subscriber_count(responses_df).isNull())


def parse_site_totals(responses_df: DataFrame) -> DataFrame:
    """Return the site's total item count from each statistics response, or null if missing."""
    return responses_df.select(
        "fetch_id",
        "fetched_at",
        _extract_total_items(responses_df).alias("total_items"),
    )


def find_invalid_statistics(responses_df: DataFrame) -> DataFrame:
    """Return the statistics responses that have no valid item count."""
    return responses_df.filter(_extract_total_items(responses_df).isNull())


def _extract_array_elements(documents_df: DataFrame) -> Column:
    return _extract_from_payload(documents_df, strict_json.VARIANT_ARRAY_TYPE)


def _extract_subscribers(responses_df: DataFrame, entry_schema: str) -> Column:
    schema = f"map<string,struct<subscribers:array<{entry_schema} >>>"
    subscribers_by_item = _extract_from_payload(
        responses_df, schema, "query", "subscribers"
    )
    return F.try_element_at(subscribers_by_item, F.col("qid"))["subscribers"]


def _extract_total_items(responses_df: DataFrame) -> Column:
    total = _extract_from_payload(
        responses_df, "variant", "query", "statistics", "articles"
    )
    return strict_json.as_integer(total)


def _extract_from_payload(responses_df: DataFrame, schema: str, *keys: str) -> Column:
    id_columns = [column for column in _ID_COLUMNS if column in responses_df.columns]
    record_label = (
        F.to_json(F.struct(*id_columns))
        if id_columns
        else F.lit("an answer without an id")
    )
    return strict_json.extract(F.col("payload"), record_label, schema, *keys)
