"""Explicit schemas for the input tables. Readers never use schema inference."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


AUDIT_LOG = _schema(
    log_id=LongType(),
    log_type=StringType(),
    log_action=StringType(),
    log_timestamp=BinaryType(),
    log_actor=LongType(),
    log_namespace=IntegerType(),
    log_title=BinaryType(),
    log_page=LongType(),
    log_comment=StringType(),
)
PAGE_RESTRICTIONS = _schema(
    pr_page=LongType(),
    pr_type=StringType(),
    pr_level=StringType(),
    pr_expiry=StringType(),
)
ACTORS = _schema(actor_id=LongType(), actor_name=BinaryType())
ITEM_PAGES = _schema(
    page_id=LongType(),
    qid=StringType(),
    is_redirect=BooleanType(),
    redirect_to=StringType(),
)
USAGE_SNAPSHOTS = _schema(
    snapshot_date=DateType(), qid=StringType(), usage_count=LongType()
)
USAGE_LINES = _schema(
    file_name=StringType(),
    line_no=LongType(),
    snapshot_date=DateType(),
    line_text=StringType(),
)
SNAPSHOT_MANIFESTS = _schema(snapshot_date=DateType(), announced_at=TimestampType())
LEGACY_PROTECTIONS = _schema(
    qid=StringType(), log_id=LongType(), admin_name=StringType()
)
BLACKLIST_DOCS = _schema(doc_id=LongType(), payload=StringType())
SUBSCRIBER_RESPONSES = _schema(
    response_id=LongType(),
    qid=StringType(),
    fetched_at=TimestampType(),
    payload=StringType(),
)
SITE_STATS_RESPONSES = _schema(
    fetch_id=LongType(), fetched_at=TimestampType(), payload=StringType()
)
APPLY_FAILURES = _schema(
    qid=StringType(), failed_at=TimestampType(), error_text=StringType()
)

# Schemas for the next audit log batch and the restrictions dump taken with it.
LATER_LOG = AUDIT_LOG
LATER_RESTRICTIONS = PAGE_RESTRICTIONS
