"""Document preparation and checkpointing helpers shared by the corpus operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.operators.skew import repartition_small_scan
from ticketlake.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, keeping all columns.

    Rows with a null id are dropped. Rows that share an id are treated as versions of one document, and the one
    with the lexicographically greatest text is kept. Texts are shuffled only if there are duplicate ids.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    if docs.select("doc_id").groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    versions = docs.selectExpr("doc_id", "struct(*) AS version")
    selected_version = F.expr(
        "max_by(version, struct(version.text, to_json(version))) AS version"
    )
    return versions.groupBy("doc_id").agg(selected_version).select("version.*")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, apply :func:`deduplicate_documents` and replace null texts with empty strings."""
    deduplicated = deduplicate_documents(
        docs.selectExpr("BIGINT(doc_id) AS doc_id", "STRING(text) AS text")
    )
    return prepare_for_arrow_udf(
        deduplicated.selectExpr("doc_id", "coalesce(text, '') AS text")
    )


def prepare_for_arrow_udf(texts: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores, and cap the session's Arrow batch size unless it is already set.

    Sending a batch to a Python worker creates several copies of it, all in off-heap memory.
    """
    conf = texts.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return repartition_small_scan(texts)


def replace_invalid_utf8(texts: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 sequences in ``text`` with the Unicode replacement character."""
    return texts.withColumn("text", F.make_valid_utf8("text"))


def sort_partitions_by_id(texts: DataFrame) -> DataFrame:
    """Sort each partition by ``doc_id``, for tasks whose output depends on how documents are batched.

    Only some downstream tasks read a retried task's output, so its shuffle partitioning must be deterministic.
    """
    return texts.sortWithinPartitions("doc_id")


def total_bytes(texts: DataFrame) -> int:
    return texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]


def collect_per_document(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Group by ``doc_id`` and collect the values of ``column`` into the unordered array ``output_column``.

    A document's rows come from different tasks, so map-side aggregation would not reduce the shuffle.
    """
    return (
        df.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(column).alias(output_column))
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared scratch storage and immediately delete its upstream shuffle files.

    The shuffle files are as large as the corpus, and Spark would keep them until the next garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
