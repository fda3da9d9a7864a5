"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, pack.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR [--work-dir WORK_DIR]

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns, including extra columns and nulls. Every stage drops rows with a null ``doc_id``,
deduplicates on ``doc_id`` by keeping the greatest text, processes long texts without truncation, breaks ties by
the smallest ``doc_id``, and returns an empty DataFrame for empty input.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.columns import quote
from ticketlake.llm.corpus import checkpoint, deduplicate_documents
from ticketlake.llm.decontamination import find_contamination
from ticketlake.llm.line_dedup import remove_duplicate_lines
from ticketlake.llm.near_dedup import near_duplicate_groups
from ticketlake.llm.packing import pack_chunks, tokenize_into_chunks
from ticketlake.llm.quality import evaluate_quality
from ticketlake.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, read_table
from ticketlake.llm.vocabulary import resolve_tokenizer_file
from ticketlake.scratch import delete_materialized, retain_materialized, temporary_steps
from ticketlake.session import build_session
from ticketlake.sinks.table import Table

log = logging.getLogger(__name__)


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the documents that pass the quality rules. Null and empty texts are rejected."""
    docs = deduplicate_documents(docs)
    return _exclude_rejected(docs, evaluate_quality(docs).filter("NOT kept"))


def drop_duplicate_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicate lines from the documents and update ``n_chars``.

    Documents with no lines removed are unchanged, even if their text is null. Those that lose all words are dropped.
    """
    docs = deduplicate_documents(docs)
    cleaned_df = remove_duplicate_lines(docs).filter(
        r"n_removed = 0 OR text RLIKE '\\S'"
    )
    metadata_columns = [quote(name) for name in docs.columns if name != "text"]
    metadata_df = docs.select(
        "doc_id",
        F.struct(*metadata_columns).alias("old"),
        F.isnull("text").alias("was_null"),
    )
    overrides = {
        "text": "IF(was_null, NULL, text)",
        "n_chars": "IF(n_removed = 0, old.n_chars, length(text))",
    }
    columns = [
        f"{overrides.get(name, f'old.{quote(name)}')} AS {quote(name)}"
        for name in docs.columns
    ]
    return cleaned_df.join(metadata_df, "doc_id").selectExpr(*columns)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard similarity >= 0.8 on 5-word shingles).

    Texts without words are always kept.
    """
    docs = deduplicate_documents(docs)
    return _exclude_rejected(docs, near_duplicate_groups(docs).filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage from ``benchmark`` in ``data_dir``. Null and empty texts are kept."""
    docs = deduplicate_documents(docs)
    return _exclude_rejected(
        docs,
        find_contamination(docs, read_table(spark, data_dir, "benchmark")).filter(
            "contaminated"
        ),
    )


def pack_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each chunk's token ids and position in a sequence. A null or empty text yields one end-of-document token."""
    return pack_chunks(
        tokenize_into_chunks(
            docs, resolve_tokenizer_file(PACKING_TOKENIZER), END_OF_DOCUMENT
        ),
        docs.count(),
    )


STAGES = [
    ("quality_rules", keep_quality),
    ("line_dedup", drop_duplicate_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``, checkpointing each to the shared directory.

    Only the final stage's checkpoint is retained.
    """
    docs = read_table(spark, data_dir)
    for _, stage in STAGES:
        with temporary_steps(spark):
            docs, previous_docs = (
                retain_materialized(checkpoint(stage(spark, docs, data_dir))),
                docs,
            )
        delete_materialized(previous_docs)
    return docs


def run_resumable(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """Like :func:`run`, but persist each stage as a table under ``work_dir``, committed only once fully written.

    An interrupted run resumes after its last completed stage. The input must not change between runs, and stage
    outputs from a different ``data_dir`` raise ``ValueError``.
    """
    docs = read_table(spark, data_dir)
    for name, stage in STAGES:
        table = Table(spark, f"{work_dir}/{name}")
        if not table.exists() or table.is_new():
            with temporary_steps(spark):
                result_df = stage(spark, docs, data_dir)
                rows_written = table.create_if_absent(result_df.schema).replace(
                    result_df, data_dir=data_dir
                )
            log.info("%s wrote %d rows", name, rows_written)
        elif (source_dir := table.version().notes["data_dir"]) != data_dir:
            raise ValueError(f"{work_dir} holds the stages of {source_dir}")
        docs = table.read()
    return docs


def _exclude_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Remove the rejected documents with an anti join on ``doc_id``.

    The ids are checkpointed so that Spark knows their size and can broadcast a small set instead of shuffling the texts.
    """
    return docs.join(
        checkpoint(rejected_df.select("doc_id")), "doc_id", "left_anti"
    ).select(*map(quote, docs.columns))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the packed pieces")
    parser.add_argument(
        "--work-dir",
        help="shared folder that keeps every stage, so that a stopped run can go on",
    )
    args = parser.parse_args()
    logging.basicConfig()
    log.setLevel(logging.INFO)
    spark, data_dir = build_session(), args.data_dir
    packed_df = (
        run_resumable(spark, data_dir, args.work_dir)
        if args.work_dir
        else run(spark, data_dir)
    )
    packed_df.write.parquet(args.output_dir)
    delete_materialized(packed_df)


if __name__ == "__main__":
    main()
