"""Each corpus operator on a whole table of a data folder, with production parameters and digests for texts."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.decontamination import find_contamination
from ticketlake.llm.line_dedup import remove_duplicate_lines
from ticketlake.llm.near_dedup import MinHashConfig, near_duplicate_groups
from ticketlake.llm.packing import pack_chunks, tokenize_into_chunks
from ticketlake.llm.ppm import ppm_scores, train_ppm
from ticketlake.llm.quality import evaluate_quality
from ticketlake.llm.sharding import assign_shards, rendezvous_shard
from ticketlake.llm.substring_dedup import remove_repeated_windows
from ticketlake.llm.suffix_dedup import remove_repeated_strings
from ticketlake.llm.unigram import unigram_scores
from ticketlake.llm.url_filter import classify_urls, build_rules_from_lists
from ticketlake.llm.vocabulary import resolve_tokenizer_file
from ticketlake.sources.tables import table_path

N_SHARDS = 40
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
# Verdict, host and path of the sites that have a rule of their own.
SITE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
_HELD_OUT_PREDICATE = "crc32(BINARY(STRING(doc_id))) % 5 = 1"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def get_reference_sql(name: str) -> str:
    """The DuckDB restatement of a query, or of the columns of it that SQL can express."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text("utf-8")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines of which an equal or similar one comes earlier in the corpus."""
    return remove_duplicate_lines(read_table(spark, data_dir))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates, by 4-word shingles and a similarity of 0.8."""
    return near_duplicate_groups(
        read_table(spark, data_dir), MinHashConfig(shingle_words=4)
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the benchmark items of which it holds a passage."""
    return find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 40 and slot in it, and the shard that it would have with one more."""
    encoded = read_table(spark, data_dir).selectExpr(
        "doc_id", "BINARY(coalesce(text, '')) AS bytes"
    )
    records = encoded.selectExpr(
        "doc_id",
        "length(bytes) + 16L AS size",
        "crc32(bytes) AS text_crc32",
        "'key' AS law",
    )
    grown = rendezvous_shard("doc_id", dict.fromkeys(range(N_SHARDS + 1), 1.0))
    return assign_shards(records, dict.fromkeys(range(N_SHARDS), 1.0)).withColumn(
        "grown_shard", grown
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every tokenized document, with its place in a sequence of at most 1,024 tokens."""
    docs = read_table(spark, data_dir)
    pieces = tokenize_into_chunks(
        docs, resolve_tokenizer_file(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return pack_chunks(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), docs.count()
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word counts and verdict, followed by the tokeniser measures behind it."""
    judged = evaluate_quality(read_table(spark, data_dir))
    first = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return judged.select(
        *first, *[name for name in judged.columns if name not in first]
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under a word unigram and a byte PPM model, with a fifth held out."""
    docs = read_table(spark, data_dir)
    training = docs.filter(f"NOT ({_HELD_OUT_PREDICATE})")
    base = unigram_scores(docs, training).withColumnRenamed("score", "base_score")
    return base.join(ppm_scores(docs, train_ppm(training)), "doc_id").selectExpr(
        "doc_id",
        f"{_HELD_OUT_PREDICATE} AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def url_filtering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's verdict, with the site ``rule`` or else the unwanted ``pattern`` that decided it."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), build_rules_from_lists(spark, SITE_RULES)
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "IF(is_site, rule, NULL) AS rule",
        "verdict",
        "IF(is_site, NULL, rule) AS pattern",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 13-word windows that an earlier document has."""
    cleaned = remove_repeated_windows(read_table(spark, data_dir))
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    return remove_repeated_strings(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "BIGINT(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
