"""Queries that run each operator with its production settings on a directory of Parquet tables."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, octet_length

from venuepulse.llm.decontamination import flag_contaminated
from venuepulse.llm.documents import stored_size, text_or_empty
from venuepulse.llm.host_rules import evaluate_host_rules
from venuepulse.llm.html_extraction import extract_main_text
from venuepulse.llm.line_dedup import drop_repeated_lines
from venuepulse.llm.mixing import mix_sources
from venuepulse.llm.quality_classifier import score_quality
from venuepulse.llm.sharding import assign_shards
from venuepulse.llm.simhash import near_duplicate_groups
from venuepulse.llm.token_counts import count_prefix_tokens, max_prefix_length
from venuepulse.llm.token_files import read_token_files, write_token_files
from venuepulse.runtime.scratch import new_scratch_folder
from venuepulse.sources.tables import Tables

MIN_QUALITY_SCORE = 0.3
SHARDS = 8
# Columns that downstream readers filter the shards on.
SHARD_DIMENSIONS = ("source", "lang", "n_chars")
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
CONTEXT_TOKENS = 2048

# DuckDB SQL equivalent of ``rule_verdicts``.
RULE_VERDICTS_SQL = (files(__package__) / "sql" / "rule_verdicts.sql").read_text(
    encoding="utf-8"
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return Tables(spark, data_dir).read_as_stored(name)


def is_held_out() -> Column:
    """Flag the 20% of ids whose labels are held out for evaluating the classifier."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ids outside the holdout set whose quality labels are all positive."""
    min_quality = (
        labels.filter(~is_held_out())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    return min_quality.filter(col("quality") == 1).select("doc_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the threshold."""
    scored = score_quality(
        read_table(spark, data_dir), trusted_ids(read_table(spark, data_dir, "labels"))
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "class_prior"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines, including isolated short ones, and count the lines removed per document."""
    return drop_repeated_lines(
        read_table(spark, data_dir).select("doc_id", "text"), min_lines=1
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot.

    Shards are balanced by row count, which defines no assignment for a larger shard count, so ``grown_shard`` is null.
    """
    return (
        assign_shards(read_table(spark, data_dir), SHARD_DIMENSIONS, SHARDS)
        .withColumns(
            {"size": stored_size(), "text_crc32": crc32(text_or_empty().cast("binary"))}
        )
        .withColumns({"law": lit("rows"), "grown_shard": lit(None).cast("int")})
        .select(
            "doc_id",
            "size",
            "text_crc32",
            "law",
            "shard",
            "slot",
            "grown_shard",
            "curve_index",
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shuffled corpus, with each source's share of bytes proportional to the square root of its size."""
    return mix_sources(read_table(spark, data_dir))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    output_dir = new_scratch_folder(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir), output_dir, TOKENIZER_FILE, end_id=END_ID
    )
    n_tokens = (octet_length("ids") / 4).cast("long").alias("n_tokens")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", n_tokens, crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with a benchmark item and identify the matching item."""
    documents = read_table(spark, data_dir).select("doc_id", "text")
    return flag_contaminated(documents, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and the number of characters that fit in the context window."""
    documents = read_table(spark, data_dir).select(
        "doc_id", "text", (stored_size() - 1).alias("n_bytes")
    )
    return count_prefix_tokens(
        documents, TOKENIZER_FILE, carry=["doc_id", "n_bytes"]
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        max_prefix_length(CONTEXT_TOKENS).cast("long").alias("chars_within_limit"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and its text-level and host-level rule results, using ``source`` as the host."""
    return evaluate_host_rules(read_table(spark, data_dir))
