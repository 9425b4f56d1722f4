"""Queries that run the corpus operators on full lake tables with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.llm.backoff import backoff_scores
from hooplake.llm.decontamination import detect_contamination
from hooplake.llm.jaccard_join import find_jaccard_components
from hooplake.llm.licenses import scan_licenses
from hooplake.llm.line_dedup import remove_repeated_lines
from hooplake.llm.packing import SequenceLimits, pack_conversations, pack_documents
from hooplake.llm.projection_forest import nearest_neighbors
from hooplake.llm.resampling import sample_like_labelled
from hooplake.llm.substring_dedup import remove_repeated_spans
from hooplake.llm.url_filter import ALLOW, BLOCK, Rule, apply_url_rules
from hooplake.sources.lake import parquet_scan

END_ID = 1
DOCUMENT_LIMITS = SequenceLimits(tokens=2048, segments=64)
CONVERSATION_LIMITS = SequenceLimits(tokens=2048, segments=16, loss_tokens=1536)
URL_RULES = (
    Rule.site(BLOCK, "net", "/"),
    Rule.site(ALLOW, "example.net", "/en/"),
    Rule.site(BLOCK, "example.com", "/de/"),
    Rule.site(ALLOW, "org", "/fr/"),
)


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer path. `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def get_packing_layout(packed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the position of each segment produced by `pack_documents`, with a checksum of its token ids."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    doc_tokens = F.col("example_tokens").alias("doc_tokens")
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        doc_tokens,
        "sequence_id",
        "offset",
        *extra_columns
    )


def document_packing(spark: SparkSession, lake: str) -> DataFrame:
    """Pack all documents into 2,048-token training sequences and return the layout."""
    docs_df = parquet_scan(spark, lake, "documents")
    return get_packing_layout(
        pack_documents(docs_df, get_tokenizer_path(), END_ID, DOCUMENT_LIMITS)
    )


def conversation_packing(spark: SparkSession, lake: str) -> DataFrame:
    """Pack all conversations into training sequences with ids and loss masks, also capping assistant tokens."""
    return pack_conversations(
        parquet_scan(spark, lake, "conversations"),
        get_tokenizer_path(),
        END_ID,
        CONVERSATION_LIMITS,
    )


def benchmark_contamination(spark: SparkSession, lake: str) -> DataFrame:
    """Find the benchmark items contained in each document."""
    return detect_contamination(
        parquet_scan(spark, lake, "documents"), parquet_scan(spark, lake, "benchmark")
    )


def quality_resampling(spark: SparkSession, lake: str) -> DataFrame:
    """Score each document by similarity to those labelled high quality and flag whether it is sampled."""
    return sample_like_labelled(
        parquet_scan(spark, lake, "documents"), parquet_scan(spark, lake, "labels")
    ).decisions()


def near_duplicate_components(spark: SparkSession, lake: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.85 on word 4-grams."""
    return find_jaccard_components(
        parquet_scan(spark, lake, "documents"), n=4, similarity=0.85
    )


def substring_dedup(spark: SparkSession, lake: str) -> DataFrame:
    """Return each document's count of words in duplicated 35-word spans and a digest of the remaining text."""
    deduped_df = remove_repeated_spans(
        parquet_scan(spark, lake, "documents", ["doc_id", "text"]), min_words=35
    )
    # The pattern skips single spaces, since replacing them would be a no-op.
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")),
        r"[\x09-\x0D][\x20\x09-\x0D]*| [\x20\x09-\x0D]+",
        " ",
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized_text), 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, lake: str) -> DataFrame:
    """Remove from each document the lines that are near-duplicates of an earlier line."""
    return remove_repeated_lines(
        parquet_scan(spark, lake, "documents", ["doc_id", "text"])
    )


def language_model_scores(spark: SparkSession, lake: str) -> DataFrame:
    """Score each document using trigram counts from all other documents (leave-one-out)."""
    return backoff_scores(parquet_scan(spark, lake, "documents"))


def embedding_neighbors(spark: SparkSession, lake: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each one whose id is divisible by 100."""
    vectors_df = parquet_scan(spark, lake, "embeddings")
    return nearest_neighbors(vectors_df, vectors_df.where("vec_id % 100 = 0"), k=10)


def license_scan(spark: SparkSession, lake: str) -> DataFrame:
    """Detect known licences and notices in each document."""
    return scan_licenses(parquet_scan(spark, lake, "documents"))


def url_verdicts(spark: SparkSession, lake: str) -> DataFrame:
    """Return whether each page's URL is allowed, along with the rule that applied."""
    return apply_url_rules(
        parquet_scan(spark, lake, "pages", ["page_id", "url"]), URL_RULES
    ).drop("url")
