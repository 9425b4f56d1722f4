"""From raw documents to packed training sequences: select, deduplicate, decontaminate and pack.

Each stage takes a SparkSession, the previous stage's output, and the data lake directory. Every stage except the last
preserves its input columns, regardless of their names, and empty input produces empty output. Rows with a null or
duplicate id are treated as regular documents, and texts of any length are processed without truncation.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///lake hdfs:///sequences
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.llm.decontamination import drop_contaminated
from hooplake.llm.jaccard_join import drop_near_duplicates
from hooplake.llm.line_dedup import remove_repeated_lines
from hooplake.llm.packing import pack_documents
from hooplake.llm.queries import (
    DOCUMENT_LIMITS,
    END_ID,
    get_packing_layout,
    get_tokenizer_path,
)
from hooplake.llm.resampling import sample_like_labelled
from hooplake.llm.staging import unwrap_numbered_rows
from hooplake.scratch import IterationCheckpointer, materialize
from hooplake.session import build_session
from hooplake.sources.lake import parquet_scan


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by similarity to those labelled high quality. Null and empty texts are dropped."""
    return sample_like_labelled(docs, parquet_scan(spark, sf_dir, "labels")).documents()


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents left with no words as a result.

    If present, `n_chars` is recomputed for modified texts. Null and empty texts pass through unchanged.
    """
    other_columns = F.struct("*").withField("text", F.lit(""))
    deduped_df = remove_repeated_lines(
        docs.select("doc_id", "text", other_columns.alias("doc"))
    )
    is_unchanged = F.size("removed_lines") == 0
    updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.when(is_unchanged, F.col("doc.n_chars")).otherwise(
            F.length("text")
        )
    return unwrap_numbered_rows(
        deduped_df.where(is_unchanged | F.col("text").rlike(r"[^\x20\x09-\x0D]")),
        **updates
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Null and empty texts never match."""
    return drop_near_duplicates(docs, n=5, similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the lake's `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(docs, parquet_scan(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its sequence position and token ids. Null text is treated as empty."""
    return get_packing_layout(
        pack_documents(docs, get_tokenizer_path(), END_ID, DOCUMENT_LIMITS), "token_ids"
    )


STAGES = [
    ("quality_classifier", select_quality),
    ("line_dedup", dedup_lines),
    ("ngram_jaccard_join", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the lake's `documents`. Each output is stored as Parquet until the next stage has read it."""
    docs = parquet_scan(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer(spark)
    for _, stage in STAGES:
        with checkpointer.next():
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "lake",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.lake).write.parquet(
        arguments.output
    )
