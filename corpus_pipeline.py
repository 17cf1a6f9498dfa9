"""Pipeline that turns raw documents into training batches using the `deskledger.llm` operators.

Each stage takes the Spark session, the previous stage's output, and the directory of the input tables. Every stage
except the last preserves its input columns and updates `n_chars` when it modifies the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from deskledger.functions.names import quoted
from deskledger.llm import bpe
from deskledger.llm.bpe_vocabulary import Vocabulary
from deskledger.llm.language import identify_language, train_language_model
from deskledger.llm.line_dedup import remove_duplicate_lines
from deskledger.llm.near_duplicates import drop_near_duplicates
from deskledger.llm.packing import pack_batches
from deskledger.llm.queries import read_table
from deskledger.llm.secret_scan import redact_secrets
from deskledger.scratch import ScratchSpace, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identification model on the `lang` labels and drop the documents it rejects.

    Null texts and texts without letters are dropped. Unlabelled documents are allowed, but if no document has a
    label, all are dropped.
    """
    return _unwrap_original_row(
        identify_language(_wrap_original_row(docs), train_language_model(docs)).filter(
            "NOT rejected"
        )
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines. Drop documents that lose all their lines, but keep those that had none."""
    deduped_df = remove_duplicate_lines(_wrap_original_row(docs))
    return _unwrap_original_row(
        deduped_df.filter("n_lines = 0 OR n_exact_removed + n_near_removed < n_lines"),
        edited=True,
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker. No documents are dropped, and null text stays null."""
    return _unwrap_original_row(redact_secrets(_wrap_original_row(docs)), edited=True)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Count each document's BPE tokens and pack its sequences into batches. Documents without tokens are skipped."""
    return pack_batches(bpe.count_tokens(docs, Vocabulary.load()))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("secret_scan", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each result is materialized to shared storage, replacing the previous one."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (final_name, final_stage) = STAGES
    with ScratchSpace(spark, "corpus") as scratch:
        for _, stage in cleaning_stages:
            previous_docs, docs = docs, scratch.table(stage(spark, docs, sf_dir))
            scratch.release(previous_docs)
        return materialize(final_stage(spark, docs, sf_dir), final_name)


def _wrap_original_row(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct so that operator outputs with the same names cannot overwrite them."""
    columns = (
        lit(True).alias(name) if name == "text" else col(quoted(name))
        for name in docs.columns
    )
    return docs.select("doc_id", "text", struct(*columns).alias("row"))


def _unwrap_original_row(df: DataFrame, edited: bool = False) -> DataFrame:
    row_schema = df.schema["row"].dataType
    overrides = {"text": col("text")}
    if edited and "n_chars" in row_schema.names:
        overrides["n_chars"] = length("text").cast(row_schema["n_chars"].dataType)
    return df.select(
        *(
            overrides.get(name, col("row")[name]).alias(name)
            for name in row_schema.names
        )
    )
