"""Predefined queries over a directory containing the Parquet tables `documents`, `embeddings` and `conversations`.

Each query applies one operator with its default parameters to a whole table. Where the operator's output is large,
the query returns counts and SHA-256 digests instead, which makes runs easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    isnull,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substring_index,
    to_json,
    transform,
    trim,
    when,
)

from deskledger.llm import bpe
from deskledger.llm.bpe_vocabulary import Vocabulary
from deskledger.llm.chat import (
    ChatTemplate,
    format_conversations,
    find_segmented_conversations,
)
from deskledger.llm.host_quality import evaluate_quality_by_host
from deskledger.llm.language import identify_language, train_language_model
from deskledger.llm.line_dedup import remove_duplicate_lines
from deskledger.llm.near_duplicates import cluster_near_duplicates
from deskledger.llm.packing import pack_batches
from deskledger.llm.secret_scan import KINDS, PATTERNS, RANDOM, find_secrets
from deskledger.llm.substring_dedup import remove_repeated_passages
from deskledger.llm.top_k import exact_top_k, quantize
from deskledger.operators.relational import join_on_keys
from deskledger.scratch import materialize


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filter, using `source` as the host."""
    return evaluate_quality_by_host(read_table(spark, data_dir, "documents"), "source")


def length_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bucket, batch and slot of each document's sequences, based on BPE token counts."""
    return pack_batches(
        bpe.count_tokens(read_table(spark, data_dir, "documents"), Vocabulary.load())
    )


def chat_digests(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, parse the turns and masked text from the result, and hash them per conversation.

    A digest needs the full text in one row, so only the texts of segmented conversations are shuffled and reassembled.
    """
    segmented = materialize(
        find_segmented_conversations(conversations), "segmented"
    ).withColumn("is_part", lit(True))
    segments = join_on_keys(
        format_conversations(conversations, template), segmented, ["conv_id"], "left"
    )
    serialized_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    masked = template.read_masked(col("formatted"), col("loss_spans"))
    parsed = segments.withColumn(
        "turns", template.read_turns(col("formatted"))
    ).withColumns(
        {"spelled": array_join(serialized_turns, ""), "masked": array_join(masked, "")}
    )

    def aggregate_digest(text_col: str) -> Column:
        sorted_segments = sort_array(
            collect_list(when(col("is_part"), struct("segment", text_col)))
        )
        single_segment_digest = F.max(when(isnull("is_part"), _sha256(col(text_col))))
        return coalesce(
            single_segment_digest, _sha256(array_join(sorted_segments[text_col], ""))
        )

    return parsed.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        aggregate_digest("spelled").alias("turns_sha256"),
        F.sum(length("masked")).alias("loss_chars"),
        aggregate_digest("masked").alias("loss_sha256"),
        F.sum(length("formatted")).alias("formatted_chars"),
        F.sum("n_messages").alias("n_messages"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents (`held_out`) excluded from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", expr("crc32(string(doc_id)) % 4 <=> 2")
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicates of earlier lines removed, along with the removal counts."""
    deduplicated = remove_duplicate_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_exact_removed", "n_near_removed", "text"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, counts by kind, and a digest of the pattern-based matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    def serialize_spans(*kinds: str) -> Column:
        span_strings = transform(
            filter_spans(*kinds),
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(span_strings, ",")

    return find_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *map(count_spans, PATTERNS),
        _sha256(serialize_spans(*PATTERNS)).alias("base_sha256"),
        serialize_spans(*KINDS).alias("spans"),
        count_spans(RANDOM),
    )


def top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by quantized inner product for each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return exact_top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = Vocabulary.load()
    # Serialize with to_json to avoid allocating a string object for each id.
    serialized_ids = substring_index(
        substring_index(to_json("token_ids"), "[", -1), "]", 1
    )
    return bpe.decode(
        bpe.encode(read_table(spark, data_dir, "documents"), vocabulary), vocabulary
    ).select(
        "doc_id",
        "n_tokens",
        _sha256(serialized_ids).alias("ids_sha256"),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed in duplicate 35-word windows and a digest of the remaining words."""
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = _sha256(coalesce(normalized_text, lit(""))).alias("kept_sha256")
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest, "longest_repeat"
    )


def _sha256(text: Column) -> Column:
    return sha2(text, 256)
