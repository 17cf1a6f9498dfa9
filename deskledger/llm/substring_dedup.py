"""Substring deduplication by iteratively doubling the window length.

A window of words can only repeat if all shorter windows inside it do. The search therefore starts with short
windows over the whole corpus and keeps only passages made of repeated windows. Each subsequent level counts windows
of twice the length in those passages alone, until none remain. The level at the target length determines what is
removed; later levels distinguish a shared paragraph from a full copy.

Window positions are never shuffled. Each block of passages sends its packed window keys to hash buckets. Each
bucket returns the block's keys that it received more than once, and the block uses them to mark repeated windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    nvl,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from deskledger.llm.arrays import (
    run_start_mask,
    is_duplicated,
    list_sizes,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    row_sums,
)
from deskledger.llm.documents import (
    DOCUMENT_KEY,
    join_document_results,
    select_keyed_text,
    make_text_udf,
)
from deskledger.llm.texts import (
    Words,
    byte_sizes,
    hash_windows,
    slice_by_size,
    build_text_array,
    flatten_text_bytes,
)
from deskledger.scratch import ScratchSpace, materialize

_PASSAGE_SCHEMA = "doc_id long, variant long, start long, end long, text binary"


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, halvings: int = 2, block_bytes: int = 8 << 20
) -> DataFrame:
    """Remove from `text` every word covered by a window of `window` words that occurs more than once in the corpus.

    Words must match exactly. All occurrences are removed, including the first and those within one document, and
    repeats are detected on the original input. Each word is removed with its trailing whitespace; the rest of the
    text is unchanged. Adds `n_words`, `n_removed`, `removed_spans` (end-exclusive word index ranges, which may
    overlap) and `longest_repeat` (the largest of `window`, 2 * `window`, 4 * `window` and so on at which the
    document has a repeated window, or 0).

    Null text stays null and has no words. Duplicate rows count as repeats, so their windows are removed.

    The search starts at `window` halved `halvings` times. Windows are compared by hash. Levels below `window` only
    prune candidates and use 32-bit keys. From `window` up, the key and its bucket keep a window's collision
    probability below 1 in 10 ** 12 at any corpus size, since the bucket count grows with the corpus. A block sends
    each key at most twice, so even a passage shared by a third of the corpus doesn't cause bucket skew.
    """
    if window < 1 or halvings < 0:
        raise ValueError(
            "A window needs at least one word, and halvings can't be negative"
        )
    spark = docs.sparkSession
    with ScratchSpace(spark, "passages") as scratch:
        passages, total_bytes = _build_initial_passages(
            select_keyed_text(docs).selectExpr(
                *DOCUMENT_KEY, "0L AS start", "binary(text) AS text"
            )
        )
        repeats = [
            spark.range(0).selectExpr(
                *(f"id AS {name}" for name in (*DOCUMENT_KEY, "start", "end", "length"))
            )
        ]
        for length, next_length in pairwise(_window_lengths(window, halvings)):
            if not total_bytes:
                break
            n_blocks = max(
                math.ceil(total_bytes / block_bytes),
                spark.sparkContext.defaultParallelism,
            )
            level = _SearchLevel(
                length,
                next_length,
                n_blocks,
                np.uint32 if length < window else np.uint64,
            )
            level_repeats = scratch.table(level.repeated_passages(passages))
            if length >= window:
                repeats.append(
                    level_repeats.select(*DOCUMENT_KEY, "start", "end", lit(length))
                )
            passages = level_repeats.where("text IS NOT NULL").drop("end")
            total_bytes = passages.agg(F.sum(octet_length("text"))).first()[0]
        span = when(col("length") == window, struct("start", "end"))
        agg_exprs = sort_array(collect_set(span)).alias("spans"), F.max("length").alias(
            "longest"
        )
        doc_results = materialize(
            reduce(DataFrame.union, repeats).groupBy(*DOCUMENT_KEY).agg(*agg_exprs),
            "repeated-passages",
        )

    def build_output(result: Column) -> Column:
        spans = coalesce(result["spans"], array())
        deduped = make_text_udf(
            _remove_spans, "text string, n_words long, n_removed long"
        )("text", spans["start"], spans["end"])
        return deduped.withField("removed_spans", spans).withField(
            "longest_repeat", nvl(result["longest"], lit(0))
        )

    return join_document_results(docs, doc_results, build_output)


def _build_initial_passages(texts: DataFrame) -> tuple[DataFrame, int | None]:
    """Return the first level's passages and their total size in bytes.

    Duplicate rows hash to the same block, so they are capped at two copies, which is enough to detect the repeat.
    """
    doc_stats = texts.groupBy(*DOCUMENT_KEY).agg(
        expr("count(*) AS copies"), expr("max(octet_length(text)) AS size")
    )
    max_copies, total_bytes = doc_stats.selectExpr(
        "max(copies)", "sum(least(copies, 2) * size)"
    ).first()
    if total_bytes and max_copies > 2:
        row_counts = texts.groupBy(*texts.columns).count()
        texts = row_counts.selectExpr(
            "*", "explode(sequence(1, least(count, 2)))"
        ).select(*texts.columns)
    return texts, total_bytes


def _window_lengths(window: int, halvings: int) -> Iterator[int]:
    """Yield each level's window length, e.g. 9, 18, 35, 70, 140, ... for a window of 35 and two halvings."""
    yield from sorted({math.ceil(window / 2**step) for step in range(halvings + 1)})
    yield from (window * 2**step for step in count(1))


@dataclass(frozen=True)
class _SearchLevel:
    """Duplicate search for windows of a single `length`. The bucket count equals the block count."""

    length: int
    next_length: int
    n_blocks: int
    key_type: type

    def repeated_passages(self, passages: DataFrame) -> DataFrame:
        """Return the maximal spans whose windows all repeat. Spans too short for the next level have null text."""
        blocks = passages.withColumn(
            "block", pmod(xxhash64(*DOCUMENT_KEY, "start"), lit(self.n_blocks))
        ).groupBy("block")
        requests = blocks.applyInArrow(
            lambda block: self._ask(block), "bucket long, asker long, keys binary"
        )
        buckets = requests.groupBy("bucket")
        responses = buckets.applyInArrow(
            lambda bucket: self._answer(bucket), "asker long, keys binary"
        )
        cogrouped = blocks.cogroup(responses.groupBy("asker"))
        return cogrouped.applyInArrow(
            lambda block, block_responses: self._mark(block, block_responses),
            _PASSAGE_SCHEMA,
        )

    def _ask(self, block: pa.Table) -> pa.Table:
        keys, buckets = map(
            np.concatenate, zip(*map(self._keys_and_buckets, _iter_batch_slices(block)))
        )
        order = np.argsort(keys)
        # Stable sort by bucket, implemented as a much faster plain sort of (bucket, index) packed into an int64.
        packed = np.sort(buckets[order].astype(np.int64) << 32 | np.arange(len(order)))
        keys = keys[order][packed & 0xFFFFFFFF]
        buckets = packed >> 32
        is_first = run_start_mask(keys) | run_start_mask(buckets)
        first_two_mask = is_first | np.roll(is_first, 1)
        keys = keys[first_two_mask]
        buckets = buckets[first_two_mask]
        starts = np.flatnonzero(run_start_mask(buckets))
        block_ids = np.full(len(starts), block["block"][0].as_py())
        return pa.table(
            {
                "bucket": buckets[starts],
                "asker": block_ids,
                "keys": _pack_keys(keys, np.append(starts, len(keys))),
            }
        )

    def _keys_and_buckets(
        self, passages: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        words = Words(passages["text"])
        hashes = words.hashes()
        window_starts = words.windows(self.length)[0]
        buckets = (
            hash_windows(mix64(hashes), self.length)[window_starts] >> 32
        ) * self.n_blocks >> 32
        return hash_windows(hashes, self.length)[window_starts].astype(
            self.key_type
        ), buckets.astype(np.uint32)

    def _answer(self, bucket: pa.Table) -> pa.Table:
        keys, offsets = self._unpack(bucket["keys"])
        is_repeated = is_duplicated(keys)
        counts = row_sums(is_repeated, offsets, np.int64)
        responses = pa.table(
            {
                "asker": bucket["asker"],
                "keys": _pack_keys(keys[is_repeated], sizes_to_offsets(counts)),
            }
        )
        return responses.filter(counts > 0)

    def _mark(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        repeated_keys = pd.Index(self._unpack(responses["keys"])[0]).unique()
        return pa.concat_tables(
            self._stretches(passages, repeated_keys)
            for passages in _iter_batch_slices(block)
        )

    def _stretches(self, passages: pa.RecordBatch, repeated_keys: pd.Index) -> pa.Table:
        words = Words(passages["text"])
        window_starts, passage_idx = words.windows(self.length)
        is_repeated = (
            repeated_keys.get_indexer(
                hash_windows(words.hashes(), self.length)[window_starts].astype(
                    self.key_type
                )
            )
            >= 0
        )
        window_starts, passage_idx = (
            window_starts[is_repeated],
            passage_idx[is_repeated],
        )
        is_span_start = run_start_mask(
            window_starts - np.arange(len(window_starts))
        ) | run_start_mask(passage_idx)
        starts, ends, passage_idx = (
            window_starts[is_span_start],
            window_starts[np.roll(is_span_start, -1)] + self.length,
            passage_idx[is_span_start],
        )

        extendable = ends - starts >= self.next_length
        sizes = (words.ends[ends - 1] - words.starts[starts]) * extendable
        texts = build_text_array(
            words.data[concat_ranges(words.starts[starts], sizes)],
            sizes_to_offsets(sizes),
            pa.binary(),
        )
        shift = passages["start"].to_numpy()[passage_idx] - words.offsets[passage_idx]
        span_columns = {
            "start": starts + shift,
            "end": ends + shift,
            "text": pc.if_else(extendable, texts, None),
        }
        return pa.table(
            {name: passages[name].take(passage_idx) for name in DOCUMENT_KEY}
            | span_columns
        )

    def _unpack(self, packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_text_bytes(packed.combine_chunks())
        keys = data.view(self.key_type)
        return keys, offsets // keys.itemsize


def _pack_keys(keys: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return build_text_array(keys.view(np.uint8), offsets * keys.itemsize, pa.binary())


def _iter_batch_slices(block: pa.Table) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in block.to_batches()
        for row_slice in slice_by_size(byte_sizes(batch["text"]))
    )


def _remove_spans(
    texts: pa.Array, starts: pa.Array, ends: pa.Array
) -> dict[str, object]:
    words = Words(texts)
    word_offsets = np.repeat(words.offsets[:-1], list_sizes(starts))
    is_removed = words.covered(
        word_offsets + starts.flatten().to_numpy(),
        word_offsets + ends.flatten().to_numpy(),
    )

    text_ends = words.byte_offsets[1:] - 1
    whitespace_ends = np.minimum(
        np.append(words.starts, len(words.data))[1:], np.repeat(text_ends, words.counts)
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[
        concat_ranges(
            words.starts[is_removed], (whitespace_ends - words.starts)[is_removed]
        )
    ] = keep_mask[text_ends] = False
    deduped = build_text_array(
        words.data[keep_mask],
        sizes_to_offsets(row_sums(keep_mask, words.byte_offsets, np.int32)),
    )
    return {
        "text": pc.if_else(texts.is_valid(), deduped, None),
        "n_words": words.counts,
        "n_removed": row_sums(is_removed, words.offsets, np.int64),
    }
