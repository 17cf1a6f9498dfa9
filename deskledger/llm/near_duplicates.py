"""Near-duplicate document clustering: ProbMinHash signatures, LSH banding, exact verification and connected components.

Two texts share an edge if their signatures match in a band and their exact similarity meets the threshold. A cluster
is a connected component of that graph. Buckets are never capped or expanded into pairs:

1. Texts with identical shingles are collapsed into one node.
2. Each node is assigned to the cell of the minimum node across its buckets and compared with that cell's probes: all
   of a small cell, or one block of a large one. This connects nearly all duplicates in linear time.
3. A bucket whose nodes are now in one cluster is resolved. The remaining buckets are regrouped into cells, and every
   node outside a cell's largest cluster is a probe, so every pair that could still merge two clusters is compared.
4. Before that comparison, large cells are pruned of texts that overlap too little with all other clusters combined
   to meet the threshold, so a large group that only shares boilerplate also takes linear time.

Cells are split into tiles of two bounded-size blocks. Each task compares a tile's texts in memory and emits only
the edges that merge two clusters, so it never emits more edges than it has input texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    inline,
    isnull,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from deskledger.llm.arrays import combine_hashes, list_array, mix64, row_sums
from deskledger.llm.documents import (
    DOCUMENT_KEY,
    join_document_results,
    select_keyed_text,
    make_text_udf,
    unique_column_name,
    with_struct_fields,
)
from deskledger.llm.probminhash import Shingles
from deskledger.llm.texts import byte_sizes, slice_by_size
from deskledger.operators.linking import link_to_component_roots
from deskledger.operators.relational import join_on_keys
from deskledger.scratch import ScratchSpace, materialize

_CONTENT_HASH_COLUMNS = ("content_low", "content_high")
_TEXTS_PER_BLOCK = 600

# Above this many blocks, replicating a cell's texts to all its tiles costs more than shuffling their shingles once.
_LARGE_CELL_BLOCKS = 3


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Parameters for near-duplicate detection.

    With 32 bands of 5 registers, the false negative rate is 3 in a million at similarity 0.8, and lower above that.
    `block_words` bounds memory per task and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 5
    block_words: int = 300_000

    def shingles(self, texts: pa.Array) -> Shingles:
        return Shingles.of(pc.utf8_lower(texts), self.shingle_words)

    def sign(self, texts: pa.Array) -> dict[str, object]:
        """Compute each text's fingerprint, shingle count and LSH bucket for each band."""
        shingles = self.shingles(texts)
        signatures = shingles.signatures(self.bands * self.band_registers)
        buckets = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for registers in np.split(signatures, self.band_registers, axis=1):
            buckets = combine_hashes(buckets, registers)
        return {
            **{
                name: half.view(np.int64)
                for name, half in zip(_CONTENT_HASH_COLUMNS, shingles.fingerprints())
            },
            "size": row_sums(shingles.weights, shingles.offsets),
            "buckets": list_array(
                np.arange(len(texts) + 1) * self.bands,
                buckets.reshape(-1).view(np.int64),
            ),
        }

    def weigh(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return each text's shingles with their normalized weights."""
        shingles = self.shingles(texts)
        entries = pa.record_batch(
            {"shingle": shingles.hashes.view(np.int64), "share": shingles.shares()}
        )
        return {"shingles": list_array(shingles.offsets, entries.to_struct_array())}

    def link(self, tile: pa.Table) -> pa.Table:
        """Compare a tile's probes (`leads`) with its differently labelled texts and return edges between matching labels."""
        texts = tile["text"].combine_chunks()
        labels = tile["label"].to_numpy().copy()
        shingles = Shingles.joined(
            [self.shingles(texts[chunk]) for chunk in slice_by_size(byte_sizes(texts))]
        )
        buckets = (
            tile["buckets"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(tile), self.bands)
        )
        probes = np.flatnonzero(tile["leads"].to_numpy())
        edges = []
        for probe, bounds in zip(probes, shingles.similarity_bounds(probes)):
            candidates = np.flatnonzero(
                (bounds >= self.threshold - 1e-3) & (labels != labels[probe])
            )
            candidates = candidates[(buckets[candidates] == buckets[probe]).any(axis=1)]
            while len(candidates):
                candidate = candidates[0]
                candidates = candidates[1:]
                if shingles.similarity(probe, candidate) >= self.threshold - 1e-9:
                    low, high = sorted((labels[probe], labels[candidate]))
                    edges.append((high, low))
                    labels[labels == high] = low
                    candidates = candidates[labels[candidates] != low]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["high", "low"]
        )


def cluster_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id` (the cluster's minimum id), `class_size` and `kept` for each row of `docs`.

    Matching is case-insensitive. `kept` marks the single document with the minimum id in each cluster.
    Null, empty and blank texts are duplicates of each other. Rows with the same id and text are treated as one
    document: each produces an output row and counts towards `class_size`, and all get the same result.
    """
    return _assign_clusters(docs, config).drop("variant")


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return one unchanged row of `docs` per cluster. Ties between rows with the same id and text break arbitrarily."""
    clusters = _assign_clusters(docs, config)
    keep_col = unique_column_name(docs.columns, "stays")
    duplicates = (
        clusters.filter("NOT kept").select(*DOCUMENT_KEY, "class_id").distinct()
    )
    retained = (
        join_document_results(
            docs,
            duplicates,
            lambda duplicate: struct(duplicate.isNull().alias(keep_col)),
        )
        .filter(col(keep_col))
        .drop(keep_col)
    )
    repeated_keys = (
        clusters.filter("kept AND class_size > 1")
        .groupBy(*DOCUMENT_KEY)
        .count()
        .filter("count > 1")
    )
    return (
        retained
        if repeated_keys.isEmpty()
        else retained.dropDuplicates(["doc_id", "text"])
    )


def _assign_clusters(docs: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    signature_udf = make_text_udf(
        config.sign,
        "content_low long, content_high long, size long, buckets array<long>",
    )
    texts = select_keyed_text(docs).withColumn("text", make_valid_utf8("text"))
    with ScratchSpace(docs.sparkSession, "near-duplicates") as scratch:
        signatures = scratch.table(
            with_struct_fields(texts, signature_udf("text")).drop("text")
        )
        sort_key = struct(isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
        content_aggs = (
            F.min(sort_key).alias("first"),
            count("*").alias("copies"),
            first("size"),
            first("buckets"),
        )
        distinct_contents = (
            signatures.groupBy(*_CONTENT_HASH_COLUMNS)
            .agg(*content_aggs)
            .toDF(*_CONTENT_HASH_COLUMNS, "first", "copies", "size", "buckets")
        )
        nodes = scratch.table(
            distinct_contents.withColumn("node", monotonically_increasing_id())
        )

        edges = _find_duplicate_edges(nodes, texts, config, scratch)
        labelled = scratch.table(
            _with_component_labels(nodes, edges).select(
                *_CONTENT_HASH_COLUMNS, "first", "copies", "label"
            )
        )
        clusters = labelled.groupBy("label").agg(
            F.min("first").alias("keeper"), F.sum("copies").alias("class_size")
        )
        clusters_by_content = join_on_keys(labelled, clusters, ["label"]).select(
            *_CONTENT_HASH_COLUMNS, "keeper", "class_size"
        )
        assignments = join_on_keys(
            signatures, clusters_by_content, _CONTENT_HASH_COLUMNS
        ).select(
            *DOCUMENT_KEY,
            col("keeper.doc_id").alias("class_id"),
            "class_size",
            (sort_key == col("keeper")).alias("kept"),
        )
        return materialize(assignments, "near-duplicate-classes")


def _find_duplicate_edges(
    nodes: DataFrame,
    texts: DataFrame,
    config: NearDuplicateConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return an edge from each node with near duplicates to the minimum node of its cluster."""
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    members = scratch.table(
        join_on_keys(entries, _mixed_buckets(entries, "node"), ["bucket"])
    )
    cost = expr(
        f"least(greatest(size / {config.block_words}, 1 / {_TEXTS_PER_BLOCK}), 1) AS cost"
    )
    candidate_nodes = join_on_keys(
        nodes, members.groupBy("node").agg(F.min("cell").alias("home")), ["node"]
    )
    candidate_docs = candidate_nodes.select(
        "first.doc_id", "first.variant", "node", "home", "buckets", cost
    )
    with_text = join_on_keys(texts, candidate_docs.hint("shuffle_hash"), DOCUMENT_KEY)
    candidates = scratch.table(with_text.drop(*DOCUMENT_KEY).dropDuplicates(["node"]))

    def compare_within_cells(cells: DataFrame) -> DataFrame:
        tiles = _replicate_to_tiles(cells, candidates.select("node", "text", "buckets"))
        by_tile = tiles.groupBy("cell", "row", "column")
        return by_tile.applyInArrow(
            lambda tile: config.link(tile), "high long, low long"
        )

    edges = link_to_component_roots(
        compare_within_cells(scratch.table(_build_initial_cells(candidates))), scratch
    )
    unresolved_cells = scratch.table(
        _build_unresolved_cells(
            _with_component_labels(members.drop("cell"), edges), candidates
        )
    )
    additional_edges = compare_within_cells(
        _prune_unmatchable_texts(unresolved_cells, candidates, config, scratch)
    )
    return link_to_component_roots(edges.union(additional_edges), scratch)


def _with_component_labels(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `label`, the minimum node in each row's connected component."""
    joined = join_on_keys(df, edges.toDF("node", "label"), ["node"], "left")
    return joined.withColumn("label", coalesce("label", "node"))


def _mixed_buckets(entries: DataFrame, id_col: str) -> DataFrame:
    """Return buckets with more than one distinct value of `id_col`, using the minimum as their `cell`."""
    id_ranges = entries.groupBy("bucket").agg(
        F.min(id_col).alias("cell"), F.max(id_col).alias("greatest")
    )
    return id_ranges.filter("cell < greatest").drop("greatest").hint("shuffle_hash")


def _build_initial_cells(candidates: DataFrame) -> DataFrame:
    """Return first-pass cell assignments: `cell`, `node`, `label`, `cost` (a fraction of a block) and a `probes` flag."""
    members = candidates.selectExpr("home AS cell", "node", "node AS label", "cost")
    with_block_counts = join_on_keys(
        members,
        members.groupBy("cell").agg(ceil(F.sum("cost")).alias("blocks")),
        ["cell"],
    )
    is_sampled = _hash_to_block("node", col("blocks"), seed=1) == 0
    return with_block_counts.select(
        *members.columns, (expr("node = cell") | is_sampled).alias("probes")
    )


def _build_unresolved_cells(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Like `_build_initial_cells`, for buckets spanning several clusters. Nodes outside a cell's largest cluster probe."""
    unresolved_members = (
        join_on_keys(members, _mixed_buckets(members, "label"), ["bucket"])
        .drop("bucket")
        .distinct()
    )
    cluster_sizes = unresolved_members.groupBy("cell", "label").count()
    largest_clusters = cluster_sizes.groupBy("cell").agg(
        F.max(struct("count", "label"))["label"].alias("largest")
    )
    with_cost = join_on_keys(
        join_on_keys(unresolved_members, largest_clusters, ["cell"]),
        candidates.select("node", "cost"),
        ["node"],
    )
    return with_cost.selectExpr(
        "cell", "node", "label", "cost", "label != largest AS probes"
    )


def _prune_unmatchable_texts(
    cells: DataFrame,
    candidates: DataFrame,
    config: NearDuplicateConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Remove texts from large cells if they cannot match any text from another cluster in those cells.

    Similarity is bounded above by the fraction of a text's weight that comes from shared shingles.
    """
    large_cells = (
        cells.groupBy("cell")
        .agg(expr(f"sum(cost) > {_LARGE_CELL_BLOCKS} AS is_large"))
        .filter("is_large")
    )
    if large_cells.isEmpty():
        return cells
    flagged = join_on_keys(cells, large_cells, ["cell"], "left")
    large_cell_nodes = flagged.filter("is_large").select("node", "label").distinct()
    texts = scratch.table(
        join_on_keys(
            candidates.select("node", "text"),
            large_cell_nodes.hint("shuffle_hash"),
            ["node"],
        )
    )
    weights_udf = make_text_udf(
        config.weigh, "shingles array<struct<shingle long, share double>>"
    )
    shingles = texts.select("node", "label", inline(weights_udf("text")["shingles"]))
    shingle_flags = shingles.groupBy("shingle").agg(
        expr("min(label) < max(label) AS crosses")
    )
    cross_cluster_shingles = join_on_keys(
        shingles, scratch.table(shingle_flags.filter("crosses")), ["shingle"]
    )
    threshold_flags = cross_cluster_shingles.groupBy("node").agg(
        (F.sum("share") >= config.threshold - 1e-6).alias("reaches")
    )
    pruned = join_on_keys(flagged, threshold_flags, ["node"], "left").filter(
        "is_large IS NULL OR reaches"
    )
    return scratch.table(pruned.select(*cells.columns))


def _replicate_to_tiles(cells: DataFrame, texts: DataFrame) -> DataFrame:
    """Replicate each member's text to its tiles. Probes fill a cell's first blocks, each paired with all later blocks.

    There is always a final, possibly empty, block so that probes are compared even in a cell with no other members.
    """
    block_counts = cells.groupBy("cell").agg(
        expr("ceil(sum(IF(probes, cost, 0))) AS n_rows"),
        expr("greatest(ceil(sum(IF(probes, 0, cost))), 1) AS n_others"),
    )
    n_probe_blocks = col("n_rows")
    n_other_blocks = col("n_others")
    block = col("block")
    block_expr = when(col("probes"), _hash_to_block("node", n_probe_blocks)).otherwise(
        n_probe_blocks + _hash_to_block("node", n_other_blocks)
    )
    with_block = join_on_keys(
        cells, block_counts.filter(n_probe_blocks > 0), ["cell"]
    ).withColumn("block", block_expr)
    paired_blocks = sequence(
        lit(0), n_probe_blocks - 1 + when(col("probes"), n_other_blocks).otherwise(0)
    )
    replicated = join_on_keys(
        texts, with_block.hint("shuffle_hash"), ["node"]
    ).withColumn("partner", explode(paired_blocks))
    return replicated.filter(block != col("partner")).select(
        "cell",
        least(block, "partner").alias("row"),
        greatest(block, "partner").alias("column"),
        (block < col("partner")).alias("leads"),
        "label",
        "buckets",
        "text",
    )


def _hash_to_block(node_col: str, n_blocks: Column, seed: int = 0) -> Column:
    return pmod(xxhash64(lit(seed), node_col), n_blocks)
