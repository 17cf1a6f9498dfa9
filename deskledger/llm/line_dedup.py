"""Exact and fuzzy line-level deduplication using only DataFrame operations.

Near duplicates are found with the partition-based similarity join of Li et al., "Pass-Join" (2011). Each line is
indexed by `max_edits + 1` segments. The edits cannot affect every segment, so a near duplicate contains at least one
unchanged at a similar offset, and only needs to probe the substrings compatible with its length. Candidate pairs
are verified by `edit_distance`.

Templated lines share segments without being near duplicates, which can heavily skew the buckets. An oversized bucket
is not expanded into pairs. Its lines are compared with its first line, which resolves large groups of true
duplicates. For the remaining lines, the shared segment is removed and the remainder is segmented again, over the
range where the bucket's lines differ, until the buckets are small.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    inline,
    length,
    lit,
    percentile_approx,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from deskledger.llm.documents import (
    DOCUMENT_KEY,
    WORD_CHAR_PATTERN,
    join_document_results,
    select_keyed_text,
    let,
)
from deskledger.llm.edit_distance import (
    common_start,
    passes_sketch_filter,
    trigram_sketch,
    within_edit_distance,
)
from deskledger.operators.relational import join_on_keys
from deskledger.scratch import ScratchSpace, materialize

_LINE_POSITION_SQL = "struct(doc_id IS NULL AS unnamed, doc_id, variant, line_no)"
_NO_AFFIXES = ("0 AS head", "0 AS tail")

# A sketch costs about as much as one edit distance check, so it only pays off for lines with several candidates.
_SKETCH_MIN_BUCKET_SIZE = 5


def remove_duplicate_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_near_chars: int = 20,
    max_bucket: int = 2048,
) -> DataFrame:
    """Remove lines from `text` that are exact or near duplicates of an earlier line in the corpus.

    Lines are split on line feeds and ordered by `doc_id`, then by position in the text. Two lines of at least
    `min_near_chars` code points are near duplicates if they are within `max_edits` edits. Lines are compared against
    the input, so the earlier line may itself be removed. Lines with no words are always kept and are not counted.
    Adds `n_lines`, `n_exact_removed` and `n_near_removed`.

    Null text stays null, and a text with all lines removed becomes empty. Rows with the same id and text are treated
    as one document and get the same result. `max_bucket` limits comparisons per probe and does not affect the result.
    """
    if min_near_chars <= max_edits:
        raise ValueError(
            "A line needs more than max_edits characters to be cut into segments"
        )
    texts = select_keyed_text(docs)
    scheme = _SegmentScheme(max_edits)
    with ScratchSpace(docs.sparkSession, "lines") as scratch:
        first_occurrences = scratch.table(
            _find_first_occurrences(texts, scheme, min_near_chars)
        )
        entries = scheme.cut_out(
            _with_line_text(
                scratch.table(_find_shared_keys(first_occurrences, scheme)), texts
            )
        )
        near_duplicates = _find_near_duplicate_lines(
            entries, scheme, max_bucket, scratch
        ).selectExpr("place.*", "true AS near")
        flagged = first_occurrences.selectExpr(
            *DOCUMENT_KEY, "line_no", "false AS near"
        ).unionByName(near_duplicates.drop("unnamed"))
        line_no_sets = (
            collect_set(when(col("near") == flag, col("line_no")))
            for flag in (False, True)
        )
        doc_results = materialize(
            flagged.groupBy(*DOCUMENT_KEY)
            .agg(*line_no_sets)
            .toDF(*DOCUMENT_KEY, "firsts", "near"),
            "kept-lines",
        )
    return join_document_results(
        docs,
        doc_results,
        lambda result: let(
            split("text", "\n"), lambda lines: _rebuild_text(lines, result)
        ),
    )


class _SegmentCandidate(NamedTuple):
    """A substring that may match `segment` of a line `shorter_by` characters shorter, offset by `shift`."""

    shorter_by: int | str
    segment: int | str
    shift: int | str


class _SegmentScheme:
    """Defines the index and probe substrings of the `rest` column. Each candidate substring has a fixed `slot`.

    A near duplicate has some unchanged segment i with at most i edits before it and at most `max_edits - i` after it,
    which bounds its shift on both sides. The first `max_edits + 1` slots are the text's own segments.
    They split the text evenly, except that the first also includes its `head` and the last its `tail`.
    """

    def __init__(self, max_edits: int):
        self.max_edits = max_edits
        candidates = [
            _SegmentCandidate(shorter_by, segment, shift)
            for shorter_by in range(-max_edits, max_edits + 1)
            for segment in range(max_edits + 1)
            for shift in range(-segment, segment + 1)
            if abs(shorter_by - shift) <= max_edits - segment
        ]
        self._cuts = sorted(
            candidates,
            key=lambda candidate: (abs(candidate.shorter_by), abs(candidate.shift)),
        )

    def with_keys(self, df: DataFrame) -> DataFrame:
        """Replace `key` with child `keys`, one per slot: null if `rest` is too short or an earlier slot is identical."""
        step_columns = {
            candidate.shorter_by: f"step_{candidate.shorter_by + self.max_edits}"
            for candidate in self._cuts
        }

        def build_key_sql(slot: int, candidate: _SegmentCandidate) -> str:
            step = step_columns[candidate.shorter_by]
            earlier_matches = (
                other
                for other in self._cuts[:slot]
                if (other.segment, other.shift) == (candidate.segment, candidate.shift)
            )
            is_new = " AND ".join(
                [
                    f"{step} > 0",
                    *(
                        f"{step} != {step_columns[other.shorter_by]}"
                        for other in earlier_matches
                    ),
                ]
            )
            return f"IF({is_new}, xxhash64(key, {candidate.segment}, {step}, substr(rest, {self._extent(candidate, step)})), NULL)"

        with_size = df.withColumn("size", coalesce(length("rest"), lit(0)))
        with_steps = with_size.selectExpr(
            "*",
            *(
                f"{self._step(shorter_by)} AS {name}"
                for shorter_by, name in step_columns.items()
            ),
        )
        keys_sql = ", ".join(
            build_key_sql(slot, candidate) for slot, candidate in enumerate(self._cuts)
        )
        return with_steps.selectExpr(
            *df.drop("key").columns, f"array({keys_sql}) AS keys"
        )

    def cut_out(self, entries: DataFrame) -> DataFrame:
        """Remove the substring for each entry's `slot` from `rest`. Only a line's own segments stay `indexed`."""
        candidates_sql = ", ".join(
            f"array{tuple(candidate)}" for candidate in self._cuts
        )
        candidate = _SegmentCandidate("cut[0]", "cut[1]", "cut[2]")
        with_candidate = entries.selectExpr(
            "*", f"array({candidates_sql})[slot] AS cut", "length(rest) AS size"
        )
        rest_sql = f"overlay(rest, '', {self._extent(candidate, self._step(candidate.shorter_by))}) AS rest"
        indexed_sql = f"indexed AND slot <= {self.max_edits} AS indexed"
        return with_candidate.selectExpr(
            "key", "place", "line", rest_sql, indexed_sql, "probing"
        ).filter("indexed OR probing")

    def _step(self, shorter_by: int | str) -> str:
        """Return SQL for the non-final segment length, rounded down for long texts so similar lengths share most keys."""
        length_sql = f"CAST((size - head - tail - ({shorter_by})) div {self.max_edits + 1} AS int)"
        return f"IF({length_sql} < 16, {length_sql}, {length_sql} & -8)"

    def _extent(self, candidate: _SegmentCandidate, step: str) -> str:
        """Return the SQL position and length arguments for a candidate substring."""
        start = f"IF({candidate.segment} = 0, 0, head + {candidate.segment} * {step})"
        end = f"IF({candidate.segment} = {self.max_edits}, size - ({candidate.shorter_by}), head + ({candidate.segment} + 1) * {step})"
        return f"{start} + ({candidate.shift} + 1), {end} - {start}"


def _find_first_occurrences(
    texts: DataFrame, scheme: _SegmentScheme, min_near_chars: int
) -> DataFrame:
    """Return each distinct line's first position and keys. Lines are grouped by a 128-bit hash rather than by text."""
    lines = texts.selectExpr(
        *DOCUMENT_KEY, "posexplode(split(text, '\\n')) AS (line_no, line)"
    )
    nonblank_lines = lines.filter(col("line").rlike(WORD_CHAR_PATTERN)).selectExpr(
        f"{_LINE_POSITION_SQL} AS place",
        "xxhash64(line) AS low",
        "xxhash64(1, line) AS high",
        f"IF(length(left(line, {min_near_chars})) = {min_near_chars}, line, '') AS rest",
        "0L AS key",
        *_NO_AFFIXES,
    )
    first_occurrences = (
        scheme.with_keys(nonblank_lines)
        .groupBy("low", "high")
        .agg(F.min(struct("place", "keys")).alias("first"))
    )
    return first_occurrences.select("first.place.*", "first.keys").drop("unnamed")


def _find_shared_keys(
    first_occurrences: DataFrame, scheme: _SegmentScheme
) -> DataFrame:
    """Return each line's keys that index one line and are probed by another. Most lines have none."""
    keys = first_occurrences.selectExpr(
        *DOCUMENT_KEY, "line_no", "posexplode(keys) AS (slot, key)"
    ).filter("key IS NOT NULL")
    key_flags = keys.groupBy("key").agg(
        expr(f"count(*) > 1 AND min(slot) <= {scheme.max_edits} AS meets")
    )
    return join_on_keys(
        keys,
        key_flags.filter("meets").select("key").hint("shuffle_hash"),
        ["key"],
        "left_semi",
    )


def _with_line_text(shared_keys: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the text of lines that share a key, splitting each document only once."""
    keys_by_doc = shared_keys.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct("line_no", "slot", "key")).alias("wanted")
    )

    def attach_lines(lines: Column) -> Column:
        return transform(
            "wanted", lambda entry: entry.withField("line", lines[entry["line_no"]])
        )

    joined = join_on_keys(texts, keys_by_doc.hint("shuffle_hash"), DOCUMENT_KEY)
    exploded = joined.select(
        *DOCUMENT_KEY, inline(let(split("text", "\n"), attach_lines))
    )
    entries = exploded.selectExpr(
        "key", "slot", f"{_LINE_POSITION_SQL} AS place", "line"
    ).distinct()
    return entries.selectExpr(
        "*", "line AS rest", "true AS indexed", "true AS probing", *_NO_AFFIXES
    )


def _find_near_duplicate_lines(
    entries: DataFrame, scheme: _SegmentScheme, max_bucket: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the position (`place`) of each near duplicate of an earlier line. Positions may repeat.

    Each entry has a bucket `key`, a `line` and its `place`, the remainder (`rest`) after removing the segments hashed
    into the key, and flags for whether the line is `indexed` under the key, is `probing` it, or both.
    """
    is_near_duplicate = (
        expr("key = other_key")
        & passes_sketch_filter(col("sketch"), col("other_sketch"), scheme.max_edits)
        & expr("place > other_place")
        & within_edit_distance(col("line"), col("other_line"), scheme.max_edits)
    )
    is_oversized = expr(
        f"count(*) > {max_bucket} AND min(length(rest)) > {scheme.max_edits} AS crowded"
    )
    bucket_aggs = (
        is_oversized,
        count("*").alias("n_indexed"),
        F.min("place").alias("first"),
    )
    sketch = when(
        (col("n_indexed") >= _SKETCH_MIN_BUCKET_SIZE) & ~col("crowded"),
        trigram_sketch(col("rest")),
    )
    match_dfs = []
    while True:
        staged_entries = scratch.table(entries)
        bucket_stats = staged_entries.filter("indexed").groupBy("key").agg(*bucket_aggs)
        entries = scratch.table(
            join_on_keys(staged_entries, bucket_stats, ["key"]).withColumn(
                "sketch", sketch
            )
        )
        scratch.release(staged_entries)

        probes = entries.filter("probing AND place > first")
        candidates = entries.filter("indexed AND (place = first OR NOT crowded)")
        matches = probes.join(
            candidates.toDF(*(f"other_{name}" for name in candidates.columns)),
            is_near_duplicate,
            "left_semi",
        )
        match_dfs.append(scratch.table(matches.select("place")))

        unresolved = probes.filter("crowded").join(
            match_dfs[-1].distinct(), "place", "left_anti"
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.union, match_dfs)
        indexed = join_on_keys(
            entries.filter("indexed"),
            unresolved.select("key").distinct(),
            ["key"],
            "left_semi",
        )
        remaining = unresolved.withColumn("indexed", lit(False)).unionByName(
            indexed.withColumn("probing", lit(False))
        )
        with_affixes = join_on_keys(
            remaining,
            scratch.table(_find_common_affixes(indexed, scheme.max_edits)),
            ["key"],
        )
        slots = scheme.with_keys(with_affixes).selectExpr(
            "*", "posexplode(keys) AS (slot, key)"
        )
        entries = scheme.cut_out(slots.filter("key IS NOT NULL"))


def _find_common_affixes(indexed: DataFrame, max_edits: int) -> DataFrame:
    """Return the prefix (`head`) and suffix (`tail`) lengths that 90% of each bucket's lines share with its first line.

    Both are capped to leave room for segments. Without them, most new segments of a template with one variable
    field would produce buckets as large as the previous one.
    """
    paired = join_on_keys(
        indexed,
        indexed.filter("place = first").selectExpr("key", "rest AS model"),
        ["key"],
    )
    pairs = array("rest", "model"), array(reverse("rest"), reverse("model"))
    affix_lengths = (
        percentile_approx(let(pair, common_start), 0.1, 100) for pair in pairs
    )
    bucket_stats = paired.groupBy("key").agg(
        F.min(length("rest")) - (max_edits + 1), *affix_lengths
    )
    return bucket_stats.toDF("key", "room", "start", "end").selectExpr(
        "key",
        "least(start, room) AS head",
        "least(end, room - least(start, room)) AS tail",
    )


def _rebuild_text(lines: Column, doc_result: Column) -> Column:
    first_occurrences, near_duplicates = (
        coalesce(doc_result[name], array()) for name in ("firsts", "near")
    )
    blank_line_nos_expr = array_compact(
        transform(
            lines, lambda line, line_no: when(~line.rlike(WORD_CHAR_PATTERN), line_no)
        )
    )

    def build_result(blank_line_nos: Column) -> Column:
        retained_line_nos = sort_array(
            concat(blank_line_nos, array_except(first_occurrences, near_duplicates))
        )
        n_lines = coalesce(array_size(lines) - array_size(blank_line_nos), lit(0)).cast(
            "long"
        )
        return struct(
            array_join(
                transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
            ).alias("text"),
            n_lines.alias("n_lines"),
            (n_lines - size(first_occurrences)).alias("n_exact_removed"),
            size(near_duplicates).cast("long").alias("n_near_removed"),
        )

    return let(blank_line_nos_expr, build_result)
