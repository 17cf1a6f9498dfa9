"""Test bit-parallel edit distance against Spark's levenshtein, and line deduplication against an all-pairs reference."""

import random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, levenshtein, lit, md5

from deskledger.llm.edit_distance import within_edit_distance
from deskledger.llm.line_dedup import remove_duplicate_lines
from tests.helpers import to_multiset, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    has_own_columns,
    collect_dicts,
    generate_text,
    find_python_plan_nodes,
    record_scratch_tables,
    with_conflicting_columns,
    words_of,
)


def apply_random_edits(text, n_edits, rng, alphabet="abé😀"):
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def reference_line_dedup(rows, max_edits, min_near_chars=20):
    distinct_lines = list(
        dict.fromkeys(
            line
            for _, text in rows
            for line in (text or "").split("\n")
            if words_of(line)
        )
    )
    near_duplicates_sql = f"""
        SELECT a.line FROM lines a, lines b
        WHERE b.place < a.place AND least(length(a.line), length(b.line)) >= {min_near_chars}
          AND CASE WHEN abs(length(a.line) - length(b.line)) <= {max_edits}
                   THEN levenshtein(translate(a.line, 'é😀', '<>'), translate(b.line, 'é😀', '<>')) <= {max_edits} END"""
    lines = duckdb.from_arrow(
        pa.table({"place": range(len(distinct_lines)), "line": distinct_lines})
    )
    near_duplicates = {
        line for (line,) in lines.query("lines", near_duplicates_sql).fetchall()
    }
    seen = set()
    for doc_id, text in rows:
        retained_lines, statuses = [], []
        for line in (text or "").split("\n"):
            status = (
                "exact"
                if line in seen
                else "near" if line in near_duplicates else "new"
            )
            statuses.append(status if words_of(line) else "blank")
            seen.add(line)
            retained_lines += [line] * (statuses[-1] in ("blank", "new"))
        counts = (
            len(statuses) - statuses.count("blank"),
            statuses.count("exact"),
            statuses.count("near"),
        )
        yield doc_id, text and "\n".join(retained_lines), *counts


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5, 20])
def test_banded_edit_distance_matches_spark_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    texts = [
        "".join(
            rng.choices("abé😀"[: rng.randint(1, 4)], k=rng.choice([0, 1, 3, 9, 90]))
        )
        for _ in range(1500)
    ]
    edited_texts = [
        apply_random_edits(text, rng.randint(0, 2 * max_edits + 2), rng)
        for text in texts
    ]
    is_within_distance = within_edit_distance(col("a"), col("b"), max_edits).alias(
        "ours"
    )
    comparison_df = make_df(
        spark, "a string, b string", zip(texts, edited_texts)
    ).select(is_within_distance, levenshtein("a", "b") <= max_edits)
    assert set(to_multiset(comparison_df)) == {(True, True), (False, False)}


@pytest.mark.parametrize(("max_edits", "max_bucket"), [(2, 256), (3, 256), (2, 12)])
def test_line_dedup_matches_all_pairs_reference(spark, max_edits, max_bucket):
    rng = random.Random(max_bucket)
    originals = [
        generate_text(size, 60)[:size]
        for size in [*range(17, 24), *range(44, 52), *range(69, 75), 96, 200]
    ]
    lines = [
        apply_random_edits(line, rng.randint(0, 5), rng)
        for line in originals
        for _ in range(10)
    ]
    lines += [f"Posted under the number {rng.getrandbits(36):012o}" for _ in range(120)]
    lines += [apply_random_edits(line, 2, rng, "01") for line in lines[-30:]] + [
        "",
        " \t",
        "ok",
        "ok\r",
    ] * 3
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]
    rows = list(enumerate([*texts, texts[0], *EDGE_CASE_TEXTS]))
    deduped_df = remove_duplicate_lines(
        make_documents(spark, rows), max_edits, max_bucket=max_bucket
    )
    assert to_multiset(deduped_df) == to_multiset(reference_line_dedup(rows, max_edits))


def test_handles_edge_cases_and_long_lines_without_python_udfs(spark, monkeypatch):
    scratch_tables = record_scratch_tables(monkeypatch)
    long_line = generate_text(0, 40_000)
    multiline_text = "\n".join(f"line {i % 9000}" for i in range(30_000))
    rows = [
        (None, "shared\nnameless"),
        *[(2, "shared\nown")] * 2,
        (2, "same id"),
        (3, long_line),
        (4, f"x{long_line}y"),
    ]
    deduped_df = remove_duplicate_lines(
        with_conflicting_columns(make_documents(spark, [*rows, (5, multiline_text)]))
    )
    actual = collect_dicts(deduped_df)
    expected = [
        (None, "nameless"),
        *rows[1:5],
        (4, ""),
        (5, "\n".join(multiline_text.split("\n")[:9000])),
    ]
    assert to_multiset([(row["doc_id"], row["text"]) for row in actual]) == to_multiset(
        expected
    ) and all(map(has_own_columns, actual))
    assert (
        scratch_tables
        and not find_python_plan_nodes(deduped_df)
        and not any(find_python_plan_nodes(df) for df, _ in scratch_tables)
    )


def test_long_template_with_one_variable_field_needs_one_extra_split_pass(
    spark, monkeypatch
):
    scratch_tables = record_scratch_tables(monkeypatch)
    line = concat(
        lit(generate_text(0, 20)),
        md5(col("id").cast("string")),
        lit(generate_text(1, 40)),
    )
    docs_df = spark.range(5000).select(col("id").alias("doc_id"), line.alias("text"))
    assert remove_duplicate_lines(docs_df).filter("n_near_removed > 0").isEmpty()
    assert sum("sketch" in df.columns for df, _ in scratch_tables) == 2


def test_empty_table(spark):
    assert remove_duplicate_lines(make_documents(spark, [])).isEmpty()
