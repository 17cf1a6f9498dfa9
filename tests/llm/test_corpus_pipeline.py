"""End-to-end pipeline tests on a small synthetic corpus with known edge cases. The password in it is fake."""

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

import corpus_pipeline
from deskledger.scratch import materialize
from tests.helpers import make_df
from tests.llm.corpus import (
    collect_by_id,
    has_own_columns,
    generate_text,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = generate_text("footer", 12)


def make_synthetic_corpus():
    texts = {
        doc_id: generate_text(doc_id, 150, ["aa", "bb"][doc_id % 2])
        for doc_id in range(60)
    }
    texts |= {
        100: None,
        102: "これは別の文字で書かれた文章です",
        104: texts[0],
        106: f"{texts[2]} one more thing",
        108: f"{generate_text(108, 50)}\n{FOOTER}",
        110: f"{generate_text(110, 50)}\n{FOOTER}!",
        112: f"{generate_text(112, 50)} password=hunter22",
        114: "",
        116: generate_text(116, 100_000),
    }
    labels = {doc_id: ["aa", "bb"][doc_id % 2] for doc_id in texts} | {
        4: None,
        102: None,
    }
    rows = [
        (doc_id, text, labels[doc_id], None, len(text) if text else None)
        for doc_id, text in texts.items()
    ]
    return [*rows, rows[5], (None, generate_text("no id", 50), "aa", "host", None)]


def test_each_stage_transforms_documents_and_preserves_schema(spark):
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, make_synthetic_corpus())
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(
            ["rejected", "n_lines", "n_redacted", "n_tokens", "stays"], lit("own")
        )
    )
    input_dtypes, dropped_ids = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = collect_by_id(docs_df)
        docs_df = materialize(stage(spark, docs_df, ""), "stage")
        dropped_ids.append(input_docs.keys() - collect_by_id(docs_df).keys())
        assert docs_df.dtypes == input_dtypes
    output_docs = collect_by_id(docs_df)
    assert dropped_ids == [{100, 102, 114}, {104}, {106}, set()]
    assert docs_df.count() == len(output_docs) and output_docs[116][
        "text"
    ] == generate_text(116, 100_000)
    assert output_docs[108]["text"].endswith(FOOTER) and output_docs[110][
        "text"
    ] == generate_text(110, 50)
    assert output_docs[112]["text"].endswith("password=[SECRET]")
    assert all(
        row["n_chars"] == len(row["text"]) and has_own_columns(row)
        for row in output_docs.values()
    )
    assert (
        collect_by_id(corpus_pipeline.pack(spark, docs_df, "")).keys()
        == output_docs.keys()
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    pq.write_table(
        make_df(spark, DOCUMENT_SCHEMA, []).toArrow(), tmp_path / "documents.parquet"
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and "batch_id" in packed_df.columns
