"""Synthetic documents and helpers for testing the training-data operators."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from deskledger.scratch import ScratchSpace
from tests.helpers import make_df

# Synthetic languages, each with its own set of syllables.
SYLLABLES = {
    "aa": "ka lo mi tu ra ne so vi".split(),
    "bb": "sch ung ei ber keit ü st ach".split(),
    "cc": "eau é oi qu elle ç aux ier".split(),
    "dd": "да ни ко ла ре му ще зы".split(),
}

EDGE_CASE_TEXTS = [None, "", " \t\r\n\x0b\x0c", "\n\n", "one", "12 !?"]
EDGE_CASE_TEXTS += ["a\u00a0b\u2003c\x1fd\x85e", "😀 é\u0301 中文 \x00 end\r\n"]

# Names that could collide with the operators' intermediate columns.
CONFLICTING_NAMES = [
    "key",
    "variant",
    "result",
    "fields",
    "row",
    "line",
    "bucket",
    "size",
    "_partner_0",
    "odd.name",
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words, language="aa"):
    rng = random.Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_documents(spark, texts):
    """Create a three-partition DataFrame from (id, text) pairs or plain texts, which use their index as the id."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, "doc_id long, text string", rows).repartition(3)


def with_conflicting_columns(df):
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_NAMES})


def has_own_columns(record):
    return all(record[name] == f"own {name}" for name in CONFLICTING_NAMES)


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_by_id(df):
    return {record["doc_id"]: record for record in collect_dicts(df)}


def find_python_plan_nodes(df):
    """Return the names of the physical plan nodes that run Python on the executors."""
    return re.findall(
        r"\w*(?:EvalPython|InPandas|InArrow)\w*",
        df._jdf.queryExecution().executedPlan().toString(),
    )


def record_scratch_tables(monkeypatch):
    """Patch `ScratchSpace.table` and return a list that records each write's source DataFrame and row count."""
    writes, original_write = [], ScratchSpace.table

    def write_and_record(self, df, *args):
        scratch_df = original_write(self, df, *args)
        writes.append(
            (
                df,
                sum(
                    pq.read_metadata(file).num_rows for file in scratch_df.inputFiles()
                ),
            )
        )
        return scratch_df

    monkeypatch.setattr(ScratchSpace, "table", write_and_record)
    return writes
