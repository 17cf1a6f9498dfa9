"""Tests for file exports, catalog tables, quarantine validation and scratch storage."""

import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from deskledger.operators.quality import validate_interactions
from deskledger.queries import publishing, publishing_sql, quality_sql
from deskledger.queries.shared_sql import clean_interactions_sql
from deskledger.scratch import (
    SHUFFLE_CLEANUP_SETTING,
    ScratchSpace,
    materialize,
    get_shared_folder,
)
from deskledger.session import default_setting
from deskledger.sinks.catalog import publish_table, create_scratch_schema
from deskledger.sinks.files import FORMATS, export_table, with_row_positions
from deskledger.sources.parquet_tables import ParquetTables
from tests.awkward_tables import write_parquet
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    new_scratch_tables,
    settings,
    collect_tuples,
)

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def sort_nulls_last(keys):
    return sorted(keys, key=lambda key: (key is None, key or ""))


def test_sorted_export_is_numbered_in_key_order_across_files(spark, data_dir):
    with settings(spark, NO_COALESCE_SETTINGS):
        result = publishing.export_parquet_sorted(spark, data_dir)
    numbered_keys = sorted(
        collect_tuples(result.select("row_position", "interaction_id"))
    )
    assert numbered_keys == list(
        enumerate(sort_nulls_last(key for _, key in numbered_keys), 1)
    )
    assert_matches_sql(
        result.drop("row_position"), data_dir, publishing_sql.CLEANED_SNAPSHOT
    )


def test_row_positions_match_file_order_without_storing_extra_column(
    spark, awkward_dir, tmp_path
):
    df = ParquetTables(spark, awkward_dir).snapshot("interactions")
    with settings(spark, NO_COALESCE_SETTINGS):
        exported_df = export_table(df, str(tmp_path), "t", "parquet")
    parts = [
        pq.read_table(part) for part in sorted((tmp_path / "t.parquet").glob("part-*"))
    ]
    assert len(parts) > 1 and all(part.column_names == df.columns for part in parts)
    file_rows = [row for part in parts for row in collect_tuples(part)]
    assert_same_rows(
        with_row_positions(exported_df),
        [(position, *row) for position, row in enumerate(file_rows, 1)],
    )


def test_json_export_keeps_null_fields_and_sorts_rows_by_key(spark, tmp_path):
    rows = [(None, None), ("b", ""), ("a", None), ("B", "N/A")]
    export_table(
        make_df(spark, "id string, notes string", rows), str(tmp_path), "t", "json"
    )
    lines = [
        line
        for part in sorted((tmp_path / "t.json").glob("part-*"))
        for line in part.read_text().splitlines()
    ]
    assert list(map(json.loads, lines)) == [
        {"id": key, "notes": dict(rows)[key]} for key in ("B", "a", "b", None)
    ]


@pytest.mark.parametrize("file_format", FORMATS)
def test_export_overwrites_previous_output(spark, tmp_path, file_format):
    for rows in ([(1, 0.1), (2, None)], [(2**63 - 1, 1e-300), (None, None)], []):
        assert_same_rows(
            export_table(
                make_df(spark, "id bigint, x double", rows),
                str(tmp_path),
                "t",
                file_format,
            ),
            rows,
        )


def test_parquet_export_is_smaller_than_snappy_by_default_and_respects_session_codec(
    spark, tmp_path
):
    df = spark.range(5000).selectExpr("id", "sha2(string(id), 256) AS notes")
    assert_same_rows(export_table(df, str(tmp_path), "default", "parquet"), df)
    with settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        assert_same_rows(export_table(df, str(tmp_path), "asked", "parquet"), df)
    default_parts, snappy_parts = (
        list(tmp_path.glob(f"{name}.parquet/part-*")) for name in ("default", "asked")
    )
    assert {
        pq.read_metadata(part).row_group(0).column(1).compression
        for part in snappy_parts
    } == {"SNAPPY"}
    assert sum(part.stat().st_size for part in default_parts) < 0.7 * sum(
        part.stat().st_size for part in snappy_parts
    )


@pytest.mark.parametrize("stored_as", ["t.parquet", "t.parquet/part-0.parquet"])
def test_export_rejects_overwriting_its_input(spark, tmp_path, stored_as):
    folder = tmp_path / "año 2025"
    (folder / stored_as).parent.mkdir(parents=True)
    write_parquet(folder / stored_as, {"id": "bigint"}, [{"id": 1}])
    df = spark.read.parquet(str(folder / "t.parquet"))
    with pytest.raises(ValueError, match="is an input"):
        export_table(df, str(folder), "t", "parquet")
    assert collect_tuples(export_table(df, str(folder), "t", "json")) == [(1,)]


def test_export_rejects_unsupported_format(spark, tmp_path):
    with pytest.raises(ValueError, match="not 'orc'"):
        export_table(spark.range(1), str(tmp_path), "t", "orc")


def test_dropped_table_can_be_republished(spark):
    schema = create_scratch_schema(spark)
    publish_table(spark.range(3), schema, "t")
    spark.sql(f"DROP TABLE {schema}.t")
    assert publish_table(spark.range(2), schema, "t").count() == 2
    assert publish_table(spark.range(2), schema, "t", mode="append").count() == 4
    assert publish_table(spark.range(5), f"spark_catalog.{schema}", "u").count() == 5


def test_valid_rows_match_non_quarantined_rows(spark, data_dir):
    valid_df, _ = validate_interactions(
        ParquetTables(spark, data_dir).snapshot("interactions")
    )
    valid_sql = f"(FROM interactions EXCEPT ALL SELECT * EXCLUDE (reasons) FROM ({quality_sql.QUARANTINED_INTERACTIONS}))"
    assert_matches_sql(valid_df, data_dir, f"FROM {clean_interactions_sql(valid_sql)}")


def make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_folder(make_stub_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    assert get_shared_folder(make_stub_session("local[8]", None)).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", None))


def test_intermediate_tables_are_written_to_shared_folder(spark):
    [file] = materialize(spark.range(5).coalesce(1), "numbers").inputFiles()
    assert Path(file).is_relative_to(
        "file:" + get_shared_folder(spark).removeprefix("file:")
    )


def test_failed_job_cleans_up_scratch_tables_and_restores_settings(spark):
    with new_scratch_tables(spark) as remaining_tables, pytest.raises(
        Exception, match="made-up fault"
    ):
        with ScratchSpace(spark, "numbers") as scratch:
            numbers_df = scratch.table(spark.range(5))
            scratch.table(
                numbers_df.selectExpr(
                    "IF(id = 3, raise_error('made-up fault'), id) AS id"
                )
            )
    assert (
        not remaining_tables and spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
    )


def test_default_setting_does_not_override_session_config(spark):
    with settings(spark, {SHUFFLE_CLEANUP_SETTING: "false"}):
        with default_setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
            assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) == "false"
