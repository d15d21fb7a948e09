"""Tests for reading and writing JSON lines, stored tables, scratch storage and the database."""

import re
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, right, schema_of_variant

from tests.comparison import assert_rows
from tests.frames import create_dataframe
from venuepulse.functions.json_text import parse_object_structure
from venuepulse.runtime import filesystem, scratch
from venuepulse.sources.batch_folder import BatchPartitionedTable
from venuepulse.sources.json_lines import CORRUPT_RECORD, read_json_lines
from venuepulse.sources.keyed_table import SHUFFLE_HASH, KeyedTable
from venuepulse.sources.lake import read_parquet_parts
from venuepulse.sources.schemas import conform_to_schema

PAIRS = "key string, value int"


class TestJsonLines:
    def test_each_line_that_is_not_a_single_object_yields_one_corrupt_record(
        self, spark, tmp_path
    ):
        # Intentionally malformed records.
        corrupt_lines = [
            '{"a": 1',
            '[{"a": 1}, {"a": 2}]',
            "[]",
            '{"a": 1} x',
            '{"a": 1}]',
            "{'a': 1}",
            '{"a": NaN}',
            "7",
        ]
        (tmp_path / "lines.json").write_text(
            "\n".join(['{"a": 1}', "", " \t", "{}", *corrupt_lines])
        )
        records = read_json_lines(spark, str(tmp_path))
        assert records.columns == ["a", CORRUPT_RECORD]
        assert_rows(
            records,
            [(1, None), (None, None), *((None, line) for line in corrupt_lines)],
        )

    def test_schema_inference_keeps_sparse_nested_and_dotted_fields(
        self, spark, tmp_path
    ):
        (tmp_path / "lines.json").write_text(
            '{"a": 1}\r\n{"a": 2.5, "b.c": {"d": [true]}}\r\n'
        )
        records = read_json_lines(spark, str(tmp_path)).drop(CORRUPT_RECORD)
        assert records.dtypes == [("a", "double"), ("b.c", "struct<d:array<boolean>>")]

    def test_duplicate_key_uses_last_value(self, spark, tmp_path):
        (tmp_path / "lines.json").write_text('{"a": 1, "a": 2, "b": 4.0}\n{"a": 3}\n}')
        assert_rows(
            read_json_lines(spark, str(tmp_path)),
            [(2, 4.0, None), (3, None, None), (None, None, "}")],
        )

    def test_keys_differing_by_case_get_separate_columns(self, spark, tmp_path):
        (tmp_path / "lines.json").write_text(
            '{"Name": "odd", "in": [{"A": 1}]}\n{"name": "usual", "in": [{"a": 2}]}'
        )
        records = scratch.materialize(read_json_lines(spark, str(tmp_path)))
        actual = records.select("name", "Name_2", "in.a", "in.A_2")
        assert_rows(actual, [(None, "odd", [None], [1]), ("usual", None, [2], [None])])

    def test_large_value_is_not_truncated(self, spark, tmp_path):
        (tmp_path / "lines.json").write_text(
            '{"a": "\\":%s", "b": 1}' % ("x" * 21_000_000)
        )
        assert_rows(
            read_json_lines(spark, str(tmp_path)).select(F.length("a"), "b"),
            [(21_000_002, 1)],
        )
        variant_schema = schema_of_variant(parse_object_structure(col("value")))
        assert_rows(
            spark.read.text(str(tmp_path)).select(variant_schema),
            [("OBJECT<a: STRING, b: BIGINT>",)],
        )

    def test_corrupt_lines_do_not_affect_inferred_schema(self, spark, tmp_path):
        # Intentionally malformed records.
        corrupt_lines = [
            '[{"ghost": 1}]',
            '{"ghost2": 1} junk',
            '[{"count": 1.5}]',
            '{"ghost3": 1},0]}',
            '{"ghost4": "\t"}',
        ]
        (tmp_path / "lines.json").write_text(
            "\n".join(['{"count": 9007199254740993}', *corrupt_lines])
        )
        expected = [(9007199254740993, None), *((None, line) for line in corrupt_lines)]
        assert_rows(read_json_lines(spark, str(tmp_path)), expected)

    def test_field_with_only_empty_objects_is_read_as_string(self, spark, tmp_path):
        (tmp_path / "lines.json").write_text(
            '{"a": {}, "b": [{}], "c": {}, "d{}": "{}"}\n{"c": {"e": {}}}'
        )
        records = read_json_lines(spark, str(tmp_path)).select("a", "b", "c.e", "d{}")
        assert_rows(records, [("{}", ["{}"], None, "{}"), (None, None, "{}", None)])

    def test_suffixed_key_does_not_collide_with_existing_key(self, spark, tmp_path):
        (tmp_path / "lines.json").write_text(
            '{"name": "a", "Name": "b", "name_2": "c"}'
        )
        assert_rows(
            read_json_lines(spark, str(tmp_path)).select("name", "Name_3", "name_2"),
            [("a", "b", "c")],
        )

    @pytest.mark.parametrize("length", [1, 21_000_000])
    def test_corrupt_record_detection_is_independent_of_line_length(
        self, spark, tmp_path, length
    ):
        # The second line intentionally contains an invalid escape sequence.
        (tmp_path / "lines.json").write_text(
            "\n".join(
                '{"a": "%s%s"}' % ("x" * length, suffix) for suffix in ("", r"\q")
            )
        )
        records = read_json_lines(spark, str(tmp_path), "a int")
        assert_rows(records.select(right(CORRUPT_RECORD, lit(3))), [(None,), ('q"}',)])

    def test_type_mismatch_preserves_other_fields_and_raw_line(self, spark, tmp_path):
        line = '{"a": {"not": "a number"}, "b": "kept"}'
        (tmp_path / "lines.json").write_text(line)
        assert_rows(
            read_json_lines(spark, str(tmp_path), "a int, b string"),
            [(None, "kept", None, line)],
        )


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return KeyedTable(
            spark, str(tmp_path / "table"), PAIRS, ["key"], buckets=4, max_parts=2
        )

    def test_reads_latest_row_per_key_across_compactions(self, spark, table):
        assert_rows(table.read(), [])
        snapshots, current = [], {}
        for batch_id, keys in enumerate(
            [["a", "b", None], ["a"], [None, "a"], [], ["c"], ["b"], ["a"]]
        ):
            rows = {key: None if batch_id == 2 else -batch_id for key in keys}
            table.upsert(
                create_dataframe(spark, PAIRS, rows.items()), f"delivery-{batch_id}"
            )
            current = current | rows
            snapshots.append(current)
        for batch_id, expected in enumerate(snapshots):
            assert_rows(table.read(as_of=f"delivery-{batch_id}"), expected.items())

    def test_small_batches_read_and_rewrite_only_affected_bucket(
        self, spark, table, capsys
    ):
        def get_file_mtimes() -> dict[Path, int]:
            return {
                file: file.stat().st_mtime_ns
                for file in Path(table.path).rglob("*.parquet")
            }

        rows = {f"key{i}": i for i in range(40)}
        table.upsert(create_dataframe(spark, PAIRS, rows.items()), "all")
        mtimes_before = get_file_mtimes()
        batch_df = create_dataframe(spark, PAIRS, [("key7", 0)])
        for i in range(4):
            table.merge(
                batch_df,
                f"small-{i}",
                lambda existing, _: existing.withColumn("value", col("value") + 1),
            )

        assert_rows(table.read(), (rows | {"key7": 11}).items())
        assert mtimes_before.items() < get_file_mtimes().items()
        assert (
            len(
                {
                    file.parent.name
                    for file in get_file_mtimes().keys() - mtimes_before.keys()
                }
            )
            == 1
        )
        assert len(table.read(matching=batch_df).inputFiles()) == 1
        table.read(matching=batch_df, as_of="all").explain("formatted")
        assert re.search(r"PartitionFilters: \[.*bucket", capsys.readouterr().out)

    @pytest.mark.parametrize(
        ("first", "later"), [(SHUFFLE_HASH, "xxhash64"), (None, SHUFFLE_HASH)]
    )
    def test_keeps_original_bucket_hash_even_if_missing_from_metadata(
        self, spark, table, monkeypatch, first, later
    ):
        rows = [(f"key{i}", i) for i in range(4)]
        (replace(table, bucket_hash=first) if first else table).upsert(
            create_dataframe(spark, PAIRS, rows), "all"
        )
        if not first:
            metadata_without_hash = {
                name: value
                for name, value in table._description(1).items()
                if name != "hash"
            }
            monkeypatch.setattr(
                KeyedTable, "_description", Mock(return_value=metadata_without_hash)
            )
        for row in rows:
            assert_rows(
                replace(table, bucket_hash=later).read(
                    matching=create_dataframe(spark, PAIRS, [row])
                ),
                [row],
            )

    def test_skips_already_committed_batch(self, spark, table):
        for value, label in [(1, "first"), (2, "second"), (3, "first")]:
            table.upsert(create_dataframe(spark, PAIRS, [("a", value)]), label)
        assert_rows(table.read(), [("a", 2)])

    def test_uncommitted_upsert_is_not_visible_and_can_be_retried(
        self, spark, table, monkeypatch
    ):
        table.upsert(create_dataframe(spark, PAIRS, [("a", 1)]), "first")
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(filesystem, "rename", Mock(side_effect=OSError))
            table.upsert(create_dataframe(spark, PAIRS, [("half", 0)]), "second")
        assert not table.has("second")
        assert_rows(table.read(), [("a", 1)])
        table.upsert(create_dataframe(spark, PAIRS, [("c", 3)]), "third")
        table.upsert(create_dataframe(spark, PAIRS, [("b", 2)]), "second")
        assert_rows(table.read(), [("a", 1), ("b", 2), ("c", 3)])

    def test_merge_callback_receives_only_rows_matching_batch_keys(self, spark, table):
        table.upsert(create_dataframe(spark, PAIRS, [("a", 1), ("b", 2)]), "first")
        table.merge(
            create_dataframe(spark, PAIRS, [("a", 0)]),
            "second",
            lambda existing, _: existing.withColumn("value", lit(9)),
        )
        assert_rows(table.read(), [("a", 9), ("b", 2)])

    def test_rejects_invalid_and_unknown_labels(self, spark, table):
        with pytest.raises(ValueError, match="label"):
            table.upsert(create_dataframe(spark, PAIRS, []), "../elsewhere")
        with pytest.raises(LookupError):
            table.read(as_of="never")


class TestScratch:
    def test_materialize_writes_to_shared_folder(self, spark):
        materialized_df = scratch.materialize(spark.range(3))
        assert all(
            spark.conf.get(scratch.SHARED_FOLDER_SETTING) in file
            for file in materialized_df.inputFiles()
        )

    def test_release_deletes_only_dataframes_materialized_by_this_run(self, spark):
        materialized_df = scratch.materialize(spark.range(3))
        files = materialized_df.inputFiles()
        scratch.release(spark.read.parquet(*files), materialized_df.select("id"))
        assert materialized_df.count() == 3
        scratch.release(materialized_df)
        assert not any(filesystem.exists(spark, file) for file in files)

    def test_cluster_requires_shared_folder_setting(self):
        cluster_session = Mock(
            **{
                "conf.get.return_value": None,
                "sparkContext.getCheckpointDir.return_value": None,
            }
        )
        cluster_session.sparkContext.master = "yarn"
        with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
            scratch.new_scratch_folder(cluster_session, "table")


def test_batch_append_is_idempotent(spark, tmp_path):
    table = BatchPartitionedTable(spark, str(tmp_path / "table"), PAIRS)
    assert_rows(table.read(), [])
    for label in ("one", "two", "one"):
        table.append(create_dataframe(spark, PAIRS, [(label, 1)]), label)
    assert_rows(table.read(), [("one", 1), ("two", 1)])


def test_read_parquet_parts_merges_schemas_and_ignores_marker_files(spark, tmp_path):
    create_dataframe(spark, "a int, b int", [(1, 2)]).write.parquet(
        str(tmp_path), "append"
    )
    create_dataframe(spark, "c int, a int", [(3, 4)]).write.parquet(
        str(tmp_path), "append"
    )
    (tmp_path / "done.txt").write_text("not Parquet")
    assert_rows(
        read_parquet_parts(spark, f"{tmp_path}/*.parquet").select("a", "b", "c"),
        [(1, 2, None), (4, None, 3)],
    )


def test_conform_adds_casts_and_drops_columns(spark):
    df = create_dataframe(spark, "extra int, stars string", [(1, "4"), (2, "four")])
    assert_rows(
        conform_to_schema(df, "stars double, date string"), [(4.0, None), (None, None)]
    )
