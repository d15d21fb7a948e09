"""Tests for Hilbert curve indexing and shard assignment."""

import zlib
from collections import defaultdict
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, input_file_name, length, lit

from tests.comparison import assert_rows
from tests.frames import create_dataframe
from tests.llm.corpus import read_sample_rows
from venuepulse.llm import queries
from venuepulse.llm.hilbert import hilbert_index
from venuepulse.llm.sharding import assign_shards, write_shards

pytestmark = pytest.mark.usefixtures("checked_writes")


def assert_balanced_contiguous_shards(rows: list, num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    shard_sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(shard_sizes) == len(rows) and max(shard_sizes) - min(shard_sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    curve_indexes = [
        row.curve_index for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert curve_indexes == sorted(curve_indexes)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, dimensions, bits):
    cells = create_dataframe(
        spark, "cell array<int>", zip(product(range(2**bits), repeat=dimensions))
    )
    index_col = hilbert_index([col("cell")[axis] for axis in range(dimensions)], bits)
    indexes, path = zip(*sorted(cells.select(index_col, "cell").collect()), strict=True)
    assert list(indexes) == list(range(2 ** (dimensions * bits)))
    assert all(
        sum(abs(a - b) for a, b in zip(*step, strict=True)) == 1
        for step in pairwise(path)
    )


def test_files_can_be_pruned_on_each_dimension_regardless_of_distribution(
    spark, tmp_path
):
    grid = create_dataframe(
        spark,
        "host string, size double",
        [(f"h{a:02d}", 3.0**b) for a, b in product(range(32), repeat=2)],
    )
    write_shards(assign_shards(grid, ["host", "size"], 16), str(tmp_path / "shards"))
    row_groups = [
        pq.read_metadata(path).row_group(0)
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert len(row_groups) == 16
    for column_index, value in enumerate(["h13", 3.0**29]):
        column_stats = [
            row_group.column(column_index).statistics for row_group in row_groups
        ]
        assert sum(stats.min <= value <= stats.max for stats in column_stats) == 4


@pytest.mark.parametrize("shards", [1, 7, 500])
def test_hot_key_is_split_evenly_across_shards(spark, shards):
    skewed_df = create_dataframe(
        spark,
        "source string, score int, unknown date",
        [("hot", 1)] * 200 + [(None, n) for n in range(50)],
    )
    assert_balanced_contiguous_shards(
        assign_shards(skewed_df, ["source", "score", "unknown"], shards).collect(),
        shards,
    )


def test_shard_assignment_is_independent_of_input_order(spark):
    rows = [(doc_id, doc_id % 3) for doc_id in range(90)]
    original_df, reversed_df = (
        create_dataframe(spark, "doc_id long, kind int", data)
        for data in (rows, rows[::-1])
    )
    assert_rows(
        assign_shards(reversed_df.repartition(5), ["kind"], 4),
        assign_shards(original_df, ["kind"], 4).collect(),
    )


@pytest.mark.parametrize("tables", ["medium_tables", "odd_corpus"])
def test_query_assigns_every_row_to_a_shard(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = queries.shard_assignments(spark, data_dir)
    texts = [
        (row["doc_id"], (row["text"] or "").encode())
        for row in read_sample_rows(data_dir)
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    ]
    assert_rows(
        result.select("doc_id", "size", "text_crc32", "law", "grown_shard"), expected
    )
    assert_balanced_contiguous_shards(result.collect(), 8)


def test_query_computes_size_and_checksum_from_sharded_text(
    spark, small_tables, monkeypatch
):
    # Simulate text corruption during sharding.
    def assign_shards_and_corrupt_text(*args):
        return assign_shards(*args).withColumn("text", concat("text", lit("!")))

    monkeypatch.setattr(queries, "assign_shards", assign_shards_and_corrupt_text)
    texts = [
        (row["doc_id"], f"{row['text']}!".encode())
        for row in read_sample_rows(small_tables)
    ]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts]
    assert_rows(
        queries.shard_assignments(spark, small_tables).select(
            "doc_id", "size", "text_crc32"
        ),
        expected,
    )


def test_long_texts_adjacent_on_curve_are_distributed_across_tasks(spark):
    texts = [(doc_id, "x" * (100_000 if doc_id < 60 else 5)) for doc_id in range(1000)]
    sharded = assign_shards(
        create_dataframe(spark, "doc_id long, text string", texts), [length("text")], 4
    )
    chars_per_file = (
        sharded.groupBy(input_file_name()).agg(F.sum(length("text"))).collect()
    )
    assert max(num_chars for _, num_chars in chars_per_file) < 0.45 * 60 * 100_000
