"""Tests for the pipeline stages and for invariants shared by all operators."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, create_map, lit

import corpus_pipeline
from tests.comparison import assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_sample_rows, generate_text
from venuepulse import llm
from venuepulse.llm import queries
from venuepulse.llm.decontamination import flag_contaminated
from venuepulse.llm.host_rules import evaluate_host_rules
from venuepulse.llm.html_extraction import extract_main_text
from venuepulse.llm.line_dedup import drop_repeated_lines
from venuepulse.llm.mixing import mix_sources
from venuepulse.llm.quality_classifier import score_quality
from venuepulse.llm.simhash import near_duplicate_groups
from venuepulse.llm.token_counts import count_prefix_tokens
from venuepulse.llm.token_files import read_token_files, write_token_files
from venuepulse.runtime.scratch import materialize, new_scratch_folder


def through_token_files(spark, docs, folder):
    path = new_scratch_folder(spark, "tokens")
    write_token_files(docs, path, queries.TOKENIZER_FILE, end_id=2)
    return read_token_files(spark, path)


# Operators that pass their input columns through, either by default or on request.
PASSTHROUGH_OPERATORS = dict(corpus_pipeline.STAGES) | {
    "scores": lambda spark, docs, folder: score_quality(docs, docs, carry=docs.columns),
    "main_text": lambda spark, docs, folder: extract_main_text(docs, "text"),
    "line_dedup": lambda spark, docs, folder: drop_repeated_lines(docs),
    "mix": lambda spark, docs, folder: mix_sources(docs, epochs=3),
    "flags": lambda spark, docs, folder: flag_contaminated(
        docs, docs.withColumn("item_id", col("doc_id"))
    ),
    "counts": lambda spark, docs, folder: count_prefix_tokens(
        docs, queries.TOKENIZER_FILE, docs.columns
    ),
    "rules": lambda spark, docs, folder: evaluate_host_rules(docs, carry=docs.columns),
}
OPERATORS = PASSTHROUGH_OPERATORS | {
    "groups": lambda spark, docs, folder: near_duplicate_groups(docs),
    "files": through_token_files,
}
QUERIES = [
    queries.quality_scores,
    queries.simhash_groups,
    queries.page_texts,
    queries.texts_without_repeats,
    queries.shard_assignments,
    queries.source_mix,
    queries.token_file_contents,
    queries.benchmark_leaks,
    queries.token_counts,
    queries.rule_verdicts,
    corpus_pipeline.run,
]


def test_each_stage_processes_previous_stage_output(spark, medium_tables):
    stage_dfs = [queries.read_table(spark, medium_tables)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], medium_tables)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, deduplicated, decontaminated, mixed, sharded = (
        Counter(df.select(stage_dfs[0].columns).collect()) for df in stage_dfs
    )
    assert (
        raw > filtered > deduplicated > decontaminated
        and set(mixed) < set(decontaminated)
        and max(mixed.values()) > 1
        and sharded == mixed
    )

    high_quality_ids = {row.doc_id for row in filtered}
    assert all(
        (label["doc_id"] in high_quality_ids) == label["quality"]
        for label in read_sample_rows(medium_tables, "labels")
    )
    groups = near_duplicate_groups(stage_dfs[1]).select("component_id").distinct()
    assert_rows(stage_dfs[2].select("doc_id"), groups.collect())
    items = [row["text"] for row in read_sample_rows(medium_tables, "benchmark")]
    assert set(deduplicated - decontaminated) == {
        row for row in deduplicated if any(item in row.text for item in items)
    }
    assert_rows(corpus_pipeline.run(spark, medium_tables), stage_dfs[-1].collect())


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_do_not_modify_edge_case_rows(spark, odd_corpus, name):
    docs = queries.read_table(spark, odd_corpus)
    output_rows = set(
        map(
            tuple,
            OPERATORS[name](spark, docs, odd_corpus).select(docs.columns).collect(),
        )
    )
    assert output_rows and output_rows <= set(EDGE_CASE_ROWS)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_do_not_collide_with_internal_columns(spark, odd_corpus, name):
    docs = documents(
        spark,
        [
            (1, generate_text(1), "en", "a", 1),
            (2, generate_text(1), "de", "b", 2),
            (4, generate_text(2), "en", "a", 3),
        ],
    )
    source_code = "".join(
        path.read_text(encoding="utf-8")
        for path in Path(llm.__file__).parent.glob("*.py")
    )
    column_names = sorted(
        {*re.findall(r'"([a-z_]+)"', source_code), "_salt", "_block", "a.b", "a`b"}
        - set(docs.columns)
    )
    extra_columns = {
        column.upper() if len(column) % 2 else column: lit("extra")
        for column in column_names
    }
    extended_docs = docs.withColumns(
        extra_columns | {"headers": create_map(lit("a"), lit("b"))}
    )

    baseline = OPERATORS[name](spark, docs, odd_corpus)
    result = OPERATORS[name](spark, extended_docs, odd_corpus)
    assert_rows(result.select(baseline.columns), baseline.collect())
    if name in PASSTHROUGH_OPERATORS:
        row = result.first().asDict()
        assert all(
            row[column] == "extra"
            for column in extra_columns
            if column.lower() not in baseline.columns
        )
