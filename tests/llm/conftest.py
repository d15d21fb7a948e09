"""Fixtures that provide directories of edge-case tables and empty tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.frames import create_arrow_table
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, generate_text

_PAGE = (1, "https://example.org/", f"<p>{generate_text(1)}")
_EDGE_CASE_TABLES = {
    "documents": (DOCUMENTS_SCHEMA, EDGE_CASE_ROWS),
    "labels": (
        "doc_id long, quality int, toxic int",
        [(1, 1), (1, 1), (2, 1), (2, 0), (None, 1), (3, None), (99, 1)],
    ),
    "benchmark": (
        "item_id long, text string",
        [
            (1, None),
            (2, ""),
            (None, generate_text(3, 20)),
            (None, generate_text(3, 20)),
        ],
    ),
    "pages": (
        "page_id long, url string, html string",
        [_PAGE, _PAGE, (None, None, None), (2, "", "")],
    ),
}


def _write(output_dir: Path, with_rows: bool) -> str:
    for table_name, (schema, rows) in _EDGE_CASE_TABLES.items():
        pq.write_table(
            create_arrow_table(schema, rows if with_rows else []),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    return _write(tmp_path_factory.mktemp("odd_corpus"), with_rows=True)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return _write(tmp_path_factory.mktemp("empty_corpus"), with_rows=False)
