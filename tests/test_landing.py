"""Test that raw ingestion preserves every file byte for byte. All test data is synthetic."""

import gzip

import pytest
from py4j.protocol import Py4JJavaError

from tests.comparison import assert_rows
from venuepulse.jobs.land_tree import land_tree, build_file_manifest
from venuepulse.runtime import filesystem
from venuepulse.sources.lake import Lake

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


def deliver(tmp_path, files: dict[str, str]) -> str:
    for name, text in files.items():
        path = tmp_path / "delivery" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    return str(tmp_path / "delivery")


def test_land_tree_is_idempotent_and_preserves_paths_and_bytes(lake, tmp_path):
    files = {
        "a b/100%/tip.json": f"{BOM}x\r\n",
        "user.json.gz": "y",
        "unknown.bin": "z",
        "_hidden": "",
        "empty": "",
    }
    source_dir = deliver(tmp_path, files)
    assert [land_tree(lake, source_dir) for _ in range(2)] == [True, False]
    for name in files:
        assert (tmp_path / "lake" / "raw" / name).read_bytes() == (
            tmp_path / "delivery" / name
        ).read_bytes()
    assert_rows(
        build_file_manifest(lake).select("path", "dataset"),
        zip(files, ["tip", "user", None], strict=False),
    )


def test_failed_copy_leaves_no_partial_output_and_can_be_retried(
    lake, tmp_path, monkeypatch
):
    files = {f"tip-{i}.json": "{}" for i in range(9)}
    source_dir = deliver(tmp_path, files)
    with monkeypatch.context() as patch, pytest.raises(Py4JJavaError, match="vanished"):
        patch.setattr(
            filesystem, "list_files", lambda *_, **__: [*files, "vanished.json"]
        )
        patch.setattr("venuepulse.jobs.land_tree.shuffle_partitions", lambda _: 1)
        land_tree(lake, source_dir)
    assert not list((tmp_path / "lake").iterdir())
    assert land_tree(lake, source_dir)
    assert_rows(build_file_manifest(lake).select("path"), zip(files))
