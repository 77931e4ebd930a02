"""Files that tasks write and map themselves."""

from __future__ import annotations

import pytest
from pyarrow import fs
from pyspark import SparkFiles

from banklake.llm import task_files
from banklake.llm.task_files import create_file, map_file


def test_an_attempt_that_fails_leaves_the_finished_file_alone(tmp_path):
    address = f"file:{tmp_path}/new folder/shard"
    with create_file(address) as file:
        file.write(b"whole")
    with pytest.raises(OSError, match="lost"), create_file(address) as file:
        file.write(b"ha")
        raise OSError("executor lost")
    assert map_file(address).read() == b"whole"


def test_a_file_in_a_remote_store_is_fetched_once_and_then_mapped(
    tmp_path, monkeypatch
):
    store = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    resolve = task_files._resolve

    def resolve_with_store(address: str) -> tuple[fs.FileSystem, str]:
        return (
            (store, address.removeprefix("store://"))
            if address.startswith("store://")
            else resolve(address)
        )

    monkeypatch.setattr(task_files, "_resolve", resolve_with_store)
    monkeypatch.setattr(
        SparkFiles, "getRootDirectory", lambda: str(tmp_path / "executor")
    )
    with create_file("store://models/shard") as file:
        file.write(b"counts")
    assert map_file("store://models/shard").read() == b"counts"
    (tmp_path / "models" / "shard").write_bytes(b"")
    assert map_file("store://models/shard").read() == b"counts"
