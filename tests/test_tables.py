"""Stored derived tables are built once per data version and never overwritten."""

from __future__ import annotations

import os

from stridelab.sources import tables


def _land(spark, root: str, name: str, n: int) -> None:
    spark.range(n).write.mode("errorifexists").parquet(os.path.join(root, f"{name}.parquet",
                                                                     f"part{n}"))


def test_built_once_per_data_version(spark, tmp_path):
    root = str(tmp_path / "tables")
    _land(spark, root, "runs", 3)
    builds = []

    def build():
        builds.append(1)
        return spark.read.parquet(os.path.join(root, "runs.parquet", "*"))

    first = tables.derived_table(spark, root, "probe", ["runs"], build)
    again = tables.derived_table(spark, root, "probe", ["runs"], build)
    assert len(builds) == 1 and first.count() == again.count() == 3
    _land(spark, root, "runs", 4)
    changed = tables.derived_table(spark, root, "probe", ["runs"], build)
    assert len(builds) == 2 and changed.count() == 7


def test_unfinished_attempts_are_ignored(spark, tmp_path):
    parent = tmp_path / "attempts"
    (parent / "a-unfinished").mkdir(parents=True)
    done = parent / "b-finished"
    done.mkdir()
    (done / "_SUCCESS").write_text("")
    assert [p.rsplit("/", 1)[-1] for p in tables.complete_folders(spark, str(parent))] == [
        "b-finished"]
    assert tables.complete_folders(spark, str(tmp_path / "absent")) == []


def test_code_fingerprint_follows_source():
    from stridelab.operators import merge, ranking

    assert tables.code_fingerprint(merge) == tables.code_fingerprint(merge)
    assert tables.code_fingerprint(merge) != tables.code_fingerprint(ranking)
