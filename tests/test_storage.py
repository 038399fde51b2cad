"""Where jobs write: fresh folders under the session's shared checkpoint location."""

from __future__ import annotations

from tessera.storage import run_folder, shared_root


def test_run_folders_are_fresh_and_shared(spark):
    root = shared_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first != second
    assert first.startswith(root.rstrip("/") + "/tessera/job-")
