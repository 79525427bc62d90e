"""Test backfills from directories containing many downloaded files."""

from pathlib import Path

from gridlens.plans import loads
from gridlens.sources import crowded_folders, downloads
from gridlens.storage.scratch import new_scratch_path, scratch_scope
from tests.support import assert_matches_reference_sql


def test_backfill_reads_each_large_directory_once(spark, awkward_dir, monkeypatch):
    dirs_read = []
    original_with_bodies = crowded_folders.with_bodies

    def spy_with_bodies(listing, folder, *sizes):
        dirs_read.append(Path(folder).name)
        return original_with_bodies(listing, folder, *sizes)

    monkeypatch.setattr(crowded_folders, "MAX_FILES_ON_DRIVER", 0)
    monkeypatch.setattr(crowded_folders, "with_bodies", spy_with_bodies)
    inserted = loads.download_backfill(spark, awkward_dir)
    assert_matches_reference_sql(inserted, loads.download_backfill, awkward_dir)
    assert sorted(dirs_read) == ["eia", "owid", "rte", "worldbank"]


def test_partitioned_scratch_directory_is_deleted_on_scope_exit(spark):
    with scratch_scope():
        scratch_dir = Path(
            new_scratch_path(spark, "downloads", parts=f"*/{downloads.SHARDS}")
        )
        for subdir in ("owid/shard=0", "owid/shard=1", "rte/shard=0", "rte/_downloads"):
            (scratch_dir / subdir).mkdir(parents=True)
            (scratch_dir / subdir / "file").touch()
    assert not scratch_dir.parent.exists() and scratch_dir.parent.parent.exists()
