"""Tests for publishing the lake by directory rename, or through a pointer on storage without rename support."""

import pytest
from hooplake.sources import files
from hooplake.sources.files import Location
from hooplake.sources.lake import lake_write, read_lake


@pytest.fixture
def object_store(monkeypatch):
    """Simulate an object store by disabling renames on the local filesystem."""
    monkeypatch.setattr(files, "_RENAMING_SCHEMES", ())
    monkeypatch.delattr(Location, "move")


def _get_table_row_counts(spark, lake) -> list[int]:
    return [df.count() for df in read_lake(spark, str(lake)).values()]


def test_claim_on_object_store_does_not_require_rename(spark, tmp_path, object_store):
    lock_file = Location(spark, f"{tmp_path}/new/prize")
    assert [
        lock_file.claim("first"),
        lock_file.claim("second"),
        lock_file.read_text(),
    ] == [True, False, "first"]
