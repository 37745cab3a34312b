"""Commits by writers at the same time."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.markers import MarkerFolder


@pytest.mark.parametrize("linked", [True, False])
def test_one_of_many_writers_creates_a_marker(spark, tmp_path, linked):
    folders = [MarkerFolder(spark, str(tmp_path / "markers")) for _ in range(8)]
    if not linked:
        # As on other file systems, one writer after another.
        for folder in folders:
            folder._local = None
        made = [folder.create("1", f"writer {i}") for i, folder in enumerate(folders)]
    else:
        with ThreadPoolExecutor(8) as pool:
            made = list(pool.map(lambda i: folders[i].create("1", f"writer {i}"), range(8)))
    assert sum(made) == 1
    assert folders[0].read("1") == f"writer {made.index(True)}"
    assert folders[0].read("2") is None


def test_a_commit_fails_only_on_changes_that_matter(spark, tmp_path):
    one, two = (Warehouse(spark, str(tmp_path), "base") for _ in range(2))
    assert one.commit("gold", 0) == 1
    assert two.commit("load", 0, conflicts=("load",)) == 2
    assert one.commit("load", 0, conflicts=("load",)) is None
    assert one.commit("load", 2, conflicts=("load",)) == 3
    assert [c.kind for c in two.log()] == ["gold", "load", "load"]
    assert two.loads_without_summaries() == [2, 3]
