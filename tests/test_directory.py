import os
from collections import Counter

import pytest
from docferry.plans.directory_copy import copy_tree
from docferry.schemas import FILE_MANIFEST
from docferry.sources.directory import DirectorySource
from tests.support.services import (
    PDF,
    PNG,
    read_files_recursively,
    list_folders_recursively,
)
from tests.support.tables import bag, collect_as_dict

FILES = {
    "top.gz": b"not compressed",
    "Acme/empty": b"",
    "Acme/_hidden.pdf": PDF,
    "Acme/.dot.pdf": PNG,
    "Acme Inc./100% [a*b]: {c}?.txt": b"x",
    "商事/a/b/c/d/deep.pdf": PDF,
}


@pytest.fixture
def tree(tmp_path):
    root = tmp_path / "source tree"
    for path, content in FILES.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    (root / "Acme/_nothing here").mkdir()
    return root


def test_copy_tree_matches_source_and_overwrites_on_rerun(spark, tree, tmp_path):
    destination = tmp_path / "copy"
    copy_tree(spark, str(tree), str(destination))
    (tree / "top.gz").write_bytes(PDF)
    entries_df = copy_tree(spark, str(tree), str(destination))
    assert (
        read_files_recursively(destination),
        list_folders_recursively(destination),
    ) == (read_files_recursively(tree), list_folders_recursively(tree))
    assert collect_as_dict(entries_df, "path", "kind", "stored_bytes", "cause") == {
        **{
            path: ("file", len(content), None)
            for path, content in read_files_recursively(tree).items()
        },
        **dict.fromkeys(list_folders_recursively(tree), ("folder", None, None)),
    }
    assert (
        collect_as_dict(entries_df, "path", "content_type")["Acme/.dot.pdf"]
        == "image/png"
    )


@pytest.mark.parametrize("entries_per_task", [1, 5])
def test_listing_is_independent_of_entries_per_task(spark, tree, entries_per_task):
    items_df = (
        DirectorySource(spark, str(tree), entries_per_task=entries_per_task)
        .listing("root")
        .items
    )
    assert bag(items_df, "item_id") == Counter(
        (f"/{path}",) for path in [*FILES, *list_folders_recursively(tree)]
    )
    assert collect_as_dict(items_df, "item_id", "parent_id", "name")["/Acme"] == (
        "root",
        "Acme",
    )


def test_listing_does_not_follow_symlinks_and_reports_errors(spark, tree):
    (tree / "Acme/loop").symlink_to(tree)
    # This directory name is intentionally invalid UTF-8.
    os.mkdir(os.fsencode(tree) + b"/\xff")
    listing = DirectorySource(spark, str(tree)).listing("0")
    assert listing.items.filter("type = 'file'").count() == len(FILES)
    assert collect_as_dict(listing.issues, "item_id", "cause") == {
        "/?": "the name is not valid UTF-8"
    }
    assert DirectorySource(spark, str(tree / "absent")).listing("0").issues.count() == 1
