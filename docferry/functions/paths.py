"""Column expressions for slash-separated paths.

Paths are not normalised: case, whitespace and extra slashes are all significant.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    concat_ws,
    contains,
    left,
    length,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    rtrim,
    substring_index,
    translate,
    when,
)


def object_key(
    folder_path: Column | str = "folder_path", filename: Column | str = "filename"
) -> Column:
    """Return a file's object store key: its folder path and name, or just the name if the folder path is empty."""
    return concat_ws("/", nullif(folder_path, lit("")), filename)


def add_trailing_slash(path: Column | str) -> Column:
    return concat(path, lit("/"))


def strip_trailing_slashes(path: Column | str) -> Column:
    return rtrim(path, lit("/"))


def folder_key(folder_path: Column | str = "folder_path") -> Column:
    """Return a folder's object store key: its path with exactly one trailing slash."""
    return add_trailing_slash(strip_trailing_slashes(folder_path))


def slash_count(path: Column | str) -> Column:
    """Return the depth of a path as its number of slashes."""
    return octet_length(path) - octet_length(replace(path, lit("/")))


def relative_path(path: Column | str, segments: int = 2) -> Column:
    """Return a source path as the application displays it, without the prefix, customer folder and outer slashes."""
    prefix_pattern = "^" + "/".join(["[^/]+"] * segments)
    return btrim(regexp_replace(path, prefix_pattern, ""), lit("/"))


def top_folder(path: Column | str) -> Column:
    """Return the customer folder, which is everything before the second slash."""
    return substring_index(path, "/", 2)


def leaf_name(path: Column | str) -> Column:
    return substring_index(path, "/", -1)


def parent_path(path: Column | str) -> Column:
    """Return everything before the last slash, or null if there is no slash."""
    return when(
        contains(path, lit("/")), left(path, length(path) - length(leaf_name(path)) - 1)
    )


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only, which preserves string length and is locale-independent."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extension(filename: Column | str = "filename") -> Column:
    """Return the lowercased text after the last dot, or an empty string if there is no dot."""
    suffix = lower_ascii(substring_index(filename, ".", -1))
    return when(contains(filename, lit(".")), suffix).otherwise("")
