"""Helpers for recording, folder and column names that may contain arbitrary characters."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    left,
    like,
    lit,
    regexp_replace,
    sha2,
    when,
)

MAX_READABLE_LENGTH = 100


def column_named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def matches_glob(name: Column | str, pattern: str) -> Column:
    """True if the pattern matches the entire name. `*` is a wildcard; all other characters are literal."""
    escaped = re.sub(r"[\\%_]", r"\\\g<0>", pattern)
    return like(name, lit(escaped.replace("*", "%")))


def folder_name(source: Column) -> Column:
    """Return a unique folder name for a recording that is valid on any file system.

    Safe names are unchanged. Others are sanitized and suffixed with a hash of the original name.
    """
    sanitized = regexp_replace(
        left(source, lit(MAX_READABLE_LENGTH)), "[^A-Za-z0-9_-]", "_"
    )
    is_safe = source.rlike(rf"^[a-z0-9_-]{{1,{MAX_READABLE_LENGTH}}}\z")
    return when(is_safe, source).otherwise(concat_ws(".", sanitized, sha2(source, 224)))
