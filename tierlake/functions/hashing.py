"""Change fingerprints for slowly changing dimensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator placed between tracked attribute values before hashing.
HASH_SEPARATOR = "||"


def hash_diff(*columns: str | Column) -> Column:
    """MD5 (lower-case hex) of the non-NULL tracked values joined by ``||``.

    NULLs are skipped with their separator, so (NULL, 'a') and ('a', NULL)
    hash alike and all-NULL hashes the empty text.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.md5(F.concat_ws(HASH_SEPARATOR, *cols))
