"""Replacing names in a copy of linked tables so that the tables still match.

A replacement is a keyed digest: equal names get equal ones in every table, and
without the secret nobody can find out a name by trying likely ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hexadecimal digits of a replacement; at this length different names don't collide.
DIGITS = 32


def masked(name: Column, secret: str, kind: str) -> Column:
    """The replacement of a whole name among names of its kind; null and empty
    text stay."""
    inner = F.sha2(F.concat(F.lit(f"{secret}/{kind}/"), name), 256)
    outer = F.left(F.sha2(F.concat(F.lit(f"{secret}/"), inner), 256), F.lit(DIGITS))
    return F.when(name.isNull() | (name == ""), name).otherwise(outer)


def masked_path(path: Column, secret: str) -> Column:
    """A path with each part between slashes replaced, slashes kept."""
    return F.array_join(F.transform(F.split(path, "/", -1), lambda part: masked(part, secret, "path")), "/")
