"""The form version column shared by sections that differ between form versions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two versions of the invoice form this library reads and writes.
ALL_VERSIONS = (1, 2)


def version_rows(versions: tuple[int, ...] = ALL_VERSIONS) -> Column:
    """A ``version`` column giving one row per requested form version.

    A single version is a plain literal, so a caller that needs only one
    version neither generates nor discards the rows of the other.
    """
    unknown = [v for v in versions if v not in ALL_VERSIONS]
    if unknown or not versions:
        raise ValueError(f"unknown form versions {versions}")
    if len(versions) == 1:
        return F.lit(versions[0]).alias("version")
    return F.explode(F.array(*[F.lit(v) for v in versions])).alias("version")
