"""Insert-only appends with key checks, and whole-row merges.

Plain Parquet has no transactions or key constraints, so a load stages its
new rows in the shared work folder, checks them there (NULL keys, keys
repeated in the batch, keys already stored), and only then appends the
staged files to the target. A failed check raises before anything reaches
the target. Staging also cuts lineage: the checks and the append read the
staged files instead of re-parsing the inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.sinks.tables import write_table


class KeyViolation(ValueError):
    """A batch would break the key of the table it is appended to."""


class LoadError(ValueError):
    """An input cannot be loaded at all (error page, unparsable body)."""


def key_problems(new: DataFrame, existing: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Rows ``(*keys, problem)`` for NULL keys, keys repeated within ``new``
    and keys already in ``existing``."""
    keys = list(keys)
    any_null = None
    for k in keys:
        c = F.col(k).isNull()
        any_null = c if any_null is None else any_null | c
    within = (
        new.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(any_null | (F.col("_n") > 1))
        .select(*keys, F.when(any_null, F.lit("null key")).otherwise(F.lit("repeated key")).alias("problem"))
    )
    if existing is None:
        return within
    stored = (
        new.select(*keys)
        .join(existing.select(*keys), keys, "left_semi")
        .distinct()
        .select(*keys, F.lit("already stored").alias("problem"))
    )
    return within.unionByName(stored)


def assert_keys(new: DataFrame, existing: DataFrame | None, keys: Sequence[str], what: str) -> None:
    """Raise :class:`KeyViolation` naming up to five offending keys."""
    sample = key_problems(new, existing, keys).limit(5).collect()
    if sample:
        detail = ", ".join(f"{tuple(r[k] for k in keys)}: {r['problem']}" for r in sample)
        raise KeyViolation(f"{what}: key check failed ({detail})")


def append_checked(
    new: DataFrame,
    staging_path: str,
    target_path: str,
    existing: DataFrame | None,
    keys: Sequence[str],
    what: str,
) -> DataFrame:
    """Stage ``new``, check its keys against ``existing``, then append it to
    ``target_path``. Returns the appended rows (read from the staged files)."""
    staged = write_table(new, staging_path)
    assert_keys(staged, existing, keys, what)
    staged.write.mode("append").parquet(target_path)
    return staged


def merge_replace(stored: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Whole-row merge: rows of ``updates`` replace stored rows with the same
    key, new keys are inserted, other stored rows stay as they are."""
    keys = list(keys)
    kept = stored.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates.select(*stored.columns))
