"""Deterministic hash-based assignments that depend on row values, not on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, lit, md5, pmod, substring, xxhash64

DEFAULT_SEED = 42
DEFAULT_FOLDS = 5


def stable_hash(namespace: str, seed: int, *cols: Column | str) -> Column:
    """Return the first 15 hex digits of ``MD5('<namespace>:<seed>:<col>:...')`` as a long.

    The value is non-negative and reproducible in any SQL engine. The namespace keeps folds,
    samples and splits of the same table independent of each other.
    """
    hash_input = concat_ws(":", lit(f"{namespace}:{seed}"), *cols)
    return conv(substring(md5(hash_input), 1, 15), 16, 10).cast("long")


def assign_fold(
    id_col: Column | str, n_folds: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED
) -> Column:
    """Return an id's zero-based cross-validation fold, which is stable as rows are added."""
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, got {n_folds}")
    return (stable_hash("fold", seed, id_col) % n_folds).cast("int")


def hash_bucket(n_buckets: Column | int, *cols: Column | str) -> Column:
    """Distribute rows evenly across ``n_buckets`` zero-based buckets using a fast hash."""
    return pmod(xxhash64(*cols), lit(n_buckets))
