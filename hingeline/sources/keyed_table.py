"""Upserts into plain Parquet."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hingeline.sources.commits import CommitLog, sequence_of


class KeyedTable:
    """A Parquet table with one row per key, updated by upserting one load at a time.

    Rewriting the whole table on every load would cost O(loads * rows). Instead, the table consists
    of a few commits covering 1, 2, 4, ... loads each, like the bits of a binary counter. A new load
    is compacted with the commits whose bits it clears, and keys duplicated across the remaining
    commits are merged on read. Over ``n`` loads, a row is rewritten at most ``log2(n)`` times,
    regardless of key distribution. Readers never see a partial load.

    Args:
        reduce_by_key: Reduces a DataFrame with the table's schema to one row per key. Applying it
            in stages must give the same result as applying it once, as with last-write-wins or sums.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        reduce_by_key: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.loads = CommitLog(spark, path)
        self._spark = spark
        self._resolve = reduce_by_key

    def merge(self, load_name: str, df: DataFrame, resolved: bool = False) -> None:
        """Upsert ``df`` into the table, unless ``load_name`` has already been merged.

        Set ``resolved`` if ``df`` already has one row per key, which may avoid a shuffle.
        """
        commit_dirs = self.loads.folders()
        if load_name in commit_dirs:
            return
        dirs_by_seq = {
            sequence_of(commit_dir): commit_dir for commit_dir in commit_dirs.values()
        }
        last_seq = max(dirs_by_seq, default=0)
        dirs_to_compact = [
            dirs_by_seq[seq]
            for seq in _get_covering_commits(last_seq)
            - _get_covering_commits(last_seq + 1)
        ]
        if dirs_to_compact:
            df = df.unionByName(
                self._spark.read.schema(df.schema).parquet(*dirs_to_compact)
            )
        self.loads.commit(
            load_name, df if resolved and not dirs_to_compact else self._resolve(df)
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed load."""
        active_dirs = self._current_folders()
        if len(active_dirs) <= 1:
            return self.loads.require_latest()
        return self._resolve(self._spark.read.parquet(*active_dirs))

    def superseded_folders(self) -> list[str]:
        """List commit directories superseded by compaction, which can be deleted once not in use.

        Deleting a commit also removes its load name from the log, so retain the commits of loads
        that may be replayed.
        """
        return sorted(set(self.loads.folders().values()) - set(self._current_folders()))

    def _current_folders(self) -> list[str]:
        dirs_by_seq = {
            sequence_of(commit_dir): commit_dir
            for commit_dir in self.loads.folders().values()
        }
        return [
            dirs_by_seq[seq]
            for seq in _get_covering_commits(max(dirs_by_seq, default=0))
        ]


def _get_covering_commits(n_loads: int) -> set[int]:
    """Return the commit numbers covering the first ``n_loads`` loads, e.g. {8, 12, 13} for 13."""
    return {n_loads >> bit << bit for bit in range(n_loads.bit_length())}
