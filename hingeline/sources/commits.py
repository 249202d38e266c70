"""Atomic, named Parquet commits."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from hingeline.sources.files import glob, qualify_path, touch

COMMIT_MARKER = "_COMMITTED"


class CommitLog:
    """A directory of commits that tracks a restartable job's progress. Single writer only.

    Each attempt writes a new subdirectory ``<sequence>.<name>.<attempt>`` and then an empty marker
    file. Readers ignore directories without a marker, so a failed attempt needs no cleanup.
    Nothing is renamed or overwritten, so the protocol is also safe on object stores.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def folders(self) -> dict[str, str]:
        """Return the directory of each completed commit, keyed by name, oldest first."""
        markers = glob(self.spark, f"{self.path}/*/{COMMIT_MARKER}")
        commit_dirs = [marker.removesuffix(f"/{COMMIT_MARKER}") for marker in markers]
        return {commit_dir.rsplit(".", 2)[1]: commit_dir for commit_dir in commit_dirs}

    def __contains__(self, name: str) -> bool:
        return name in self.folders()

    def commit(self, name: str, df: DataFrame) -> str:
        """Commit ``df`` as ``name`` unless that commit exists, and return the commit directory."""
        if not re.fullmatch(r"[\w-]+", name):
            raise ValueError(
                f"a commit name holds letters, digits, _ and - only, got {name!r}"
            )
        commit_dirs = self.folders()
        if name in commit_dirs:
            return commit_dirs[name]
        sequence = max(map(sequence_of, commit_dirs.values()), default=0) + 1
        commit_dir = f"{self.path}/{sequence:010d}.{name}.{uuid.uuid4().hex[:12]}"
        df.write.parquet(commit_dir)
        touch(self.spark, f"{commit_dir}/{COMMIT_MARKER}")
        return qualify_path(self.spark, commit_dir)

    def read_all(self) -> DataFrame | None:
        """Read all commits, or return None if there are none."""
        commit_dirs = self.folders().values()
        return self.spark.read.parquet(*commit_dirs) if commit_dirs else None

    def read_latest(self) -> DataFrame | None:
        """Read the latest commit, or return None if there are no commits."""
        commit_dirs = list(self.folders().values())
        return self.spark.read.parquet(commit_dirs[-1]) if commit_dirs else None

    def require_latest(self) -> DataFrame:
        """Read the latest commit, or raise ``FileNotFoundError`` if there are no commits."""
        latest = self.read_latest()
        if latest is None:
            raise FileNotFoundError(f"nothing has been committed at {self.path}")
        return latest


def sequence_of(commit_dir: str) -> int:
    """Parse the 1-based sequence number from a commit directory path."""
    return int(commit_dir.rsplit("/", 1)[1].split(".")[0])
