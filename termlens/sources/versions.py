"""Atomic, versioned writes on plain files.

Each write attempt uses its own staging folder and becomes visible only when an empty marker file references
it. Nothing is renamed, overwritten or deleted, so the protocol is safe on object stores, output from failed
attempts is never read, and readers keep a consistent snapshot while newer versions are committed.

Versions of sibling folders can be committed in one transaction. Their markers then include a transaction ID
and take effect only once that transaction's commit marker exists in ``_seals``.
"""

import posixpath
import re
import uuid
from collections.abc import Collection, Mapping

from pyspark.sql import SparkSession

from termlens.sources.filesystem import list_names, touch

_INITIAL_VERSION = 0
_VERSION_FOLDER_PATTERN = re.compile(r"[0-9]{10}-([0-9a-f]{32}|initial)")
_COMMIT_MARKERS_FOLDER = "_seals"


def _parse_version_number(name: str) -> int:
    return int(name.partition("-")[0])


class VersionStore:
    """Manages numbered versions under a root folder. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._markers = f"{root}/_committed"

    def committed(self, txn_ids: Collection[str] | None = None) -> dict[int, str]:
        """Map committed version numbers to folders, in ascending order. A version written twice appears once.

        Pass an earlier snapshot of committed ``txn_ids`` to exclude transactions committed since then.
        """
        markers = [
            name.partition("@") for name in list_names(self._spark, self._markers)
        ]
        if txn_ids is None and any(txn_id for *_, txn_id in markers):
            txn_ids = list_commit_markers(self._spark, posixpath.dirname(self._root))
        return {
            _parse_version_number(name): f"{self._root}/{name}"
            for name, _, txn_id in markers
            if not txn_id or txn_id in txn_ids
        }

    def current(self, txn_ids: Collection[str] | None = None) -> str:
        """Return the folder of the latest committed version, or of the initial version if there is none."""
        return max(
            self.committed(txn_ids).values(),
            default=f"{self._root}/{_INITIAL_VERSION:010d}-initial",
        )

    def obsolete(self, keep: int) -> list[str]:
        """List the folders, committed or not, that are older than the latest ``keep`` versions.

        The initial version counts towards ``keep``.
        """
        if keep < 1:
            raise ValueError("the current version must be kept")
        oldest_retained = min([_INITIAL_VERSION, *self.committed()][-keep:])
        names = [
            name
            for name in list_names(self._spark, self._root)
            if _VERSION_FOLDER_PATTERN.fullmatch(name)
        ]
        return [
            f"{self._root}/{name}"
            for name in names
            if _parse_version_number(name) < oldest_retained
        ]

    def draft(self, version: int) -> str:
        """Return a unique staging path for writing ``version``."""
        return f"{self._root}/{version:010d}-{uuid.uuid4().hex}"

    def commit(self, staging_path: str, txn_id: str | None = None) -> None:
        """Commit a staged version. With ``txn_id``, it becomes visible only when that transaction commits."""
        touch(
            self._spark,
            f"{self._markers}/{posixpath.basename(staging_path)}"
            + (f"@{txn_id}" if txn_id else ""),
        )


def commit_atomically(
    spark: SparkSession, parent: str, staging_paths: Mapping[VersionStore, str]
) -> None:
    """Atomically commit the staged versions of several stores under ``parent``."""
    txn_id = uuid.uuid4().hex if len(staging_paths) > 1 else None
    for store, staging_path in staging_paths.items():
        store.commit(staging_path, txn_id)
    if txn_id:
        touch(spark, f"{parent}/{_COMMIT_MARKERS_FOLDER}/{txn_id}")


def list_commit_markers(spark: SparkSession, parent: str) -> set[str]:
    """Return the IDs of the transactions committed under ``parent``."""
    return set(list_names(spark, f"{parent}/{_COMMIT_MARKERS_FOLDER}"))
