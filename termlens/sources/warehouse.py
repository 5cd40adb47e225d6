"""Parquet-backed catalog tables that support appends and atomic overwrites."""

import atexit
import hashlib
import logging
import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termlens.session import run_concurrently
from termlens.sources.filesystem import qualify_path, list_names, make_folder, rename
from termlens.sources.scratch import make_scratch_folder
from termlens.sources.versions import (
    VersionStore,
    commit_atomically,
    list_commit_markers,
)

_ROOT_PROPERTY = "termlens.root"

logger = logging.getLogger(__name__)


def _quote_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a name of letters, digits and underscores")
    return f"`{name}`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _drop_scratch_namespace(namespace: str) -> None:
    if spark := SparkSession.getActiveSession():
        spark.sql(f"DROP NAMESPACE IF EXISTS {_quote_identifier(namespace)} CASCADE")


class VersionedTable:
    """A catalog table whose location is the latest committed version under ``root``."""

    def __init__(self, spark: SparkSession, name: str, root: str, schema: StructType):
        self.name = name
        self._spark = spark
        self._root = root
        self._schema = schema
        self._versions = VersionStore(spark, root)

    def create_if_absent(self) -> None:
        """Register the table in the catalog if needed, preserving any existing data under its root."""
        location = self._versions.current()
        if not self._spark.catalog.tableExists(self.name):
            make_folder(self._spark, location)
            self._spark.sql(
                f"CREATE TABLE {self.name} ({self._schema.toNullable().toDDL()}) USING parquet "
                f"LOCATION {_quote_literal(location)} TBLPROPERTIES ('{_ROOT_PROPERTY}' = {_quote_literal(self._root)})"
            )
            return
        if (
            self._spark.sql(f"SHOW TBLPROPERTIES {self.name} ('{_ROOT_PROPERTY}')")
            .first()
            .value
            != self._root
        ):
            raise ValueError(
                f"the catalog already has a table {self.name} that is not kept in {self._root}"
            )
        if self.read().schema.simpleString() != self._schema.simpleString():
            raise ValueError(
                f"the catalog already has a table {self.name} with other columns"
            )
        # A previous run may have stopped after committing a version but before updating the catalog.
        self._point_at(location)

    def read(self) -> DataFrame:
        """Read the current version. Publishing later versions does not affect the returned DataFrame."""
        return self._spark.table(self.name)

    def versions(self) -> list[str]:
        """Return the folders of the published versions, oldest first."""
        return list(self._versions.committed().values())

    def is_published(self) -> bool:
        """Return whether any version has been published."""
        return bool(self.versions())

    def append(self, df: DataFrame) -> None:
        """Append ``df``. Rows become visible when the write job commits; a failed job adds none."""
        self._conform(df).write.insertInto(self.name)

    def publish(
        self, df: DataFrame, check: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from the table itself, and return the new contents.

        ``check`` validates the staged rows before readers can see them, and rejects them by raising. After a
        failure the table holds its old rows or, if only the catalog update remained, all the new ones.
        """
        staging_path = self.write_draft(df)
        if check:
            check(self.read_draft(staging_path))
        return self.commit(staging_path)

    def write_draft(self, df: DataFrame) -> str:
        """Stage the next version without committing it, and return the staging path."""
        staging_path = self._versions.draft(
            max(self._versions.committed(), default=0) + 1
        )
        self._conform(df).write.parquet(staging_path)
        return staging_path

    def read_draft(self, staging_path: str) -> DataFrame:
        """Read the staged rows at ``staging_path``."""
        return self._spark.read.schema(self._schema).parquet(staging_path)

    def commit(self, staging_path: str) -> DataFrame:
        """Commit a staged version and return the table's new contents."""
        self._versions.commit(staging_path)
        self._point_at(staging_path)
        return self.read()

    def _take_files(self, folder: str) -> None:
        """Move any Parquet files remaining in ``folder`` into the table's current location."""
        location = self._versions.current()
        for name in list_names(self._spark, folder):
            if name.endswith(".parquet"):
                rename(self._spark, f"{folder}/{name}", f"{location}/{name}")
        self._spark.catalog.refreshTable(self.name)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(*self._schema.names).to(self._schema)

    def _point_at(self, location: str) -> None:
        self._spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {_quote_literal(location)}"
        )


class Warehouse:
    """A catalog namespace, created if it does not exist, whose tables are stored in ``folder``.

    The folder is the source of truth: a session without a persistent metastore can recover the tables by
    opening the same folder.
    """

    def __init__(self, spark: SparkSession, folder: str, namespace: str = "termlens"):
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        self.namespace = namespace
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)} LOCATION {_quote_literal(self.folder)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse that is removed when the application exits."""
        namespace = f"termlens_{uuid.uuid4().hex}"
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(_drop_scratch_namespace, namespace)
        return cls(spark, make_scratch_folder(spark, "warehouse"), namespace)

    def table(self, name: str, schema: StructType) -> VersionedTable:
        """Open a table, creating an empty one if it does not exist."""
        qualified_name = (
            f"{_quote_identifier(self.namespace)}.{_quote_identifier(name)}"
        )
        table = VersionedTable(
            self.spark, qualified_name, f"{self.folder}/{name}", schema
        )
        table.create_if_absent()
        return table

    def table_names(self) -> list[str]:
        """List the tables in the folder that have been written to, including those not registered in the catalog."""
        names = list_names(self.spark, self.folder)
        return [
            name
            for name in names
            if list_names(self.spark, self._versions(name).current())
        ]

    def read_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read a subset of `table_names`, inferring each schema from the files.

        Tables that are committed together are read as a consistent snapshot.
        """
        txn_ids = list_commit_markers(self.spark, self.folder)
        return {
            name: self.spark.read.parquet(self._versions(name).current(txn_ids))
            for name in names
        }

    def obsolete_folders(self, keep: int = 2) -> list[str]:
        """List the folders a retention job can delete while retaining each table's latest ``keep`` versions."""
        return [
            folder
            for name in self.table_names()
            for folder in self._versions(name).obsolete(keep)
        ]

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite table ``name`` with ``df`` and return the rows read back from it."""
        return self.table(name, df.schema).publish(df)

    def publish_all(self, dfs_by_name: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables, staging them concurrently and committing them atomically with `commit_all`."""

        def stage_table(name: str) -> tuple[VersionedTable, str]:
            table = self.table(name, dfs_by_name[name].schema)
            return table, table.write_draft(dfs_by_name[name])

        staging_paths = dict(
            run_concurrently(
                self.spark, *[partial(stage_table, name) for name in dfs_by_name]
            )
        )
        self.commit_all(staging_paths)
        return {name: table.read() for name, table in zip(dfs_by_name, staging_paths)}

    def commit_all(self, staging_paths: Mapping[VersionedTable, str]) -> None:
        """Atomically commit the staged versions of several tables with a single commit marker.

        The catalog is then updated one table at a time. If that is interrupted, opening a table with `table`
        completes its update.
        """
        commit_atomically(
            self.spark,
            self.folder,
            {table._versions: path for table, path in staging_paths.items()},
        )
        for table, path in staging_paths.items():
            table._point_at(path)

    def append_once(
        self,
        load_id: str,
        new_rows: Mapping[VersionedTable, DataFrame],
        check: Callable[..., None] | None = None,
    ) -> None:
        """Append rows idempotently, keyed on ``load_id`` and the target tables.

        The rows are staged first; ``check`` receives one DataFrame per table and can reject the load by raising.
        A single marker commits the load, and its files are then moved into the tables. Retrying a committed load
        only moves the remaining files.
        """
        load_key = hashlib.sha256(
            repr([load_id, *[table._root for table in new_rows]]).encode()
        ).hexdigest()
        attempts = VersionStore(self.spark, f"{self.folder}/_loads/{load_key}")
        if attempts.committed():
            logger.warning(
                "load %s was committed before and adds nothing again", load_id
            )
        else:
            staging_path = attempts.draft(1)
            folders = {
                table: f"{staging_path}/{index}" for index, table in enumerate(new_rows)
            }
            writes = [
                partial(table._conform(df).write.parquet, folders[table])
                for table, df in new_rows.items()
            ]
            run_concurrently(self.spark, *writes)
            if check:
                check(*[table.read_draft(folder) for table, folder in folders.items()])
            attempts.commit(staging_path)
        for index, table in enumerate(new_rows):
            table._take_files(f"{attempts.current()}/{index}")

    def _versions(self, name: str) -> VersionStore:
        return VersionStore(self.spark, f"{self.folder}/{name}")
