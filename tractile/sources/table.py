"""Parquet tables with atomic commits.

Every write goes to a new subfolder and becomes visible once a manifest in ``_commits`` references it.
A job that fails midway therefore leaves the previous snapshot readable, and DataFrames read earlier
stay valid. This module never deletes superseded subfolders. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tractile.functions.text import quoted
from tractile.sources.files import Folder
from tractile.workspace import resolve_hadoop_path

# Upserts are written as deltas and merged on read. Beyond MAX_PENDING_UPSERTS, they are compacted into
# a single delta, or into the base data if they exceed MAX_PENDING_SHARE of its size.
MAX_PENDING_UPSERTS, MAX_PENDING_SHARE = 8, 0.25


def is_table(spark: SparkSession, path: str) -> bool:
    """Return whether a path holds a :class:`Table`. Reading one as plain Parquet would include superseded rows."""
    fs, commits_path = resolve_hadoop_path(spark, f"{path}/_commits")
    return fs.isDirectory(commits_path.getParent()) and fs.exists(commits_path)


def _needs_compaction(manifest: dict) -> bool:
    return sum(manifest["upserts"].values()) > MAX_PENDING_SHARE * sum(
        manifest["rows"].values()
    )


class Table:
    """A Parquet table stored at ``path``. :meth:`upsert` requires non-null ``key`` columns.

    Write methods take an optional ``batch``, a monotonically increasing micro-batch ID. A batch
    that is not newer than the last one committed is skipped, which makes replays idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.key = list(key)
        self.partition_by = list(partition_by)
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        return bool(self._folder.names("_commits"))

    def n_bytes(self) -> int:
        """Return the total size in bytes of the files in the current snapshot."""
        manifest = self._latest()
        return sum(manifest["rows"].values()) + sum(manifest["upserts"].values())

    def superseded(self) -> list[str]:
        """List subfolders the latest commit no longer references. They are safe to delete once no job uses the table."""
        manifest = self._latest()
        unreferenced = set(self._folder.names()) - {
            *manifest["rows"],
            *manifest["upserts"],
        }
        return [
            f"{self._folder.uri}/{name}"
            for name in sorted(unreferenced)
            if name.startswith("table_commit=")
        ]

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        manifest = self._latest()
        rows = self._scan(manifest, "rows")
        if manifest["upserts"]:
            upserts = self._scan(manifest, "upserts")
            # Broadcasting the keys is only worthwhile when it avoids shuffling a much larger base table.
            upserts = upserts.hint("merge") if _needs_compaction(manifest) else upserts
            unchanged_rows = rows.join(upserts, manifest["key"], "left_anti")
            rows = (
                self._newest_upserts(manifest)
                .filter("NOT _deleted")
                .unionByName(unchanged_rows)
            )
        return rows.drop("_deleted", "table_commit")

    def overwrite(self, rows: DataFrame, batch: int | None = None) -> None:
        """Replace all rows."""
        self._commit(rows, batch, "rows", replacing=["rows", "upserts"])

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Append rows. Do not use on a table that also receives upserts."""
        self._commit(rows, batch, "rows")

    def upsert(self, rows: DataFrame, batch: int | None = None) -> None:
        """Insert or replace the rows for every key in ``rows``.

        Rows whose optional ``_deleted`` column is true are tombstones for their key, and are never returned by reads.
        """
        if "_deleted" not in rows.columns:
            rows = rows.selectExpr("*", "false AS _deleted")
        if not self.exists():
            self.overwrite(rows.filter("NOT _deleted").drop("_deleted"), batch)
            return
        self._commit(rows, batch, "upserts")
        manifest = self._latest()
        if len(manifest["upserts"]) <= MAX_PENDING_UPSERTS:
            return
        if _needs_compaction(manifest):
            self.overwrite(self.read())
        else:
            self._commit(
                self._newest_upserts(manifest).drop("table_commit"),
                None,
                "upserts",
                replacing=["upserts"],
            )

    def _latest(self) -> dict:
        """Read the latest commit manifest. Its ``rows`` and ``upserts`` map each active subfolder to its size in bytes."""
        manifest_files = self._folder.names("_commits")
        if not manifest_files:
            raise FileNotFoundError(
                f"No table has been committed in {self._folder.uri}"
            )
        return self._folder.read_json(f"_commits/{manifest_files[-1]}")

    def _scan(self, manifest: dict, kind: str) -> DataFrame:
        schema = (
            StructType.fromJson(manifest["schema"])
            .add("_deleted", "boolean")
            .add("table_commit", "string")
        )
        paths = (f"{self._folder.uri}/{subfolder}" for subfolder in manifest[kind])
        rows = (
            self.spark.read.schema(schema)
            .option("basePath", self._folder.uri)
            .parquet(*paths)
        )
        return rows.selectExpr(*map(quoted, schema.names))

    def _newest_upserts(self, manifest: dict) -> DataFrame:
        is_latest_sql = f"table_commit = max(table_commit) OVER (PARTITION BY {', '.join(manifest['key'])}) AS _newest"
        return (
            self._scan(manifest, "upserts")
            .selectExpr("*", is_latest_sql)
            .filter("_newest")
            .drop("_newest")
        )

    def _commit(
        self,
        rows: DataFrame,
        batch: int | None,
        kind: str,
        replacing: Sequence[str] = (),
    ) -> None:
        manifest = (
            self._latest()
            if self.exists()
            else {"number": 0, "batch": -1, "rows": {}, "upserts": {}}
        )
        if batch is not None and batch <= manifest["batch"]:
            return
        version = manifest["number"] + 1
        subfolder = f"table_commit={version:010d}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(
            f"{self._folder.uri}/{subfolder}", partitionBy=self.partition_by or None
        )

        manifest |= {replaced_kind: {} for replaced_kind in replacing}
        manifest[kind][subfolder] = self._folder.n_bytes(subfolder)
        manifest |= {
            "number": version,
            "batch": manifest["batch"] if batch is None else batch,
            "key": self.key,
            "schema": rows.drop("_deleted").schema.jsonValue(),
        }
        manifest_path = f"_commits/{version:010d}.json"
        if self._folder.exists(manifest_path):
            raise RuntimeError(f"Another writer has changed {self._folder.uri}")
        self._folder.write_json(manifest_path, manifest)
