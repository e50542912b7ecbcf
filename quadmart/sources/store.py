"""A Parquet table store with atomic multi-table commits.

Spark commits one folder at a time, but a sanction and its loan, or a purchase and its audit event,
must become visible together. Each write is therefore staged in a new folder, and a versioned
manifest then lists the folders and files that make up each table::

    <target>/<table>/<random name>/part-*.parquet
    <target>/_commits/00000001.json

Readers use the latest manifest. An interrupted job leaves only unreferenced folders.
Nothing is overwritten or deleted, and each target supports a single writer at a time.
"""

import json
import re
import threading
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from quadmart.runtime.folders import Folder, TemporaryFolder
from quadmart.runtime.parallel import run_in_parallel
from quadmart.runtime.parts import write_partitioned
from quadmart.runtime.scratch import resolve_output_folder


@dataclass(frozen=True)
class Files:
    """Parquet files or folders that share a schema."""

    paths: tuple[str, ...]
    schema: StructType

    @classmethod
    def behind(cls, df: DataFrame) -> "Files":
        """Return the individual input files of a plain table scan."""
        return cls(tuple(sorted(map(plain_path, df.inputFiles()))), df.schema)

    def read(self, spark: SparkSession) -> DataFrame:
        if not self.paths:
            return spark.createDataFrame([], self.schema).limit(0)
        return spark.read.schema(self.schema).parquet(*self.paths)

    def pinned(self, spark: SparkSession) -> "Files":
        """Snapshot the current file listing so that files added later are excluded."""
        return Files(Files.behind(self.read(spark)).paths, self.schema)

    def split(self, selected: Iterable[str]) -> tuple["Files", "Files"]:
        """Split into the ``selected`` paths and the remaining paths."""
        selected = set(selected)
        if unknown := selected.difference(self.paths):
            raise ValueError(f"{min(unknown)} is not a part of the table")
        remaining = tuple(path for path in self.paths if path not in selected)
        return Files(tuple(sorted(selected)), self.schema), Files(
            remaining, self.schema
        )


def plain_path(uri: str) -> str:
    """Normalize a file URI reported by Spark into a path that its readers accept."""
    return unquote(uri).replace(":///", ":/", 1)


TableContents = Mapping[str, DataFrame | Files]


@dataclass(frozen=True)
class Changes:
    """A pending commit: table replacements, appends applied after them, and metadata updates."""

    append: TableContents = field(default_factory=dict)
    replace: TableContents = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    def __or__(self, other: "Changes") -> "Changes":
        """Combine two sets of changes into one commit.

        Only one may append to a given table. For replacements and metadata, ``other`` takes
        precedence.
        """
        append = dict(**self.append, **other.append)
        return Changes(
            append, {**self.replace, **other.replace}, {**self.notes, **other.notes}
        )


class Store:
    """The tables in ``target`` as of its latest commit. Omit ``target`` for a new, empty store."""

    def __init__(self, spark: SparkSession, target: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, resolve_output_folder(spark, target))
        self._lock = threading.Lock()
        self.uri = self.folder.uri
        self.version = self.folder.count("_commits/*.json")
        self.tables: dict[str, Files] = {}
        self.notes: dict[str, Any] = {}
        if self.version:
            self._load(self.folder.read_text(_commit_path(self.version)))

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        return self.tables[name].read(self.spark)

    def stage(self, name: str, data: DataFrame | Files) -> Files:
        """Stage data for table ``name``. It becomes visible to readers once committed."""
        if isinstance(data, Files):
            return data
        path = f"{self.uri}/{name}/{uuid4().hex}"
        data.write.parquet(path)
        return Files((path,), data.schema)

    def stage_apart(
        self, df: DataFrame, table_expr: Column, schemas: Mapping[str, StructType]
    ) -> dict[str, Files]:
        """Stage several tables in one pass, routing each row to the table named by ``table_expr``.

        Each table is read with its schema from ``schemas``, which may omit columns.
        """
        temp_folder = TemporaryFolder(self.spark, self.uri)
        staged = {}
        try:
            for name, temp_path in write_partitioned(
                df, table_expr, schemas, temp_folder
            ).items():
                path = f"{self.uri}/{name}/{uuid4().hex}"
                Folder(self.spark, temp_path).move_to(Folder(self.spark, path))
                staged[name] = Files((path,), schemas[name])
        finally:
            temp_folder.remove()
        return staged

    def is_staged_folder(self, path: str) -> bool:
        """Return whether ``path`` is an entire folder written by ``stage``."""
        return bool(re.fullmatch(rf"{re.escape(self.uri)}/[^/]+/[0-9a-f]{{32}}", path))

    def commit(
        self,
        *,
        append: TableContents | None = None,
        replace: TableContents | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Write the given tables, then commit them atomically with the metadata in ``notes``."""
        self.apply(Changes(append or {}, replace or {}, notes or {}))

    def apply(self, changes: Changes) -> None:
        """Stage ``changes`` and commit them atomically."""
        writes = {(name, False): data for name, data in changes.replace.items()}
        writes |= {(name, True): data for name, data in changes.append.items()}
        staged = run_in_parallel(
            self.spark, writes, lambda key: self.stage(key[0], writes[key])
        )
        with self._lock:
            tables = dict(self.tables)
            for (name, is_append), files in staged.items():
                if is_append and name in tables:
                    files = Files(tables[name].paths + files.paths, tables[name].schema)
                tables[name] = files
            manifest_json = self._describe(tables, {**self.notes, **changes.notes})
            self.folder.create_text(_commit_path(self.version + 1), manifest_json)
            self.version += 1
            self._load(manifest_json)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Replace one table and read it back."""
        self.commit(replace={name: df})
        return self.read(name)

    def _describe(self, tables: Mapping[str, Files], notes: Mapping[str, Any]) -> str:
        """Serialize a manifest. Paths inside the store are relative so the folder can be moved."""
        table_entries = {
            name: {
                "paths": [path.removeprefix(f"{self.uri}/") for path in files.paths],
                "schema": files.schema.jsonValue(),
            }
            for name, files in tables.items()
        }
        return json.dumps({"tables": table_entries, "notes": notes})

    def _load(self, manifest_json: str) -> None:
        manifest = json.loads(manifest_json)
        self.notes = manifest["notes"]
        self.tables = {
            name: Files(
                tuple(
                    path if ":" in path else f"{self.uri}/{path}"
                    for path in table["paths"]
                ),
                StructType.fromJson(table["schema"]),
            )
            for name, table in manifest["tables"].items()
        }


def _commit_path(version: int) -> str:
    return f"_commits/{version:08d}.json"
