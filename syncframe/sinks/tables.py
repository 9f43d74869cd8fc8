"""Versioned Parquet tables: write first, then switch.

A table is a folder of numbered versions (``v00000001``, ...). A version
counts once its ``_COMMITTED`` marker exists, and the marker is written only
after Spark has committed every data file. Readers take the newest committed
version. So replacing a table never touches the live copy: a failed or
interrupted write leaves an uncommitted folder that readers skip, and the
previous version stays current. Dropping a table commits a version that
holds a ``_DROPPED`` marker.

A large target can be kept in parts, say one per work month. A new version then
holds only the parts that changed, and its ``_PARTS`` file names the older
versions whose folders hold the others.

The store removes only versions and parts it wrote itself in this process once
a newer version is committed; folders it did not write are never deleted.
"""

from __future__ import annotations

import json
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

COMMITTED = "_COMMITTED"
DROPPED = "_DROPPED"
UNIQUE_ON = "_UNIQUE_ON"
PARTS = "_PARTS"
PART_COLUMN = "stored_part"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._written: dict[str, list[int]] = {}

    # -- layout ---------------------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def version_dir(self, name: str, version: int) -> str:
        return f"{self.table_dir(name)}/v{version:08d}"

    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _touch(self, path: str, text: str = "") -> None:
        out = self._fs.create(self._Path(path), True)
        if text:
            out.write(bytearray(text.encode("utf-8")))
        out.close()

    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            reader = self.spark._jvm.java.io.BufferedReader(self.spark._jvm.java.io.InputStreamReader(stream))
            line = reader.readLine()
            return line or ""
        finally:
            stream.close()

    def versions(self, name: str) -> list[int]:
        """All version numbers present, committed or not, ascending."""
        base = self._Path(self.table_dir(name))
        if not self._fs.exists(base):
            return []
        found = []
        for status in self._fs.listStatus(base):
            n = status.getPath().getName()
            if status.isDirectory() and n.startswith("v") and n[1:].isdigit():
                found.append(int(n[1:]))
        return sorted(found)

    def committed_versions(self, name: str) -> list[int]:
        return [v for v in self.versions(name) if self._exists(f"{self.version_dir(name, v)}/{COMMITTED}")]

    def current_version(self, name: str) -> int | None:
        """Newest committed version, or None if missing or dropped."""
        committed = self.committed_versions(name)
        if not committed:
            return None
        v = committed[-1]
        return None if self._exists(f"{self.version_dir(name, v)}/{DROPPED}") else v

    def incomplete_versions(self, name: str) -> list[int]:
        """Versions newer than the current one that never committed (interrupted writes)."""
        committed = set(self.committed_versions(name))
        newest = max(committed) if committed else 0
        return [v for v in self.versions(name) if v not in committed and v > newest]

    # -- reads ----------------------------------------------------------
    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read(self, name: str, parts: Collection[str] | None = None) -> DataFrame:
        """The current version; of a table kept in parts, only ``parts`` if they are given."""
        v = self.current_version(name)
        if v is None:
            raise FileNotFoundError(f"table {name} does not exist under {self.root}")
        layout = self._layout(name, v)
        if layout is None:
            return self.spark.read.parquet(self.version_dir(name, v))
        schema = StructType.fromJson(layout["schema"])
        paths = [self._part_dir(name, held, p) for p, held in layout["parts"].items() if parts is None or p in parts]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _part_dir(self, name: str, version: int, part: str) -> str:
        return f"{self.version_dir(name, version)}/{PART_COLUMN}={part}"

    def _layout(self, name: str, version: int) -> dict | None:
        marker = f"{self.version_dir(name, version)}/{PARTS}"
        return json.loads(self._read_text(marker)) if self._exists(marker) else None

    def parts(self, name: str) -> dict[str, int] | None:
        """Which version's folder holds each part of the current version; None for a table without parts."""
        v = self.current_version(name)
        layout = None if v is None else self._layout(name, v)
        return None if layout is None else layout["parts"]

    def schema(self, name: str) -> StructType:
        return self.read(name).schema

    def unique_on(self, name: str) -> str | None:
        """The key the current version is known to be unique on, if recorded."""
        v = self.current_version(name)
        if v is None:
            return None
        marker = f"{self.version_dir(name, v)}/{UNIQUE_ON}"
        return self._read_text(marker) if self._exists(marker) else None

    # -- writes ---------------------------------------------------------
    def _next_version(self, name: str) -> int:
        present = self.versions(name)
        return (present[-1] + 1) if present else 1

    def write(self, name: str, df: DataFrame, unique_on: str | None = None) -> DataFrame:
        """Write ``df`` as the next version and switch readers to it; returns it as read back."""
        v = self._next_version(name)
        path = self.version_dir(name, v)
        df.write.mode("errorifexists").parquet(path)
        if unique_on:
            self._touch(f"{path}/{UNIQUE_ON}", unique_on)
        self._touch(f"{path}/{COMMITTED}")
        self._written.setdefault(name, []).append(v)
        return self.read(name)

    def write_parts(
        self,
        name: str,
        df: DataFrame,
        part: Column,
        replaced: Collection[str] | None = None,
        unique_on: str | None = None,
        more: DataFrame | None = None,
    ) -> DataFrame:
        """Write ``df`` in parts as the next version; parts that are not ``replaced`` stay where they are.

        ``part`` gives a row's part, as text of letters, digits, ``-`` and ``_``.
        Without ``replaced`` the new rows are the whole table. A column may be
        new, but one whose type changed needs the whole table written. ``more``
        are further rows, read from a stored table and written without a shuffle.
        """
        held = {} if replaced is None else self.parts(name) or {}
        v = self._next_version(name)
        path = self.version_dir(name, v)
        # Rebalancing gives a small part one file and splits a large one over several tasks.
        rows = df.withColumn(PART_COLUMN, part).hint("rebalance", PART_COLUMN)
        if more is not None:
            rows = rows.unionByName(more.withColumn(PART_COLUMN, part))
        rows.write.mode("errorifexists").partitionBy(PART_COLUMN).parquet(path)
        parts = {p: at for p, at in held.items() if p not in replaced} | {p: v for p in self._parts_in(name, v)}
        self._touch(f"{path}/{PARTS}", json.dumps({"schema": df.schema.jsonValue(), "parts": parts}))
        if unique_on:
            self._touch(f"{path}/{UNIQUE_ON}", unique_on)
        self._touch(f"{path}/{COMMITTED}")
        self._written.setdefault(name, []).append(v)
        return self.read(name)

    def _parts_in(self, name: str, version: int) -> list[str]:
        names = [s.getPath().getName() for s in self._fs.listStatus(self._Path(self.version_dir(name, version)))]
        return [n.split("=", 1)[1] for n in names if n.startswith(f"{PART_COLUMN}=")]

    def create_empty(self, name: str, schema: StructType) -> DataFrame:
        return self.write(name, self.spark.createDataFrame([], schema))

    def drop(self, name: str) -> bool:
        """Hide a table from readers; returns whether it existed."""
        if not self.exists(name):
            return False
        v = self._next_version(name)
        path = self.version_dir(name, v)
        self._fs.mkdirs(self._Path(path))
        self._touch(f"{path}/{DROPPED}")
        self._touch(f"{path}/{COMMITTED}")
        self._written.setdefault(name, []).append(v)
        self.release_superseded(name)
        return True

    def release_superseded(self, name: str) -> None:
        """Delete what this store wrote of ``name`` and the newest version, which may be a drop, no longer uses."""
        current = max(self.committed_versions(name), default=None)
        parts = self.parts(name) or {}
        keep = []
        for v in self._written.get(name, []):
            if current is None or v >= current:
                keep.append(v)
            elif v in parts.values():
                keep.append(v)
                for p in self._parts_in(name, v):
                    if parts.get(p) != v:
                        self._fs.delete(self._Path(self._part_dir(name, v, p)), True)
            else:
                self._fs.delete(self._Path(self.version_dir(name, v)), True)
        self._written[name] = keep

    def tables(self) -> list[str]:
        base = self._Path(self.root)
        if not self._fs.exists(base):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(base) if s.isDirectory())


def recovery_report(store: TableStore) -> DataFrame:
    """Start-up check of every table: the version readers use and the interrupted writes they skip.

    A rewrite that stopped before its commit marker leaves an incomplete
    version folder; readers already fall back to the newest committed
    version, so recovering the previous copy needs no rename. The report
    lists, per table, the current version, its row count and the skipped
    versions, so a run can log what it recovered before any sync starts.
    """
    rows = []
    for name in store.tables():
        current = store.current_version(name)
        skipped = store.incomplete_versions(name)
        count = store.read(name).count() if current is not None else None
        rows.append((name, current, count, skipped, bool(skipped) and current is not None))
    schema = "table string, current_version int, rows bigint, skipped_versions array<int>, recovered boolean"
    return store.spark.createDataFrame(rows, schema)
