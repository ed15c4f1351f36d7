"""A versioned store of Parquet tables with atomic multi-table commits.

Writers only add files. A version is a small manifest that lists each table's directories, and it
becomes visible when that manifest is renamed into place::

    root/versions/000000000007.json
    root/data/<draft>/<table>/part-*.parquet
    root/data/<draft>/<table>/partition=2024-05/part-*.parquet

An interrupted job leaves orphan files that are invisible to readers, so a restart needs no cleanup.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial
from string import Formatter
from typing import NotRequired, TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scullery.operators.structure import stack
from scullery.session import run_concurrently
from scullery.sources.storage import Location

# Number of appended parts in one generation that are compacted into a single part of the next.
PARTS_PER_GENERATION = 8

_PARTITION = "partition"

Tag = int | str | None


class Part(TypedDict):
    """A Parquet directory. Its path is relative to the store's root if ``own`` is true.

    It holds either a single ``partition`` of its table or every partition not listed in ``replaced``.
    """

    path: str
    own: bool
    partition: NotRequired[str]
    replaced: NotRequired[list[str]]
    generation: NotRequired[int]


class ManifestEntry(TypedDict):
    """Table metadata: schema, parts, SQL partition expression and column maxima (``greatest``) as strings."""

    schema: dict
    parts: list[Part]
    partition_by: NotRequired[str]
    greatest: NotRequired[dict[str, str | None]]


@dataclass(frozen=True)
class Version:
    """A consistent snapshot of all tables. ``tag`` is writer-defined metadata about the input.

    ``views`` are SQL queries that reference tables as ``{name}``. Names that start with an
    underscore are internal to the writer.
    """

    root: Location
    number: int
    tag: Tag
    tables: Mapping[str, ManifestEntry]
    views: Mapping[str, str]

    def read(
        self, name: str, partition_filter: Callable[[str], bool] = bool
    ) -> DataFrame:
        """Read a table or view. Raises ``LookupError`` if it does not exist in this version.

        ``partition_filter`` prunes partitions. This is only an optimization; callers must still filter rows.
        """
        spark = self.root.spark
        if name in self.views:
            referenced_tables = {
                table for _, table, _, _ in Formatter().parse(self.views[name]) if table
            }
            return spark.sql(
                self.views[name],
                **{table: self.read(table) for table in referenced_tables},
            )
        if name not in self.tables:
            raise LookupError(
                f"no table {name} has been published under {self.root.uri}"
            )
        parts = [
            part
            for part in self.parts(name)
            if _PARTITION not in part or partition_filter(part[_PARTITION])
        ]
        return self.read_parts(name, parts)

    def read_parts(self, name: str, parts: Collection[Part]) -> DataFrame:
        """Read the given parts of a table, excluding rows in replaced partitions."""
        entry = self.tables[name]
        path_groups = defaultdict(list)
        reader = self.root.spark.read.schema(StructType.fromJson(entry["schema"]))
        for part in parts:
            path_groups[tuple(part.get("replaced", ()))].append(self.locate(part))
        return stack(
            (
                reader.parquet(*paths).filter(
                    ~F.expr(entry["partition_by"]).isin(*replaced)
                )
                if replaced
                else reader.parquet(*paths)
            )
            for replaced, paths in (path_groups or {(): []}).items()
        )

    def greatest(self, name: str, column: str) -> str | None:
        """Return a column's maximum as a string, from manifest statistics if available or else a table scan."""
        stats = self.tables[name].get("greatest", {})
        return (
            stats[column]
            if column in stats
            else self.read(name).agg(F.max(column).cast("string")).first()[0]
        )

    def parts(self, name: str) -> list[Part]:
        """Return the table's parts, or an empty list if the table does not exist."""
        return self.tables[name]["parts"] if name in self.tables else []

    def locate(self, part: Part) -> str:
        """Return the part's full path."""
        return (self.root / part["path"]).uri if part["own"] else part["path"]

    def register_views(self) -> None:
        """Register the public tables and views as temporary views for ``spark.sql``."""
        for name in (*self.tables, *self.views):
            if not name.startswith("_"):
                self.read(name).createOrReplaceTempView(name)


class Draft:
    """An uncommitted version. Each table can be written once; unchanged tables carry over from the base."""

    def __init__(self, base: Version):
        self.base = base
        self._folder = f"data/{uuid.uuid4().hex}"
        self._tables = dict(base.tables)
        self._views = dict(base.views)

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Overwrite the table with ``df``. ``partition_by`` is a SQL expression that must never evaluate to null."""
        self._write(name, df, [], partition_by)

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: str, replaced: Collection[str]
    ) -> None:
        """Drop the ``replaced`` partitions and add ``df``, without rewriting any other partition."""
        retained_parts = [
            (
                part
                if _PARTITION in part
                else part | {"replaced": sorted({*part.get("replaced", ()), *replaced})}
            )
            for part in self.base.parts(name)
            if part.get(_PARTITION) not in replaced
        ]
        self._write(name, df, retained_parts, partition_by)

    def append(
        self,
        name: str,
        df: DataFrame,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        compact_after: int = PARTS_PER_GENERATION,
    ) -> None:
        """Append ``df`` to an unpartitioned table, creating the table if needed.

        When the latest parts fill a generation, they are compacted into one part, applying ``compact_fn``.
        Both the part count and write amplification therefore grow logarithmically with the number of appends.
        """
        parts, generation = self.base.parts(name), 0
        cutoff, step = len(parts), compact_after - 1
        while cutoff >= step and all(
            part.get("generation") == generation
            for part in parts[cutoff - step : cutoff]
        ):
            cutoff, generation = cutoff - step, generation + 1
        if generation:
            df = compact_fn(df.unionByName(self.base.read_parts(name, parts[cutoff:])))
        self._write(name, df, parts[:cutoff])
        self._tables[name]["parts"][-1]["generation"] = generation

    def append_all(self, **tables: DataFrame) -> None:
        """Append to several tables concurrently."""
        run_concurrently(
            self.base.root.spark,
            *(partial(self.append, name, df) for name, df in tables.items()),
        )

    def adopt(self, name: str, path: str, schema: StructType) -> None:
        """Create the table as a shallow clone of existing Parquet files, which are never modified."""
        self._tables[name] = ManifestEntry(
            schema=schema.jsonValue(), parts=[Part(path=path, own=False)]
        )

    def note_greatest(self, name: str, max_values: Mapping[str, object]) -> None:
        """Record column maxima in the manifest. The next write to the table clears these statistics."""
        stats = {
            column: None if value is None else str(value)
            for column, value in max_values.items()
        }
        self._tables[name] = self._tables[name] | {"greatest": stats}

    def define_view(self, name: str, query: str) -> None:
        """Create or replace a SQL view that can be read like a table."""
        self._views[name] = query

    def preview(self, tag: Tag = None) -> Version:
        """Return the version that readers would see if the draft were published now."""
        return Version(
            self.base.root,
            self.base.number + 1,
            tag,
            dict(self._tables),
            dict(self._views),
        )

    def publish(self, tag: Tag = None) -> Version:
        """Commit all changes atomically. Raises ``FileExistsError`` if another writer committed first."""
        version = self.preview(tag)
        manifest = version.root / self._folder / "manifest.json"
        manifest.write_text(
            json.dumps({"tag": tag, "tables": version.tables, "views": version.views})
        )
        manifest.move_to(_manifest_path(version.root, version.number))
        return version

    def _write(
        self,
        name: str,
        df: DataFrame,
        retained_parts: list[Part],
        partition_by: str | None = None,
    ) -> None:
        path = f"{self._folder}/{name}"
        folder = self.base.root / path
        entry = ManifestEntry(schema=df.schema.jsonValue(), parts=list(retained_parts))
        if partition_by:
            df.withColumn(_PARTITION, F.expr(partition_by)).write.partitionBy(
                _PARTITION
            ).parquet(folder.uri)
            values = (
                child.partition("=")[2]
                for child in folder.names()
                if child.startswith(f"{_PARTITION}=")
            )
            entry["parts"] += [
                Part(path=f"{path}/{_PARTITION}={value}", own=True, partition=value)
                for value in values
            ]
            entry["partition_by"] = partition_by
        else:
            df.write.parquet(folder.uri)
            entry["parts"].append(Part(path=path, own=True))
        self._tables[name] = entry


class TableStore:
    """Versioned tables under one folder, for the warehouse or a streaming sink. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.root = Location(spark, folder)
        self._newest_seen = 0

    def current(self) -> Version:
        """Return the latest published version. A new store is at version 0, which has no tables."""
        if not self._newest_seen and (
            manifest_names := (self.root / "versions").names()
        ):
            self._newest_seen = int(manifest_names[-1].removesuffix(".json"))
        while _manifest_path(self.root, self._newest_seen + 1).exists():
            self._newest_seen += 1
        return self.version(self._newest_seen)

    def version(self, number: int) -> Version:
        """Load a version by number (time travel)."""
        if number == 0:
            return Version(self.root, 0, None, {}, {})
        manifest = json.loads(_manifest_path(self.root, number).read_text())
        return Version(
            self.root, number, manifest["tag"], manifest["tables"], manifest["views"]
        )

    def begin(self) -> Draft:
        """Begin a draft based on the current version."""
        return Draft(self.current())

    def obsolete_folders(self, keep_versions: int = 7) -> list[str]:
        """List folders not referenced by the latest ``keep_versions`` versions, for archival or deletion.

        The result includes the folders of unpublished drafts, so call this only while no job is writing.
        """
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        retained = map(self.version, range(self.current().number + 1)[-keep_versions:])
        in_use = {
            version.locate(part)
            for version in retained
            for name in version.tables
            for part in version.parts(name)
        }
        in_use_parents = {uri.rpartition("/")[0] for uri in in_use}
        draft_dirs = (
            self.root / "data" / name for name in (self.root / "data").names()
        )
        candidates = []
        for table_dir in (
            draft_dir / name for draft_dir in draft_dirs for name in draft_dir.names()
        ):
            partition_dirs = (
                table_dir / name
                for name in table_dir.names()
                if name.startswith(f"{_PARTITION}=")
            )
            candidates += (
                partition_dirs if table_dir.uri in in_use_parents else [table_dir]
            )
        return [folder.uri for folder in candidates if folder.uri not in in_use]


def _manifest_path(root: Location, number: int) -> Location:
    return root / "versions" / f"{number:012d}.json"
