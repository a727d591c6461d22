"""A versioned table with atomic commits, backed by plain files.

Each commit writes a new data folder, then a small manifest that lists the active folders. If a job fails
between the two, the previous version stays readable. The manifest also stores commit metadata (`marks`), such
as the deliveries processed so far, so data and progress stay consistent. Only one writer at a time is supported.
"""

import dataclasses
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.operators.joins import fits_broadcast
from starsift.operators.relational import latest_per_key
from starsift.sources.files import Location
from starsift.workspace import materialize, create_small_df

# Upserts are merged on read, and compacted into one folder once this many folders accumulate.
MAX_UNMERGED = 12


@dataclasses.dataclass
class _Manifest:
    schema: dict = dataclasses.field(default_factory=dict)
    format: str = "parquet"
    folders: list[str] = dataclasses.field(default_factory=list)
    keys: Sequence[str] = ()
    order: Sequence[str] = ()
    marks: dict[str, Any] = dataclasses.field(default_factory=dict)


class VersionedTable:
    """A versioned table stored in `folder`, which does not have to exist yet."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, str(folder)
        self._manifests = Location(spark, f"{folder}/_versions")
        file_names = self._manifests.names() if self._manifests.exists() else []
        versions = [
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        ]
        # Start one version behind, so `_latest` loads the current manifest the same way as any later one.
        self._version = max(versions, default=1) - 1
        self._manifest = _Manifest()

    @property
    def version(self) -> int:
        """The number of commits so far; 0 if the table does not exist."""
        self._latest()
        return self._version

    @property
    def marks(self) -> dict[str, Any]:
        """The commit metadata, with the latest value for each key."""
        return self._latest().marks

    def data_folders(self) -> list[str]:
        """Return the current version's data folders. Others can be deleted once their readers finish."""
        return [f"{self.folder}/{name}" for name in self._latest().folders]

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return a snapshot that later commits do not affect, optionally filtered to the keys in `only`."""
        manifest = self._latest()
        if not self._version:
            raise FileNotFoundError(f"there is no table at {self.folder}")
        schema = StructType.fromJson(manifest.schema)
        paths = [f"{self.folder}/{name}" for name in manifest.folders]
        reader = self.spark.read.format(manifest.format).schema(schema)
        needs_merge = manifest.keys and len(paths) > 1
        if needs_merge:
            commit_dfs = (
                reader.load(path).withColumn("_step", F.lit(index))
                for index, path in enumerate(paths)
            )
            df = reduce(DataFrame.union, commit_dfs)
        else:
            df = (
                reader.load(paths) if paths else create_small_df(self.spark, [], schema)
            )
        if only is not None:
            only = materialize(only)
            df = df.join(
                F.broadcast(only) if fits_broadcast(only) else only,
                only.columns,
                "left_semi",
            )
        if needs_merge:
            order_col, *tie_breakers = [*manifest.order, "_step"]
            df = latest_per_key(df, manifest.keys, order_col, tie_breakers)
        return df.select(*schema.names)

    def create(self, schema: StructType) -> "VersionedTable":
        """Create an empty table if it does not exist."""
        if not self.version:
            self._commit(_Manifest(schema.jsonValue()))
        return self

    def replace(self, df: DataFrame, format: str = "parquet", **marks: Any) -> None:
        """Overwrite the table with `df`."""
        self._write(df, _Manifest(format=format, marks=marks))

    def append(self, df: DataFrame, **marks: Any) -> None:
        """Append `df` to the table."""
        self._write(df, dataclasses.replace(self._latest(), marks=marks))

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = (),
        **marks: Any,
    ) -> None:
        """Insert or replace rows, writing only `df`, which must have one row per key.

        For each key, the row with the highest `order` values is kept; ties go to the latest write.
        """
        if len(self._latest().folders) >= MAX_UNMERGED:
            self.compact()
        self._write(
            df, dataclasses.replace(self._latest(), keys=keys, order=order, marks=marks)
        )

    def compact(self) -> None:
        """Rewrite the table as one folder that any tool can read. Run this periodically on append-only tables."""
        self.replace(self.read(), self._latest().format)

    def _write(self, df: DataFrame, manifest: _Manifest) -> None:
        folder_name = f"data-{self.version + 1:08d}-{uuid.uuid4().hex[:8]}"
        df.write.save(f"{self.folder}/{folder_name}", manifest.format)
        manifest.schema, manifest.folders = df.schema.jsonValue(), [
            *manifest.folders,
            folder_name,
        ]
        self._commit(manifest)

    def _commit(self, manifest: _Manifest) -> None:
        manifest.marks = self._manifest.marks | manifest.marks
        self._next_manifest().create_json(dataclasses.asdict(manifest))
        self._version, self._manifest = self._version + 1, manifest

    def _latest(self) -> _Manifest:
        while (manifest_file := self._next_manifest()).exists():
            self._version, self._manifest = self._version + 1, _Manifest(
                **manifest_file.read_json()
            )
        return self._manifest

    def _next_manifest(self) -> Location:
        return self._manifests / f"{self._version + 1:08d}.json"
