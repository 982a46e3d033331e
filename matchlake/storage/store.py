"""A versioned store of Parquet tables with atomic multi-table commits.

    <root>/data/<dataset>/<version>-<attempt>/   immutable Parquet files
    <root>/versions/<version>.json               manifest listing each dataset's folders in that version
    <root>/staging/<name>/                       staging areas, which are stores themselves

A job writes new folders and then a single manifest. Readers resolve data only through manifests, so they never see
the output of a failed or running job. An append adds a folder without rewriting existing data.

Partitioned datasets use the layout ``_write=<version>-<attempt>/_part=<number>/``, so Spark can prune partitions.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit

from matchlake.concurrency import run_concurrently
from matchlake.errors import ConcurrentCommitError
from matchlake.model import MODEL
from matchlake.operators.frames import empty_frame, union_all
from matchlake.operators.ids import get_max_id
from matchlake.storage import buckets, files, id_marks
from matchlake.storage.tally import WriteMetrics

Progress = Mapping[str, int | str]

logger = logging.getLogger(__name__)

_WRITE, _PART = "_write", "_part"
_STAGING = "staging"


@dataclass(frozen=True)
class Dataset:
    """Metadata for a table or report: its DDL schema and its Parquet folders or individual files.

    For a partitioned dataset, ``partitioning`` is the SQL expression that computes a row's partition number.
    """

    schema: str
    folders: tuple[str, ...]
    partitioning: str | None = None

    def read(self, spark: SparkSession, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the dataset, pruned to the partitions that ``keys_df`` maps to, if given."""
        if not self.partitioning:
            return spark.read.schema(self.schema).parquet(*self.folders)
        base_path = self.folders[0].rpartition(f"/{_WRITE}=")[0]
        df = (
            spark.read.schema(f"{self.schema}, {_PART} bigint")
            .option("basePath", base_path)
            .parquet(*self.folders)
        )
        if keys_df is not None:
            partitions = [
                partition
                for (partition,) in keys_df.selectExpr(self.partitioning)
                .distinct()
                .collect()
            ]
            df = df.filter(
                col(_PART).isin(partitions) | (isnull(_PART) & lit(None in partitions))
            )
        return df.drop(_WRITE, _PART)


class Snapshot(Mapping[str, DataFrame]):
    """One version of a store, as a mapping from dataset name to DataFrame.

    A model table that was never written reads as empty. ``progress`` holds the version of each job's last
    commit and any job-defined markers. Jobs use these to detect completed work after a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        version: int,
        datasets: Mapping[str, Dataset],
        progress: Progress,
    ):
        self.spark = spark
        self.version = version
        self.datasets = datasets
        self.progress = progress
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.datasets:
            return empty_frame(self.spark, MODEL[name].schema)
        if name not in self._opened:
            self._opened[name] = self.datasets[name].read(self.spark)
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self.datasets

    def __iter__(self) -> Iterator[str]:
        return iter(self.datasets)

    def __len__(self) -> int:
        return len(self.datasets)

    def create_views(self, prefix: str = "") -> None:
        """Register every dataset as a temporary view for ``spark.sql``."""
        for name, df in self.items():
            df.createOrReplaceTempView(prefix + name)


class Store:
    """A versioned table store under ``root``. Supports a single writer and any number of readers.

    ``suppression_key`` is the secret used to maintain and enforce the suppression list of erased users. It is not stored.
    """

    def __init__(
        self, spark: SparkSession, root: str, suppression_key: bytes | None = None
    ):
        self.spark = spark
        self.suppression_key = suppression_key
        self.root = files.qualify_path(spark, root)

    def current(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty version 0 if there is none."""
        names = [
            name
            for name in files.list_names(self.spark, f"{self.root}/versions")
            if name.endswith(".json")
        ]
        return (
            self.at(int(names[-1].removesuffix(".json")))
            if names
            else Snapshot(self.spark, 0, {}, {})
        )

    def at(self, version: int) -> Snapshot:
        """Return the snapshot at the given version."""
        manifest = json.loads(files.read_text(self.spark, self._version_file(version)))
        datasets = {
            name: Dataset(
                entry["schema"],
                tuple(map(self._absolute, entry["folders"])),
                entry.get("partitioning"),
            )
            for name, entry in manifest["datasets"].items()
        }
        return Snapshot(self.spark, version, datasets, manifest["progress"])

    def begin(self) -> Draft:
        """Begin a transaction for the next version."""
        return Draft(self, self.current())

    def save(self, job: str, **datasets: DataFrame) -> Snapshot:
        """Overwrite the given datasets in one commit."""
        draft = self.begin()
        for name, df in datasets.items():
            draft.replace(name, df)
        return draft.commit(job)

    def superseded_folders(self) -> list[str]:
        """List the folders and files in this store and its staging areas that only old versions or failed jobs used.

        These may still contain deleted rows. Data published from a staging area counts as referenced,
        whether this is called on the staging area or on its parent store.
        """
        parent_root, _, name = self.root.rpartition(f"/{_STAGING}/")
        target = (
            Store(self.spark, parent_root) if parent_root and "/" not in name else self
        )
        active = [
            dataset
            for store in (target, *target.staging_areas())
            for dataset in store.current().datasets.values()
        ]
        referenced = {path for dataset in active for path in dataset.folders}
        return [
            path
            for store in (self, *self.staging_areas())
            for path in store._paths_beside(referenced)
        ]

    def staging_area(self, name: str) -> Store:
        """Return the named staging area of this store."""
        if not name or "/" in name:
            raise ValueError(f"{name!r} cannot name a staging area")
        return self.child(f"{_STAGING}/{name}")

    def staging_areas(self) -> list[Store]:
        """List all staging areas of this store."""
        return [
            self.staging_area(name)
            for name in files.list_names(self.spark, f"{self.root}/{_STAGING}")
        ]

    def child(self, name: str) -> Store:
        """Return a store in a subfolder, for work that should not yet be visible to this store's readers."""
        return type(self)(self.spark, f"{self.root}/{name}", self.suppression_key)

    def write(
        self, name: str, df: DataFrame, version: int, bucket_count: int = 0
    ) -> str:
        """Write ``df`` to a new folder and return its path. Readers cannot see it until a manifest references it."""
        attempt = f"{version:010d}-{uuid.uuid4().hex[:12]}"
        writer = df.write
        if _PART in df.columns:
            attempt = f"{_WRITE}={attempt}"
            writer = writer.partitionBy(_PART)
        folder = f"{self.root}/data/{name}/{attempt}"
        if bucket_count:
            return buckets.write(df, folder, bucket_count)
        writer.parquet(folder)
        return folder

    def record(self, snapshot: Snapshot, job: str) -> None:
        """Create the manifest for a fully written snapshot, making it the current version."""
        datasets = {
            name: asdict(dataset)
            | {"folders": [self._relative(folder) for folder in dataset.folders]}
            for name, dataset in snapshot.datasets.items()
        }
        manifest = json.dumps(
            {"job": job, "progress": snapshot.progress, "datasets": datasets}, indent=1
        )
        try:
            files.create_text(
                self.spark, self._version_file(snapshot.version), manifest
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"version {snapshot.version} of {self.root} exists already"
            ) from error
        logger.info("%s committed version %d of %s", job, snapshot.version, self.root)

    def _paths_beside(self, referenced: set[str]) -> list[str]:
        version = self.current().version
        folders = [
            f"{self.root}/data/{name}/{attempt}"
            for name in files.list_names(self.spark, f"{self.root}/data")
            for attempt in files.list_names(self.spark, f"{self.root}/data/{name}")
            # A later version's folders may belong to a job that is still running.
            if int(attempt.removeprefix(f"{_WRITE}=").partition("-")[0]) <= version
        ]
        partly_referenced = {_folder_of(path) for path in referenced}.intersection(
            folders
        ) - referenced
        data_files = [
            file
            for folder in sorted(partly_referenced)
            for file in self._files_below(folder)
        ]
        return [
            path
            for path in (*folders, *data_files)
            if path not in referenced and path not in partly_referenced
        ]

    def _files_below(self, folder: str) -> Iterator[str]:
        for name in files.list_names(self.spark, folder):
            if name.startswith(f"{_PART}="):
                yield from self._files_below(f"{folder}/{name}")
            elif name.endswith(".parquet"):
                yield f"{folder}/{name}"

    def _version_file(self, version: int) -> str:
        return f"{self.root}/versions/{version:010d}.json"

    def _relative(self, folder: str) -> str:
        return folder.removeprefix(f"{self.root}/")

    def _absolute(self, folder: str) -> str:
        return folder if urlparse(folder).scheme else f"{self.root}/{folder}"


class Draft(Mapping[str, DataFrame]):
    """An uncommitted transaction. Reads include the staged changes."""

    def __init__(self, store: Store, base: Snapshot):
        self.spark = store.spark
        self.base = base
        self.version = base.version + 1
        self.progress = dict(
            base.progress
            or dict.fromkeys(map(id_marks.complete, id_marks.TABLES_WITH_ID), 1)
        )
        self.store = store
        self._kept = dict(base.datasets)
        self._added: dict[str, DataFrame] = {}
        self._partitionings = {
            name: dataset.partitioning for name, dataset in base.datasets.items()
        }
        self._bucket_counts = {
            name: buckets.infer_bucket_count(dataset.folders)
            for name, dataset in base.datasets.items()
        }

    def __getitem__(self, name: str) -> DataFrame:
        staged_dfs = [self._added[name]] if name in self._added else []
        if name not in self._kept:
            return staged_dfs[0] if staged_dfs else self.base[name].limit(0)
        differs_from_base = self._kept.get(name) != self.base.datasets.get(name)
        return union_all(
            [
                (
                    self._kept[name].read(self.spark)
                    if differs_from_base
                    else self.base[name]
                ),
                *staged_dfs,
            ]
        )

    def __contains__(self, name: object) -> bool:
        return name in self._kept or name in self._added

    def __iter__(self) -> Iterator[str]:
        return iter({**self._kept, **self._added})

    def __len__(self) -> int:
        return len({*self._kept, *self._added})

    def near(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Read a dataset, pruning stored partitions to those of ``keys_df``. Unpartitioned data is read in full."""
        if name not in self._kept or not self._kept[name].partitioning:
            return self[name]
        staged_dfs = [self._added[name]] if name in self._added else []
        return union_all([self._kept[name].read(self.spark, keys_df), *staged_dfs])

    def partition(self, name: str, partition_expr: str) -> None:
        """Set a dataset's partitioning for this and later jobs, unless already set. Existing rows are rewritten once."""
        if not self._partitionings.get(name):
            self._bucket_counts[name], self._partitionings[name] = 0, partition_expr
            if name in self._kept:
                self.replace(name, self[name])

    def is_bucketed(self, name: str) -> bool:
        """Return whether a table is bucketed by its id."""
        return bool(self._bucket_counts.get(name))

    def bucket(self, name: str, count: int) -> None:
        """Bucket a table by id into ``count`` buckets, for this and later jobs. Existing rows are rewritten once."""
        df = self[name]
        self._bucket_counts[name], self._partitionings[name] = count, None
        self.replace(name, df)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a dataset. For a model table, select only the declared columns and cast them to its schema."""
        if name in MODEL:
            df = df.selectExpr(
                *(
                    f"CAST({f.name} AS {f.data_type}) AS {f.name}"
                    for f in MODEL[name].fields
                )
            )
        if self.is_bucketed(name):
            df = buckets.repartition_by_bucket(df, self._bucket_counts[name])
        self._added[name] = (
            self._added[name].unionByName(df) if name in self._added else df
        )

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a dataset with ``df``."""
        self.drop(name)
        self.append(name, df)

    def drop(self, name: str) -> None:
        """Drop a dataset from the next version."""
        self._kept.pop(name, None)
        self._added.pop(name, None)

    def take_out(
        self, name: str, row_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame | None:
        """Remove files with a row matching ``row_filter`` from the draft and return all their rows.

        Staged rows are always removed and returned too. Returns None if nothing was removed. The caller appends
        the rows to retain, so only the affected files are rewritten (copy-on-write).
        """
        removed_dfs = [self._added.pop(name)] if name in self._added else []
        if name in self._kept:
            removed_dfs += self._take_out_files(name, row_filter)
        return union_all(removed_dfs) if removed_dfs else None

    def report(self, name: str, df: DataFrame) -> None:
        """Append rows to a report, such as a quarantine table, with a ``version`` column that identifies the run."""
        self.append(name, df.withColumn("version", lit(self.version)))

    def adopt(self, name: str, folders: Sequence[str]) -> None:
        """Register existing Parquet folders as a model table's data, without copying or ever modifying them."""
        self._added.pop(name, None)
        self._partitionings.pop(name, None)
        qualified_paths = tuple(
            files.qualify_path(self.spark, folder) for folder in folders
        )
        self._kept[name] = Dataset(MODEL[name].schema, qualified_paths)
        self._bucket_counts[name] = buckets.infer_bucket_count(qualified_paths)
        for id_table in id_marks.id_columns(name):
            self.progress.pop(id_marks.complete(id_table), None)

    def last_id(self, name: str) -> int:
        """Return a table's id high-water mark. Logs reference deleted rows by id, so ids are never reused."""
        self._note_ids(
            name, self._added if id_marks.complete(name) in self.progress else self
        )
        self.progress[id_marks.complete(name)] = 1
        return self.progress[id_marks.last(name)]

    def commit(
        self, job: str, audit: Callable[[Snapshot], None] | None = None
    ) -> Snapshot:
        """Write all staged changes and publish them atomically.

        ``audit`` runs on the written files before publishing. If it raises, the store stays at its previous version.
        """
        untracked = [
            name
            for name in id_marks.TABLES_WITH_ID
            if id_marks.complete(name) not in self.base.progress
        ]
        replaced = [
            name
            for name in untracked
            if name in self.base and self._kept.get(name) != self.base.datasets[name]
        ]
        max_id_tasks = [
            partial(self._note_ids, name, {name: self.base[name]}) for name in replaced
        ]
        write_metrics = {
            name: id_marks.build_max_id_metrics(name) for name in self._added
        }
        results = run_concurrently(
            self.spark,
            [
                *(partial(self._write, *entry) for entry in write_metrics.items()),
                *max_id_tasks,
            ],
        )
        for metrics in write_metrics.values():
            id_marks.advance_high_water_marks(self.progress, metrics.figures)
        written = dict(zip(write_metrics, results, strict=False))
        snapshot = Snapshot(
            self.spark,
            self.version,
            self._kept | written,
            self.progress | {job: self.version},
        )
        if audit:
            audit(snapshot)
        self.store.record(snapshot, job)
        return snapshot

    def _write(self, name: str, metrics: WriteMetrics) -> Dataset:
        df, partition_expr, bucket_count = (
            self._added[name],
            self._partitionings.get(name),
            self._bucket_counts.get(name, 0),
        )
        df_schema = ", ".join(
            f"`{column}` {data_type}" for column, data_type in df.dtypes
        )
        if partition_expr:
            # Rebalancing writes a small partition as one file and splits a large one across many tasks.
            df = df.withColumn(_PART, expr(partition_expr)).hint("rebalance", _PART)
        existing_folders = self._kept[name].folders if name in self._kept else ()
        folder = self.store.write(name, metrics.watch(df), self.version, bucket_count)
        metrics.finish(
            partial(Dataset(df_schema, (folder,), partition_expr).read, self.spark)
        )
        return Dataset(
            MODEL[name].schema if name in MODEL else df_schema,
            (*existing_folders, folder),
            partition_expr,
        )

    def _take_out_files(
        self, name: str, row_filter: Callable[[DataFrame], DataFrame]
    ) -> list[DataFrame]:
        df = self[name]
        matches = (
            row_filter(df.withColumn("_file", col("_metadata.file_path")))
            .select("_file")
            .distinct()
            .collect()
        )
        if not matches:
            return []
        affected_files = {
            files.qualify_path(self.spark, unquote(file)) for (file,) in matches
        }
        unaffected_files = {
            files.qualify_path(self.spark, unquote(file)) for file in df.inputFiles()
        } - affected_files
        dataset = self._kept.pop(name)
        unaffected_folders = {*dataset.folders} - {
            _folder_of(file) for file in affected_files
        }
        if retained_paths := {
            folder if (folder := _folder_of(file)) in unaffected_folders else file
            for file in unaffected_files
        }:
            self._kept[name] = Dataset(
                dataset.schema, tuple(sorted(retained_paths)), dataset.partitioning
            )
        if self.is_bucketed(name):
            return [buckets.read(self.spark, dataset.schema, affected_files)]
        return [Dataset(dataset.schema, tuple(sorted(affected_files))).read(self.spark)]

    def _note_ids(self, name: str, tables: Mapping[str, DataFrame]) -> None:
        id_marks.advance_high_water_marks(
            self.progress, {id_marks.last(name): get_max_id(tables, name)}
        )


def _folder_of(file: str) -> str:
    """Return the output folder of the write that produced ``file``."""
    parent = file.rpartition("/")[0]
    grandparent, _, name = parent.rpartition("/")
    return grandparent if name.startswith(f"{_PART}=") else parent
