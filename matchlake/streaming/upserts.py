"""A keyed table that supports streaming upserts without a full rewrite on every micro-batch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct

from matchlake.model import Tables
from matchlake.operators.frames import union_all
from matchlake.operators.joins import filter_by_keys, measured
from matchlake.storage.store import Draft


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: each batch appends only its changed rows, and readers take the latest row per key.

    Once ``max_batches`` have accumulated, the next batch compacts them. The ``partitioning`` expression may
    use only key columns, so that all changes to a row land in the same partition.
    """

    name: str
    key: tuple[str, ...]
    partitioning: str | None = None
    max_batches: int = 32

    def read(self, tables: Tables) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        return self._latest(tables[self.name])

    def find(
        self, draft: Draft, keys_df: DataFrame, near: DataFrame | None = None
    ) -> DataFrame:
        """Look up the current rows matching ``keys_df``, which has a subset of the key columns.

        Partitions are pruned using ``near`` if given, otherwise ``keys_df``. Only matching rows are shuffled.
        """
        lookup_keys, size = measured(keys_df.distinct())
        return self._latest(
            filter_by_keys(
                draft.near(self.name, lookup_keys if near is None else near),
                lookup_keys,
                size,
            )
        )

    def stage(
        self, draft: Draft, df: DataFrame, removed_keys: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete ``removed_keys``. The two sets of keys must be disjoint."""
        if self.partitioning:
            draft.partition(self.name, self.partitioning)
        changes = [df.withColumn("removed", lit(False))]
        if removed_keys is not None:
            changes.append(removed_keys.select(*self.key, lit(True).alias("removed")))
        draft.report(self.name, union_all(changes, fill_missing=True))

        if (
            self.name in draft.base
            and len(draft.base.datasets[self.name].folders) >= self.max_batches
        ):
            metadata_columns = {"removed": lit(False), "version": lit(draft.version)}
            draft.replace(self.name, self.read(draft).withColumns(metadata_columns))

    def _latest(self, changes: DataFrame) -> DataFrame:
        value_columns = [
            column for column in changes.columns if column not in (*self.key, "version")
        ]
        latest_df = changes.groupBy(*self.key).agg(
            max_by(struct(*value_columns), "version").alias("latest")
        )
        return (
            latest_df.select(*self.key, "latest.*")
            .filter("NOT removed")
            .drop("removed")
        )
