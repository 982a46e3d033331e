"""Reader for a data folder, which contains one Parquet table ``<name>.parquet`` per export and stored table."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from matchlake.model import MODEL
from matchlake.operators.frames import rebalance_file_scan
from matchlake.sources.activity import ACTIVITY_SCHEMA
from matchlake.sources.exports import Source
from matchlake.sources.hobby_xml import HOBBY_XML_SCHEMA
from matchlake.sources.requests import REQUEST_SCHEMA
from matchlake.sources.reviews import DECISION_SCHEMA, REVIEW_SCHEMA
from matchlake.sources.sheet import SHEET_SCHEMA
from matchlake.storage import files
from matchlake.storage.scratch import new_scratch_path
from matchlake.storage.store import Snapshot, Store

# Model tables stored under an alias in a data folder, for jobs that explicitly request them.
STORED_TABLE_ALIASES = {
    "bild": "stored_pictures",
    "freundschaften": "stored_friendships",
}
SCHEMAS = {
    "profile_sheet": SHEET_SCHEMA,
    "hobby_xml": HOBBY_XML_SCHEMA,
    "activity_docs": ACTIVITY_SCHEMA,
    "account_requests": REQUEST_SCHEMA,
    "identity_reviews": REVIEW_SCHEMA,
    "moderation_decisions": DECISION_SCHEMA,
    **{name: table.schema for name, table in MODEL.items()},
    **{alias: MODEL[name].schema for name, alias in STORED_TABLE_ALIASES.items()},
}
_COSTLY_TO_PARSE = ("hobby_xml", "activity_docs")


class DataFolder(Mapping[str, DataFrame]):
    """Read-only access to the tables of a data folder, each with its declared schema."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)

    def __getitem__(self, name: str) -> DataFrame:
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        return rebalance_file_scan(df) if name in _COSTLY_TO_PARSE else df

    def __contains__(self, name: object) -> bool:
        return name in self._names

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    @cached_property
    def _names(self) -> list[str]:
        file_names = files.list_names(self.spark, self.root)
        return [name for name in SCHEMAS if f"{name}.parquet" in file_names]

    def path(self, name: str) -> str:
        """Return the table's Parquet path."""
        return f"{self.root}/{name}.parquet"

    def source(self, name: str) -> Source:
        """Return a ``Source`` for loading the named export."""
        return Source(self.path(name))

    def stored_names(self) -> list[str]:
        """Return the names of the model tables present in the folder."""
        return [name for name in self if name in MODEL]

    def whole_model(self) -> dict[str, DataFrame]:
        """Return all ten model tables, including the picture and friendship tables stored under aliases."""
        return {name: self[self._kept_as(name)] for name in MODEL}

    def adopt_into(self, store: Store, *names: str) -> Snapshot:
        """Register the named tables in a store without copying their data."""
        transaction = store.begin()
        for name in names:
            transaction.adopt(name, [self.path(self._kept_as(name))])
        return transaction.commit("adopt")

    def sandbox(self, *names: str) -> Store:
        """Create a scratch store seeded with the named tables, so a job can run without modifying the originals."""
        store = Store(self.spark, new_scratch_path(self.spark, "sandbox"))
        if names:
            self.adopt_into(store, *names)
        return store

    def _kept_as(self, name: str) -> str:
        return name if name in self else STORED_TABLE_ALIASES.get(name, name)
