"""Ingest exports into tables so that their files are decoded only once for all downstream jobs."""

from __future__ import annotations

from matchlake.sources.activity import parse_documents
from matchlake.sources.exports import Source, read_activity
from matchlake.sources.file_scan import Export
from matchlake.storage.scratch import materialize
from matchlake.storage.store import Snapshot, Store

DOCUMENTS = "user_documents"
REJECTED_FILES = "refused_files"
UNREADABLE_LINES = "unreadable_lines"


def ingest(export: Export, target: Store, name: str) -> Snapshot:
    """Write an export's records to the dataset ``name`` and report any rejected files."""
    transaction = target.begin()
    transaction.replace(name, export.records)
    if export.refused_files is not None:
        transaction.report(REJECTED_FILES, export.refused_files)
    return transaction.commit(f"ingest {name}")


def ingest_documents(source: Source, target: Store) -> Snapshot:
    """Store the user documents as typed columns. Malformed lines get a null ``doc`` and are quarantined."""
    parsed_df = materialize(
        parse_documents(read_activity(target.spark, source).records)
    )
    transaction = target.begin()
    transaction.replace(DOCUMENTS, parsed_df.drop("unreadable_json"))
    transaction.report(UNREADABLE_LINES, parsed_df.filter("doc IS NULL").drop("doc"))
    return transaction.commit(f"ingest {DOCUMENTS}")
