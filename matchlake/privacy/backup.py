"""Create encrypted backups of the ten tables and restore them without the users erased since the backup.

Rows are encrypted with AES-GCM, using the table name as additional authenticated data. Small tables are encrypted row
by row as JSON, and large ones in compressed Arrow blocks, since cipher setup costs far more than encrypting a row. An
encrypted manifest of row counts and checksums detects rows that are missing, duplicated or from another backup.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aes_encrypt,
    array,
    col,
    from_json,
    inline,
    lit,
    struct,
    to_json,
    try_aes_decrypt,
    xxhash64,
    zeroifnull,
)

from matchlake.concurrency import run_concurrently
from matchlake.model import MODEL, Tables
from matchlake.operators.frames import literal_frame, union_all
from matchlake.operators.slices import slices
from matchlake.plans.pictures import ORIGINS as PICTURE_ORIGINS
from matchlake.privacy.access import JSON_FORMAT
from matchlake.privacy.encryption import key_literal
from matchlake.privacy.erasure import stage_erase_requests
from matchlake.privacy.rectification import RECTIFICATION_LOG
from matchlake.privacy.safeguards import TRAVELLING_MARKS, take_over
from matchlake.privacy.suppression import SUPPRESSION_LIST
from matchlake.privacy.traces import ERASURE_LOG, REQUEST_LOG
from matchlake.storage.id_marks import TABLES_WITH_ID, last, advance_high_water_marks
from matchlake.storage.store import Progress, Snapshot, Store

# Below this threshold, row-by-row encryption is faster than starting a Python worker.
MIN_ROWS_FOR_BLOCKS = 10_000
# Keep blocks small because Spark reads thousands of Parquet values per batch.
MAX_BLOCK_BYTES = 64 * 1024

_BLOCK_ROWS = "block_rows"
_MANIFEST = "contents"
_MANIFEST_SCHEMA = "name string, row_count bigint, checksum decimal(38, 0)"
_MARKS = "marks"
_MARKS_SCHEMA = "mark string, value string"
# These logs tell later jobs which requests have been applied. They are only valid with tables from the same snapshot.
_LOG_TABLES = (REQUEST_LOG, RECTIFICATION_LOG, PICTURE_ORIGINS)


def back_up(tables: Tables, target: Store, key: bytes) -> Snapshot:
    """Back up every row of the ten tables, valid or not. The backup is complete once its manifest is committed.

    Also includes the picture key name, the id high-water marks, the suppression list and the logs later jobs need.
    """
    plaintext_tables = {
        name: tables[name].select(*table.columns) for name, table in MODEL.items()
    }
    auxiliary_tables = {
        name: tables[name]
        for name in (SUPPRESSION_LIST, ERASURE_LOG, *_LOG_TABLES)
        if name in tables
    }
    marks = {
        **_read_progress_marks(tables),
        "schemas": {name: df.schema.toDDL() for name, df in auxiliary_tables.items()},
    }
    mark_rows = [
        {"mark": mark, "value": json.dumps(value)} for mark, value in marks.items()
    ]
    plaintext_tables |= {
        **auxiliary_tables,
        _MARKS: literal_frame(target.spark, mark_rows, _MARKS_SCHEMA),
    }

    draft = target.begin()
    for name in (
        _MANIFEST,
        *(f"sealed_{name}" for name in get_encrypted_tables(draft.base)),
    ):
        draft.drop(name)
    counts = run_concurrently(
        target.spark, [df.count for df in plaintext_tables.values()]
    )
    for (name, df), count in zip(plaintext_tables.items(), counts, strict=True):
        encrypt = _encrypt_blocks if count >= MIN_ROWS_FOR_BLOCKS else _encrypt_rows
        draft.append(f"sealed_{name}", encrypt(df, name, key))
    snapshot = draft.commit("back_up")
    return target.save(
        "record contents",
        **{
            _MANIFEST: _encrypt_rows(
                _build_manifest(get_encrypted_tables(snapshot)), _MANIFEST, key
            )
        },
    )


def get_encrypted_tables(backup: Snapshot) -> Tables:
    """Return a backup's encrypted rows or blocks, keyed by table name."""
    return {
        name.removeprefix("sealed_"): backup[name]
        for name in backup
        if name.startswith("sealed_")
    }


def get_backup_row_counts(backup: Snapshot) -> DataFrame:
    """Return (table_name, rows_backed_up) for every table in a backup."""
    return _build_manifest(get_encrypted_tables(backup)).selectExpr(
        "name AS table_name", "row_count AS rows_backed_up"
    )


def restore(
    backup: Snapshot, key: bytes, requests: DataFrame, target: Store, now: datetime
) -> Snapshot:
    """Restore the backup's tables in one commit after applying erase requests. Erased rows are never written.

    Encrypted pictures remain encrypted, and later loads need their key. If the backup or the target has a suppression
    list, the target must be opened with the suppression key, and users on either list are erased as well.
    A wrong key or a corrupt or incomplete backup raises an error, and nothing is committed.
    """
    if _MANIFEST not in backup:
        raise ValueError("the backup is incomplete")
    encrypted_tables = get_encrypted_tables(backup)
    if {
        *_decrypt_rows(backup[_MANIFEST], _MANIFEST, key, _MANIFEST_SCHEMA).collect()
    } != {*_build_manifest(encrypted_tables).collect()}:
        raise ValueError("the key is wrong, or the backup is damaged")

    mark_rows = (
        _decrypt_rows(encrypted_tables[_MARKS], _MARKS, key, _MARKS_SCHEMA).collect()
        if _MARKS in encrypted_tables
        else []
    )
    marks = {mark: json.loads(value) for mark, value in mark_rows}
    schemas = {name: table.schema for name, table in MODEL.items()} | marks.get(
        "schemas", {}
    )
    decrypted_tables = {
        name: _decrypt_rows(encrypted_tables[name], name, key, schema)
        for name, schema in schemas.items()
    }

    draft = target.begin()
    for name in (*MODEL, *_LOG_TABLES):
        draft.drop(name)
    # Keep the target's erasure log if it exists, since it is more up to date than the backup's.
    for name in (*MODEL, *_LOG_TABLES, ERASURE_LOG):
        if name in decrypted_tables and name not in draft:
            draft.append(name, decrypted_tables[name])
    take_over(draft, marks, decrypted_tables)
    return draft.commit("restore", stage_erase_requests(draft, requests, now).audit)


def _read_progress_marks(tables: Tables) -> Progress:
    progress = tables.progress if isinstance(tables, Snapshot) else {}
    marks = {mark: progress[mark] for mark in TRAVELLING_MARKS if mark in progress}
    existing_ids = union_all(
        tables[name].select(lit(last(name)).alias("mark"), "id")
        for name in TABLES_WITH_ID
    )
    advance_high_water_marks(
        marks, dict(existing_ids.dropna().groupBy("mark").max().collect())
    )
    return marks


def _encrypt_column(plaintext: Column, name: str, key: bytes) -> Column:
    return aes_encrypt(plaintext, key_literal(key), lit("GCM"), aad=lit(name)).alias(
        "sealed"
    )


def _encrypt_rows(rows: DataFrame, name: str, key: bytes) -> DataFrame:
    return rows.select(_encrypt_column(to_json(struct("*"), JSON_FORMAT), name, key))


def _encrypt_blocks(rows: DataFrame, name: str, key: bytes) -> DataFrame:
    if name in MODEL:
        rows = rows.select(
            *(col(field.name).cast(field.data_type) for field in MODEL[name].fields)
        )
    blocks = rows.mapInArrow(_serialize_blocks, f"block binary, {_BLOCK_ROWS} bigint")
    return blocks.select(_encrypt_column(col("block"), name, key), _BLOCK_ROWS)


def _decrypt_rows(rows: DataFrame, name: str, key: bytes, schema: str) -> DataFrame:
    plaintext = try_aes_decrypt("sealed", key_literal(key), lit("GCM"), aad=lit(name))
    if _BLOCK_ROWS in rows.columns:
        return rows.select(plaintext.alias("block")).mapInArrow(
            _deserialize_blocks, schema
        )
    return rows.select(
        inline(array(from_json(plaintext.cast("string"), schema, JSON_FORMAT)))
    )


def _serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in slices(batches, MAX_BLOCK_BYTES):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.RecordBatch.from_pydict(
            {"block": [sink.getvalue().to_pybytes()], _BLOCK_ROWS: [batch.num_rows]}
        )


def _deserialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch["block"]:
            if not block.is_valid:
                raise ValueError("the key is wrong, or the backup is damaged")
            yield from pa.ipc.open_stream(block.as_py())


def _build_manifest(encrypted_tables: Tables) -> DataFrame:
    def build_entry(name: str, rows: DataFrame) -> DataFrame:
        count = (
            zeroifnull(F.sum(_BLOCK_ROWS))
            if _BLOCK_ROWS in rows.columns
            else F.count("*")
        )
        checksum = F.sum(xxhash64("sealed").cast("decimal(38, 0)"))
        return rows.agg(
            lit(name).alias("name"),
            count.alias("row_count"),
            checksum.alias("checksum"),
        )

    return union_all(build_entry(name, df) for name, df in encrypted_tables.items())
