"""Find the superseded files that must be deleted to complete an erasure. The library itself never deletes them."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from matchlake.model import MODEL, USERS
from matchlake.operators.frames import empty_frame, union_all
from matchlake.operators.joins import materialize_for_join
from matchlake.privacy import suppression
from matchlake.privacy.traces import (
    ERASURE_LOG,
    LOGS_BY_ID,
    TRACED_COLUMN,
    extract_email_keys,
    has_unparseable_record,
    flag_subject_rows,
)
from matchlake.storage.store import Snapshot, Store


def find_files_with_erased_subjects(target: Store) -> DataFrame:
    """Return (dataset, file) for each superseded file in the target or its staging areas containing an erased subject.

    Subjects are identified by the ids in the erasure log and by the suppression list. Unparseable records count as
    matches, since they cannot be searched. So does any e-mail if there is no suppression list, and any file of a
    dataset with no schema recorded in any version.
    """
    key = suppression.get_suppression_key(target.begin())
    current = target.current()
    paths = target.superseded_folders()
    match_dfs = [empty_frame(target.spark, "dataset string, file string")]
    email_dfs = [
        empty_frame(target.spark, "dataset string, file string, email_key string")
    ]
    for store in (target, *target.staging_areas()):
        tables = store.current()
        erased_ids = _get_erased_ids(tables)
        for name, dataset_paths in _group_paths_by_dataset(store, paths).items():
            source_columns = {"dataset": lit(name), "file": col("_metadata.file_path")}
            reader = target.spark.read.option("recursiveFileLookup", True)
            if (definition := MODEL.get(name) or tables.datasets.get(name)) is None:
                match_dfs.append(
                    reader.load(dataset_paths, "binaryFile").withColumns(source_columns)
                )
            elif name not in LOGS_BY_ID:
                df = (
                    reader.schema(definition.schema)
                    .parquet(*dataset_paths)
                    .withColumns(source_columns)
                )
                match_dfs.append(
                    flag_subject_rows(name, df, erased_ids).filter(
                        col(TRACED_COLUMN) | has_unparseable_record(df)
                    )
                )
                email_dfs.append(extract_email_keys(df, *source_columns))
    email_keys = union_all(email_dfs)
    match_dfs.append(
        suppression.find_suppressed_rows(email_keys, current, key)
        if key
        else email_keys
    )
    return union_all(df.select("dataset", "file") for df in match_dfs).distinct()


def _get_erased_ids(tables: Snapshot) -> DataFrame:
    if ERASURE_LOG not in tables:
        return empty_frame(tables.spark, "id bigint")
    erased_users = tables[ERASURE_LOG].filter(col("table_name") == USERS.name)
    return materialize_for_join(
        erased_users.select(col("row_key").try_cast("bigint").alias("id")).distinct()
    )


def _group_paths_by_dataset(store: Store, paths: list[str]) -> dict[str, list[str]]:
    paths_by_dataset = defaultdict(list)
    data_prefix = f"{store.root}/data/"
    for path in paths:
        if path.startswith(data_prefix):
            paths_by_dataset[path.removeprefix(data_prefix).partition("/")[0]].append(
                path
            )
    return paths_by_dataset
