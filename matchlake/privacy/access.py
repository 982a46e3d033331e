"""Export a machine-readable copy of all data held on users who submit an access request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    concat_ws,
    expr,
    from_json,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    to_json,
    when,
)

from matchlake.concurrency import run_concurrently
from matchlake.functions.contact import email_key
from matchlake.model import MODEL, USERS, Tables
from matchlake.operators.frames import union_all
from matchlake.operators.joins import (
    broadcast_if_small,
    lookup_join,
    filter_existing_parents,
)
from matchlake.operators.keys import with_label
from matchlake.privacy.subjects import get_data_subjects
from matchlake.sources.requests import deduplicate_requests, get_unique_requests
from matchlake.storage.scratch import materialize

# Maps each list in an export document to its source table and the columns that reference the user.
LISTS = {
    "interests": ("interessiert_an", ["nutzer_id"]),
    "hobbies": ("nutzer_hobby", ["nutzer_id"]),
    "ratings": ("nutzer_hobby_praeferenz", ["nutzer_id"]),
    "likes_given": ("likes", ["liker_id"]),
    "likes_received": ("likes", ["liked_nutzer_id"]),
    "messages_sent": ("messages", ["sending_nutzer_id"]),
    "messages_received": ("messages", ["receiving_nutzer_id"]),
    "pictures": ("bild", ["nutzer_id"]),
    "friendships": ("freundschaften", ["nutzer_id_1", "nutzer_id_2"]),
}
REQUESTS = "requests"

_ROW_NUMBERS_PER_PARTITION = 2**33
# JSON options that preserve null fields and full timestamp precision.
JSON_FORMAT = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def export_subject_data(tables: Tables, requests: DataFrame, folder: str) -> None:
    """Write one document per requesting user as JSON Lines, along with the export requests that match no user.

    Output goes to ``<folder>/documents`` and ``<folder>/unmatched_requests``. Each document is written entry by entry
    from sorted rows, so it never has to fit in memory.
    """
    users = tables[USERS.name]
    export_requests = get_unique_requests(requests, "export").withColumn(
        "email_key", email_key("email")
    )
    unmatched = lookup_join(
        export_requests,
        users.select(email_key("email").alias("email_key")).distinct(),
        "email_key",
        "left_anti",
    )
    run_concurrently(
        requests.sparkSession,
        [
            lambda: _build_json_fragments(tables, requests).write.text(
                f"{folder}/documents", lineSep=" "
            ),
            lambda: unmatched.drop("email_key")
            .write.options(**JSON_FORMAT)
            .json(f"{folder}/unmatched_requests"),
        ],
    )


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per exported user with the e-mail, each list's length and the full JSON as ``document``.

    If a document is too large for a single value, the read fails with an error that names its file.
    """
    list_names = [*LISTS, REQUESTS]
    schema = "user struct<id: bigint, email: string>, " + ", ".join(
        f"{name} array<struct<>>" for name in list_names
    )
    parsed = spark.read.text(f"{folder}/documents").select(
        "value", inline(array(from_json("value", schema)))
    )
    lengths = [array_size(name).cast("bigint").alias(name) for name in list_names]
    return parsed.select(
        col("user.id").alias("nutzer_id"),
        "user.email",
        *lengths,
        col("value").alias("document"),
    )


def _build_json_fragments(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return all documents as ordered JSON fragments, with one row per header, list entry or list delimiter."""
    requesters = get_data_subjects(tables[USERS.name], requests, "export")
    labelled = with_label(
        requesters, tables["geschlecht"], "geschlecht_id", "geschlecht"
    )
    subjects = materialize(
        labelled.select(
            "id", "email_key", struct(*USERS.columns, "geschlecht").alias("user")
        )
    )
    entries = [
        (df.columns[1], df) for df in _build_list_entries(tables, requests, subjects)
    ]
    list_names = list(dict.fromkeys(name for name, _ in entries))

    header = concat(
        lit('{"user":'), to_json("user", JSON_FORMAT), lit(f',"{list_names[0]}":[')
    )
    delimiters = array(
        header, *(lit(f'],"{name}":[') for name in list_names[1:]), lit("]}")
    )
    parts = [subjects.select("id", posexplode(delimiters), lit(False))]
    for name, df in entries:
        parts.append(
            df.select(
                "subject",
                lit(list_names.index(name)),
                to_json(name, JSON_FORMAT),
                lit(True),
            )
        )

    sort_columns = ["section", "is_entry", "text"]
    follows_entry = col("is_entry") & lag("is_entry").over(
        Window.partitionBy("subject").orderBy(*sort_columns)
    )
    fragments = union_all(
        part.toDF("subject", "section", "text", "is_entry") for part in parts
    )
    ordered = fragments.withColumn(
        "comma", when(follows_entry, ",")
    ).sortWithinPartitions("subject", *sort_columns)
    is_first_in_partition = (
        monotonically_increasing_id() % _ROW_NUMBERS_PER_PARTITION == 0
    )
    flagged = ordered.withColumn("opens_file", is_first_in_partition)
    line_break = when(expr("section = 0 AND NOT is_entry AND NOT opens_file"), "\n")
    return flagged.select(concat_ws("", line_break, "comma", "text"))


def _build_list_entries(
    tables: Tables, requests: DataFrame, subjects: DataFrame
) -> list[DataFrame]:
    """Return a (subject, <list name>) DataFrame for each list and owner column, with one struct per entry."""
    subject_ids = broadcast_if_small(subjects.select("id"))
    entries = []
    for name, (table, owner_columns) in LISTS.items():
        for owner_column in owner_columns if table in tables else ():
            df = filter_existing_parents(tables[table], subject_ids, owner_column)
            for key in MODEL[table].foreign_keys:
                if key.parent != USERS.name:
                    df = with_label(df, tables[key.parent], key.column, "label")
            entries.append(
                df.select(
                    col(owner_column).alias("subject"), struct(*df.columns).alias(name)
                )
            )

    keyed_requests = requests.withColumn("email_key", email_key("email"))
    subject_requests = deduplicate_requests(
        lookup_join(
            keyed_requests,
            subjects.select("email_key").distinct(),
            "email_key",
            "left_semi",
        )
    )
    resolved = lookup_join(
        subject_requests,
        subjects.select("email_key", col("id").alias("subject")),
        "email_key",
        "inner",
    )
    return [
        *entries,
        resolved.select("subject", struct(*requests.columns).alias(REQUESTS)),
    ]
