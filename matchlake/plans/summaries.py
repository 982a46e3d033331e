"""Summary views for inspecting the tables after a job."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    size,
    sort_array,
)

from matchlake.model import (
    GENDERS,
    HOBBIES,
    INTERESTS,
    LIKES,
    MESSAGES,
    USER_HOBBIES,
    RATINGS,
    USERS,
    Table,
    Tables,
)
from matchlake.operators.frames import literal_frame, union_all
from matchlake.operators.joins import prefilter, with_totals
from matchlake.operators.keys import with_email, with_label
from matchlake.plans.activity import ORIGINS, REPLAY_LOG, loaded_elements
from matchlake.plans.profiles import PROFILE_FIELDS


def flag_new_rows(before: Tables, after: Tables, table: Table) -> DataFrame:
    """Return a table's rows after a load, with ``is_new`` flagging primary keys that did not exist before."""
    existing_keys = (
        before[table.name]
        .select(*table.primary_key)
        .distinct()
        .withColumn("is_new", lit(False))
    )
    return (
        after[table.name]
        .join(existing_keys, list(table.primary_key), "left")
        .fillna(True, "is_new")
    )


def user_overview(tables: Tables) -> DataFrame:
    """Return one row per user with the merged profile and the user's totals from related tables."""
    users = with_label(
        tables[USERS.name], tables[GENDERS.name], "geschlecht_id", "geschlecht"
    )
    measures = {
        "interest_count": tables[INTERESTS.name].selectExpr("nutzer_id", "1"),
        "hobby_count": tables[USER_HOBBIES.name].selectExpr("nutzer_id", "1"),
        "rating_count": tables[RATINGS.name].selectExpr("nutzer_id", "1"),
        "rating_sum": tables[RATINGS.name].selectExpr("nutzer_id", "praeferenz"),
        "likes_sent": tables[LIKES.name].selectExpr("liker_id", "1"),
        "likes_received": tables[LIKES.name].selectExpr("liked_nutzer_id", "1"),
        "messages_sent": tables[MESSAGES.name].selectExpr("sending_nutzer_id", "1"),
        "messages_received": tables[MESSAGES.name].selectExpr(
            "receiving_nutzer_id", "1"
        ),
    }
    return with_totals(users, measures).select(
        "email", "id", *PROFILE_FIELDS, *measures
    )


def elements_by_email(tables: Tables) -> DataFrame:
    """Return likes and messages loaded from documents, with their source position and sender and recipient e-mails."""
    with_sender = with_email(
        loaded_elements(tables), tables[USERS.name], "from_id", "from_email"
    )
    return with_email(with_sender, tables[USERS.name], "to_id", "to_email").select(
        "kind",
        "seq",
        "pos",
        "from_email",
        "to_email",
        "body",
        "zeitstempel",
        "conversation_id",
    )


def replayed_elements(tables: Tables) -> DataFrame:
    """Left join the replay outcomes to ``elements_by_email``, looking up only the replayed elements."""
    log = tables[REPLAY_LOG].drop("version")
    join_keys = ["kind", "seq", "pos"]
    origins = prefilter(log.select(*join_keys))(tables[ORIGINS])
    return log.join(elements_by_email({**tables, ORIGINS: origins}), join_keys, "left")


def hobby_lists(tables: Tables) -> DataFrame:
    """Return (id, hobby_count, hobbies) per user with hobbies. List length is bounded by the hobby table's size."""
    user_hobbies = with_label(
        tables[USER_HOBBIES.name],
        tables[HOBBIES.name],
        "hobby_id",
        "hobby_name",
        "inner",
    )
    hobby_names = sort_array(collect_set("hobby_name"))
    return user_hobbies.groupBy(col("nutzer_id").alias("id")).agg(
        size(hobby_names).cast("bigint").alias("hobby_count"),
        array_join(hobby_names, "|").alias("hobbies"),
    )


def remaining_activity(tables: Tables) -> DataFrame:
    """Count the likes and messages each user sent or received, and the messages whose other participant was erased."""
    likes = tables[LIKES.name]
    messages = tables[MESSAGES.name]
    anonymous_messages = messages.filter(
        "sending_nutzer_id IS NULL OR receiving_nutzer_id IS NULL"
    )

    def explode_participants(df: DataFrame, table: Table) -> DataFrame:
        participant_ids = array_distinct(
            array(*(key.column for key in table.foreign_keys))
        )
        return df.select(explode(participant_ids), lit(1))

    measures = {
        "like_count": explode_participants(likes, LIKES),
        "message_count": explode_participants(messages, MESSAGES),
        "anonymous_messages": explode_participants(anonymous_messages, MESSAGES),
    }
    return with_totals(tables[USERS.name].select("id"), measures).withColumnRenamed(
        "id", "nutzer_id"
    )


def row_counts(
    spark: SparkSession, table_names: Iterable[str], states: Mapping[str, Tables]
) -> DataFrame:
    """Return one row per ``table_name``, with a row count column for each of the named ``states``."""
    table_names = list(table_names)
    placeholders = literal_frame(
        spark,
        [{"table_name": name} for name in table_names],
        "table_name string, state string",
    )
    tagged_dfs = [
        tables[name].select(lit(name).alias("table_name"), lit(state).alias("state"))
        for state, tables in states.items()
        for name in table_names
    ]
    counts = [count_if(col("state") == state).alias(state) for state in states]
    return union_all([placeholders, *tagged_dfs]).groupBy("table_name").agg(*counts)


def table_layouts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each table's schema (column name, position and data type) and row count."""
    columns = [
        {
            "table_name": name,
            "column_name": column,
            "position": position,
            "data_type": data_type,
        }
        for name, df in tables.items()
        for position, (column, data_type) in enumerate(df.dtypes, 1)
    ]
    schemas = literal_frame(
        spark,
        columns,
        "table_name string, column_name string, position int, data_type string",
    )
    return schemas.join(row_counts(spark, tables, {"row_count": tables}), "table_name")
