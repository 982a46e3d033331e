"""Declarative definitions of the platform's ten tables.

Parquet enforces no constraints, so these definitions drive everything a database would normally handle:
schemas, defaults, integrity checks, ON DELETE actions and the DDL of the database sink.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]

MIN_RATING = -100
MAX_RATING = 100

# Response statuses for a like or friend request.
ACCEPTED = "accepted"
DECLINED = "declined"


class OnDelete(Enum):
    """The referential action applied to a row when its parent row is deleted."""

    CASCADE = "CASCADE"
    SET_NULL = "SET NULL"


class Default(Enum):
    """The default value for a column omitted from an insert."""

    NULL = "null"
    FALSE = "false"
    LOAD_TIME = "load time"


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` is measured in code points."""

    name: str
    data_type: str
    required: bool = False
    max_length: int | None = None
    default: Default = Default.NULL


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values reference the ``id`` of ``parent``."""

    column: str
    parent: str
    on_delete: OnDelete = OnDelete.CASCADE


@dataclass(frozen=True)
class UniqueKey:
    """A unique constraint on the rows matching ``where``. Keys that contain a null never conflict."""

    rule: str
    columns: tuple[str, ...]
    where: str | None = None
    as_email: bool = False


@dataclass(frozen=True)
class Check:
    """A SQL check constraint, violated when its condition is false. A null result passes."""

    rule: str
    condition: str


@dataclass(frozen=True)
class Table:
    """A table definition with its constraints."""

    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...] = ("id",)
    foreign_keys: tuple[ForeignKey, ...] = ()
    unique_keys: tuple[UniqueKey, ...] = ()
    checks: tuple[Check, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)

    @property
    def required(self) -> list[str]:
        return [
            field.name
            for field in self.fields
            if field.required or field.name in self.primary_key
        ]

    @property
    def max_lengths(self) -> dict[str, int]:
        return {
            field.name: field.max_length for field in self.fields if field.max_length
        }


GENDERS = Table(
    "geschlecht",
    (
        Field("id", "bigint"),
        Field("geschlechtsidentitaet", "string", required=True, max_length=100),
    ),
    unique_keys=(UniqueKey("label", ("geschlechtsidentitaet",)),),
)

HOBBIES = Table(
    "hobby",
    (
        Field("id", "bigint"),
        Field("hobby_name", "string", required=True, max_length=100),
    ),
    unique_keys=(UniqueKey("label", ("hobby_name",)),),
)

USERS = Table(
    "nutzer",
    (
        Field("id", "bigint"),
        Field("nachname", "string", max_length=100),
        Field("vorname", "string", max_length=100),
        Field("geburtsdatum", "date"),
        Field("telefonnummer", "string", max_length=30),
        Field("email", "string", required=True, max_length=320),
        Field("strasse", "string", max_length=100),
        Field("hausnummer", "string", max_length=100),
        Field("plz", "string", max_length=10),
        Field("ort", "string", max_length=100),
        Field("geschlecht_id", "bigint"),
        Field("updated_at", "timestamp", required=True, default=Default.LOAD_TIME),
        Field("created_at", "timestamp", required=True, default=Default.LOAD_TIME),
    ),
    foreign_keys=(ForeignKey("geschlecht_id", "geschlecht", OnDelete.SET_NULL),),
    unique_keys=(UniqueKey("email", ("email",), as_email=True),),
)

INTERESTS = Table(
    "interessiert_an",
    (Field("nutzer_id", "bigint"), Field("interesse", "bigint")),
    primary_key=("nutzer_id", "interesse"),
    foreign_keys=(
        ForeignKey("nutzer_id", "nutzer"),
        ForeignKey("interesse", "geschlecht"),
    ),
)

USER_HOBBIES = Table(
    "nutzer_hobby",
    (Field("nutzer_id", "bigint"), Field("hobby_id", "bigint")),
    primary_key=("nutzer_id", "hobby_id"),
    foreign_keys=(ForeignKey("nutzer_id", "nutzer"), ForeignKey("hobby_id", "hobby")),
)

RATINGS = Table(
    "nutzer_hobby_praeferenz",
    (
        Field("nutzer_id", "bigint"),
        Field("hobby_id", "bigint"),
        Field("praeferenz", "int", required=True),
    ),
    primary_key=("nutzer_id", "hobby_id"),
    foreign_keys=(ForeignKey("nutzer_id", "nutzer"), ForeignKey("hobby_id", "hobby")),
    checks=(
        Check("rating_range", f"praeferenz BETWEEN {MIN_RATING} AND {MAX_RATING}"),
    ),
)

LIKES = Table(
    "likes",
    (
        Field("liker_id", "bigint"),
        Field("liked_nutzer_id", "bigint"),
        Field("zustand", "string", max_length=100),
        Field("zeitstempel", "timestamp", default=Default.LOAD_TIME),
    ),
    primary_key=("liker_id", "liked_nutzer_id"),
    foreign_keys=(
        ForeignKey("liker_id", "nutzer"),
        ForeignKey("liked_nutzer_id", "nutzer"),
    ),
    checks=(Check("self_like", "liker_id <> liked_nutzer_id"),),
)

MESSAGE_KEY = UniqueKey(
    "message_key",
    ("sending_nutzer_id", "receiving_nutzer_id", "conversation_id", "zeitstempel"),
)

MESSAGES = Table(
    "messages",
    (
        Field("id", "bigint"),
        Field("receiving_nutzer_id", "bigint"),
        Field("sending_nutzer_id", "bigint"),
        Field("content", "string"),
        Field("zeitstempel", "timestamp", default=Default.LOAD_TIME),
        Field("conversation_id", "bigint"),
    ),
    foreign_keys=(
        ForeignKey("receiving_nutzer_id", "nutzer", OnDelete.SET_NULL),
        ForeignKey("sending_nutzer_id", "nutzer", OnDelete.SET_NULL),
    ),
    unique_keys=(MESSAGE_KEY,),
)

PICTURES = Table(
    "bild",
    (
        Field("id", "bigint"),
        Field("bild_in_bytes", "binary"),
        Field("ist_profilbild", "boolean", required=True, default=Default.FALSE),
        Field("link", "string"),
        Field("nutzer_id", "bigint", required=True),
    ),
    foreign_keys=(ForeignKey("nutzer_id", "nutzer"),),
    unique_keys=(UniqueKey("profile_picture", ("nutzer_id",), where="ist_profilbild"),),
    checks=(Check("picture_content", "bild_in_bytes IS NOT NULL OR link IS NOT NULL"),),
)

FRIENDSHIPS = Table(
    "freundschaften",
    (
        Field("nutzer_id_1", "bigint"),
        Field("nutzer_id_2", "bigint"),
        Field("zustand", "string", max_length=100),
        Field("send_at", "timestamp", default=Default.LOAD_TIME),
        Field("responded_at", "timestamp"),
    ),
    primary_key=("nutzer_id_1", "nutzer_id_2"),
    foreign_keys=(
        ForeignKey("nutzer_id_1", "nutzer"),
        ForeignKey("nutzer_id_2", "nutzer"),
    ),
    checks=(
        Check("friend_order", "nutzer_id_1 < nutzer_id_2"),
        Check("self_friendship", "nutzer_id_1 <> nutzer_id_2"),
    ),
)

# Dependency order: parent tables come before the tables that reference them.
MODEL = {
    table.name: table
    for table in (
        GENDERS,
        HOBBIES,
        USERS,
        INTERESTS,
        USER_HOBBIES,
        RATINGS,
        LIKES,
        MESSAGES,
        PICTURES,
        FRIENDSHIPS,
    )
}

# User columns that a load or a correction may update, in addition to the gender.
MASTER_DATA = (
    "nachname",
    "vorname",
    "geburtsdatum",
    "telefonnummer",
    "strasse",
    "hausnummer",
    "plz",
    "ort",
)


def get_table_definitions(tables: Tables) -> list[Table]:
    """Return the definitions of the model tables present in ``tables``, parents first."""
    return [table for table in MODEL.values() if table.name in tables]


def group_by_dependency_level(tables: Tables) -> list[list[Table]]:
    """Group tables into levels that reference only earlier levels, so tables in a level can be processed in parallel."""
    depth: dict[str, int] = {}
    for table in MODEL.values():
        depth[table.name] = max(
            (depth[key.parent] + 1 for key in table.foreign_keys), default=0
        )
    return [
        [table for table in get_table_definitions(tables) if depth[table.name] == level]
        for level in sorted({*depth.values()})
    ]


def get_referencing_keys(tables: Tables, parent: str) -> list[tuple[Table, ForeignKey]]:
    """Return a (table, foreign key) pair for each foreign key in ``tables`` that references ``parent``."""
    return [
        (table, key)
        for table in get_table_definitions(tables)
        for key in table.foreign_keys
        if key.parent == parent
    ]
