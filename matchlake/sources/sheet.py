"""Schema and cleaning for the profile sheet: eight string columns per person, most holding multiple values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

from matchlake.functions.contact import (
    address_parts,
    email_key,
    name_parts,
    phone_digits,
)
from matchlake.functions.genders import (
    GENDER_SYNONYMS,
    Synonyms,
    gender_label,
    interest_labels,
)
from matchlake.functions.ratings import hobby_ratings
from matchlake.functions.times import german_date

# Accepted header names for each column, with the most common one first.
HEADERS = {
    "name": ("Nachname, Vorname",),
    "address": ("Straße Nr, PLZ Ort", "Straße Nr, PLZ, Ort"),
    "phone": ("Telefon",),
    "hobbies": (
        "Hobby1 %Prio1%; Hobby2 %Prio2%; Hobby3 %Prio3%; Hobby4 %Prio4%; Hobby5 %Prio5%;",
    ),
    "email": ("E-Mail",),
    "gender": ("Geschlecht (m/w/nonbinary)", "Geschlecht"),
    "interest": ("Interessiert an",),
    "birthdate": ("Geburtsdatum",),
}
SHEET_COLUMNS = tuple(HEADERS)
# Files missing any of these columns are rejected. Other missing columns are read as null.
REQUIRED_COLUMNS = ("email", "gender", "interest")
MISSING_COLUMNS_PREFIX = "missing columns: "

SHEET_SCHEMA = "seq bigint, workbook string, " + ", ".join(
    f"{column} string" for column in SHEET_COLUMNS
)


def cleaned_sheet_columns(
    signed: bool = False, synonyms: Synonyms = GENDER_SYNONYMS
) -> list[Column]:
    """Return expressions that parse a sheet row into typed scalars and the ``interests`` and ``ratings`` arrays."""
    return [
        email_key("email").alias("email"),
        *name_parts("name"),
        german_date(col("birthdate")).alias("geburtsdatum"),
        phone_digits("phone").alias("telefonnummer"),
        *address_parts("address"),
        gender_label("gender", synonyms).alias("geschlecht"),
        interest_labels("interest", synonyms).alias("interests"),
        hobby_ratings("hobbies", signed).alias("ratings"),
    ]
