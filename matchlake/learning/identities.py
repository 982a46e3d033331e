"""Entity resolution across export records and stored users.

Match weights follow Fellegi and Sunter, "A Theory for Record Linkage" (1969), and are estimated without labels.
Records that share an email give each field's agreement rate for true matches (m-probability), and a value's frequency
gives the rate for non-matches (u-probability). Agreement on a rare value therefore has a high weight, while agreement
on a placeholder has none.

Linking uses match keys instead of pairwise comparisons. A combination of a record's values is conclusive if agreement
on it reaches the match threshold even when all the record's other values differ. Records that share a conclusive
combination are linked, as are records with the same full name whose emails differ by one letter, unless their birth
dates conflict.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    log,
    lower,
    regexp_replace,
    replace,
    sequence,
    split,
    translate,
    when,
    xxhash64,
)

from matchlake.functions.contact import phone_digits, nullify_placeholder_phone
from matchlake.functions.rules import any_of
from matchlake.functions.text import empty_to_null
from matchlake.model import Tables
from matchlake.operators.graph import connected_components, build_star_edges
from matchlake.operators.joins import lookup_join
from matchlake.sources.people import get_person_records
from matchlake.storage.scratch import materialize, materialize_to_parquet

# A match key must include one of these fields, because the others can be shared within a household.
PERSONAL_FIELDS = ("mailbox", "vorname", "geburtsdatum")
FIELDS = (*PERSONAL_FIELDS, "nachname", "telefonnummer", "address")
# Accented letters and their ASCII replacements.
ACCENTED = "àáâäçèéêëìíîïñòóôöùúûü"
PLAIN = "aaaaceeeeiiiinoooouuuu"
# An email whose records have a lower mean agreement rate is treated as shared by several people.
MIN_PERSONAL_EMAIL_AGREEMENT = 0.25


def link_identities(inputs: Tables, min_probability: float = 0.9) -> DataFrame:
    """Return (source, record_id, email, person_id) per readable record. ``person_id`` is deterministic but arbitrary.

    ``min_probability`` is the match probability that a combination of values must reach to link two records.
    """
    records = materialize_to_parquet(_normalize_fields(get_person_records(inputs)))
    agreement = materialize(_compute_person_agreement(records))
    total = max(records.count(), 1)
    nodes = materialize(_with_rarity_weights(_with_node_ids(records, agreement), total))

    # The prior odds that two records belong to the same person are about 1 / total.
    min_weight = math.log(total * min_probability / (1 - min_probability))
    match_keys = _build_weighted_match_keys(
        nodes, _estimate_agreement_rates(agreement), min_weight
    )
    fuzzy_edges = build_star_edges(
        _build_fuzzy_match_keys(nodes), having="min(geburtsdatum) <=> max(geburtsdatum)"
    )
    resolved = lookup_join(
        nodes,
        connected_components(
            build_star_edges(match_keys, having="bool_or(conclusive)").union(
                fuzzy_edges
            )
        ),
        "id",
    )
    return resolved.selectExpr(
        "source", "record_id", "email", "coalesce(component, id) AS person_id"
    )


def _build_fuzzy_match_keys(nodes: DataFrame) -> DataFrame:
    """Return (id, key, geburtsdatum), with keys hashed from the full name and variants of a non-shared email.

    The variants are the email itself and each single-letter deletion from its local part, so emails that differ by one
    substitution, deletion, insertion or transposition share a key. Digits are never deleted because they distinguish
    people with the same name.
    """
    candidates = nodes.filter("id = xxhash64(email)").dropna(
        subset=["email", "vorname", "nachname"]
    )
    positions_expr = "explode(sequence(0, instr(email, '@')))"
    variant_expr = "concat(left(email, place - 1), substr(email, place + 1))"
    return (
        candidates.select("id", "email", "vorname", "nachname", "geburtsdatum")
        .distinct()
        .withColumn("place", expr(positions_expr))
        .filter(r"place = 0 OR substr(email, place, 1) RLIKE r'\p{L}'")
        .selectExpr(
            "id", f"xxhash64(vorname, nachname, {variant_expr}) AS key", "geburtsdatum"
        )
    )


def _normalize_fields(records: DataFrame) -> DataFrame:
    """Normalize the match fields to strings, removing differences in case, accents and formatting."""
    return records.select(
        "source",
        "record_id",
        "email",
        _normalize_for_matching(get(split("email", r"@|\(at\)"), 0)).alias("mailbox"),
        _normalize_for_matching("vorname").alias("vorname"),
        _normalize_for_matching("nachname").alias("nachname"),
        col("geburtsdatum").cast("string").alias("geburtsdatum"),
        nullify_placeholder_phone(phone_digits("telefonnummer")).alias("telefonnummer"),
        _normalize_for_matching(concat("plz", "strasse", "hausnummer")).alias(
            "address"
        ),
    )


def _normalize_for_matching(text: Column | str) -> Column:
    """Lowercase the text, keep only letters and digits, and fold accents so that "ü", "ue" and "u" match."""
    unaccented = translate(replace(lower(text), lit("ß"), lit("ss")), ACCENTED, PLAIN)
    return empty_to_null(regexp_replace(unaccented, r"(?<=[aou])e|[^\p{L}\p{N}]", ""))


def _compute_person_agreement(records: DataFrame) -> DataFrame:
    """Return (person, field, rate): the pairwise agreement rate of non-null values per presumed person and field.

    People are identified by email, except for the mailbox field, where name and birth date are used instead.
    """
    keyed = records.withColumn(
        "name_and_date", concat("vorname", "geburtsdatum", "nachname")
    )
    unpivoted = keyed.unpivot(
        ["email", "name_and_date"], list(FIELDS), "field", "value"
    )
    values = unpivoted.selectExpr(
        "if(field = 'mailbox', name_and_date, email) AS person", "field", "value"
    ).dropna()
    counts = values.groupBy("person", "field", xxhash64("value")).agg(
        count("*").cast("double").alias("n")
    )
    rate = expr("try_divide(sum(n * (n - 1)), sum(n) * (sum(n) - 1)) AS rate")
    return counts.groupBy("person", "field").agg(rate).dropna()


def _estimate_agreement_rates(agreement: DataFrame) -> dict[str, float]:
    """Return each field's mean agreement rate across people, Laplace-smoothed so that it is never 0 or 1."""
    rates = agreement.groupBy("field").agg((F.sum("rate") + 1) / (count("*") + 2))
    return dict.fromkeys(FIELDS, 0.5) | dict(rates.collect())


def _with_node_ids(records: DataFrame, agreement: DataFrame) -> DataFrame:
    """Add a graph node ``id``: one per email, or one per record if the email is null or shared by several people."""
    mean_agreement = (
        agreement.filter("field <> 'mailbox'")
        .groupBy("person")
        .agg(avg("rate").alias("low_rate"))
    )
    joined = lookup_join(
        records,
        mean_agreement.filter(col("low_rate") < MIN_PERSONAL_EMAIL_AGREEMENT),
        {"email": "person"},
    )
    node_id_expr = "if(email IS NOT NULL AND low_rate IS NULL, xxhash64(email), xxhash64(source, record_id))"
    return joined.withColumn("id", expr(node_id_expr)).drop("low_rate")


def _with_rarity_weights(nodes: DataFrame, total: int) -> DataFrame:
    """Add ``<field>_rarity``: the negative log of the fraction of records that have the same value.

    The weight is null for values that occur in only one node, because they cannot produce a link.
    """
    record_key = ["source", "record_id"]
    unpivoted = nodes.unpivot(
        [*record_key, "id"], list(FIELDS), "field", "value"
    ).dropna()
    unpivoted = unpivoted.withColumn("value", xxhash64("field", "value"))
    value_stats = unpivoted.groupBy("value").agg(
        log(total / count("*")).alias("rarity"), expr("min(id) < max(id) AS shared")
    )
    rarity_weights = (
        lookup_join(unpivoted, value_stats.filter("shared"), "value", "inner")
        .groupBy(*record_key)
        .agg(
            *(
                expr(f"max(if(field = '{field}', rarity, NULL)) AS {field}_rarity")
                for field in FIELDS
            )
        )
    )
    return nodes.join(rarity_weights, record_key, "left")


def _build_weighted_match_keys(
    nodes: DataFrame, rates: Mapping[str, float], min_weight: float
) -> DataFrame:
    """Return (id, key, conclusive) for each combination of a record's values that could reach ``min_weight``."""
    is_selected = {
        field: expr(f"bit_get(choice, {bit}) = 1") for bit, field in enumerate(FIELDS)
    }
    agreement_weight = sum(
        when(is_selected[f], col(f"{f}_rarity") + math.log(rates[f])).otherwise(0)
        for f in FIELDS
    )
    disagreement_weight = sum(
        when(~is_selected[f] & isnotnull(f), math.log(1 - rates[f])).otherwise(0)
        for f in FIELDS
    )
    key = xxhash64(
        "choice", *(when(is_selected[field], col(field)) for field in FIELDS)
    )
    return (
        nodes.withColumn("choice", explode(sequence(lit(1), lit(2 ** len(FIELDS) - 1))))
        .filter(
            any_of(is_selected[field] for field in PERSONAL_FIELDS)
            & (agreement_weight >= min_weight)
        )
        .select(
            "id",
            key.alias("key"),
            (agreement_weight + disagreement_weight >= min_weight).alias("conclusive"),
        )
    )
