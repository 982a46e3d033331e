"""Scan the raw exports for erased data subjects, whom a later load would reintroduce."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    explode,
    isnotnull,
    lit,
    posexplode,
)

from matchlake.functions.contact import email_key
from matchlake.model import Tables
from matchlake.operators.frames import union_all
from matchlake.operators.joins import lookup_join, materialize_for_join
from matchlake.privacy.subjects import get_requesters
from matchlake.sources.activity import parse_documents
from matchlake.sources.hobby_xml import parse_hobby_records
from matchlake.storage.scratch import materialize
from matchlake.storage.store import Snapshot, Store


def scan_exports(exports: Tables, requests: DataFrame, report_store: Store) -> Snapshot:
    """Report records that reference an erasure requester as ``residue``, and unparseable records as ``unsearched``.

    Data subjects are identified by their first erasure request id rather than by email, so the report can be retained.
    """
    requesters = materialize_for_join(
        get_requesters(requests, "erase").select("email_key", "request_id")
    )
    mentions = lookup_join(email_mentions(exports), requesters, "email_key").drop(
        "email_key"
    )
    findings = materialize(mentions.filter("request_id IS NOT NULL OR NOT readable"))
    grouped_matches = findings.filter("readable").groupBy(
        "source", "seq", "role", "request_id"
    )
    return report_store.save(
        "scan_exports",
        residue=grouped_matches.agg(count("*").alias("mentions")),
        unsearched=findings.filter("NOT readable").select("source", "seq"),
    )


def email_mentions(exports: Tables) -> DataFrame:
    """Return one row per email field in the exports, with its role and array index.

    An unparseable record yields only an owner row with a null email key.
    """

    def explode_emails(
        source: str,
        records: DataFrame,
        is_parseable: Column,
        **emails_by_role: Column | str,
    ) -> DataFrame:
        role_map = create_map(
            *(
                part
                for role, emails in emails_by_role.items()
                for part in (lit(role), emails)
            )
        )
        by_role = records.select(
            "seq",
            is_parseable.alias("readable"),
            explode(role_map).alias("role", "emails"),
        )
        emails = by_role.select(
            "seq", "readable", "role", posexplode("emails").alias("place", "email")
        )
        return emails.withColumn("source", lit(source))

    mentions = [
        explode_emails(
            "profile_sheet", exports["profile_sheet"], lit(True), owner=array("email")
        ),
        explode_emails(
            "hobby_xml",
            parse_hobby_records(exports["hobby_xml"]),
            col("readable"),
            owner=array("email"),
        ),
        explode_emails(
            "activity_docs",
            parse_documents(exports["activity_docs"]),
            isnotnull("doc"),
            owner=array("doc._id"),
            friend="doc.friends",
            liked="doc.likes.liked_email",
            receiver="doc.messages.receiver_email",
        ),
    ]
    return union_all(mentions).withColumn("email_key", email_key("email")).drop("email")
