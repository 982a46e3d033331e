"""Remove erasure requesters from the raw exports so that later loads cannot reintroduce them."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, struct

from matchlake.errors import RuleViolationError
from matchlake.model import Tables
from matchlake.operators.joins import (
    broadcast_if_small,
    lookup_join,
    materialize_for_join,
)
from matchlake.operators.slices import slices
from matchlake.privacy.residue import email_mentions
from matchlake.privacy.subjects import get_requesters
from matchlake.storage.scratch import materialize
from matchlake.storage.store import Snapshot, Store

EXPORTS = ("profile_sheet", "hobby_xml", "activity_docs")
CLEANING_LOG = "export_cleaning_log"

# Maps each role to the document's array field that holds its references.
_ARRAY_BY_ROLE = {"friend": "friends", "liked": "likes", "receiver": "messages"}
# Scrubbing holds several copies of each document in memory, so limit the batch size.
_MAX_SCRUB_BYTES = 1024 * 1024
# Matches a JSON string, or a bracket, brace or comma outside a string.
_JSON_TOKEN = re.compile(r'"(?:[^"\\]++|\\.)*+"|[][{},]')


def erase_from_exports(exports: Tables, requests: DataFrame, target: Store) -> Snapshot:
    """Write the three exports without the erasure requesters, and commit once an audit confirms that none remain.

    Requesters' own records are logged as ``removed``. Other users' documents lose the elements that reference a
    requester and are logged as ``trimmed``. Unparseable records cannot be searched, so they are dropped and logged as
    ``withheld``. The log identifies records by source and ``seq`` only.
    """
    requesters = materialize_for_join(
        get_requesters(requests, "erase").select("email_key", "request_id")
    )
    mentions = lookup_join(email_mentions(exports), requesters, "email_key").drop(
        "email_key"
    )
    findings = materialize(mentions.filter("request_id IS NOT NULL OR NOT readable"))
    action_sql = "CASE WHEN NOT every(readable) THEN 'withheld' WHEN some(role = 'owner') THEN 'removed' ELSE 'trimmed' END"
    cleaning_log = materialize(
        findings.groupBy("source", "seq").agg(expr(action_sql).alias("action"))
    )

    draft = target.begin()
    draft.replace(CLEANING_LOG, cleaning_log)
    for name in EXPORTS:
        affected_records = broadcast_if_small(
            cleaning_log.filter(col("source") == name).select("seq")
        )
        draft.replace(name, exports[name].join(affected_records, "seq", "left_anti"))
    removals = findings.join(
        cleaning_log.filter("action = 'trimmed'"), ["source", "seq"]
    )
    removals_by_doc = removals.groupBy("seq").agg(
        collect_list(struct("role", "place")).alias("cuts")
    )
    docs_to_scrub = exports["activity_docs"].join(removals_by_doc, "seq")
    draft.append(
        "activity_docs",
        docs_to_scrub.mapInArrow(_scrub_documents, docs_to_scrub.drop("cuts").schema),
    )

    def verify_erasure(snapshot: Snapshot) -> None:
        violations = lookup_join(
            email_mentions(snapshot), requesters, "email_key"
        ).filter("request_id IS NOT NULL OR NOT readable")
        if violation_counts := violations.groupBy("source").count().collect():
            raise RuleViolationError(
                "erased people or unreadable records remain", dict(violation_counts)
            )

    return draft.commit("erase_from_exports", audit=verify_erasure)


def _scrub_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, _MAX_SCRUB_BYTES):
        documents = zip(
            batch["doc_json"].to_pylist(), batch["cuts"].to_pylist(), strict=True
        )
        texts = [
            remove_json_elements(
                text, {(_ARRAY_BY_ROLE[ref["role"]], ref["place"]) for ref in refs}
            )
            for text, refs in documents
        ]
        scrubbed = batch.set_column(
            batch.schema.get_field_index("doc_json"),
            "doc_json",
            pa.array(texts, pa.string()),
        )
        yield scrubbed.drop_columns("cuts")


def remove_json_elements(document: str, removals: set[tuple[str, int]]) -> str:
    """Remove array elements, given as (array name, index) pairs, from a well-formed JSON object.

    Values are not parsed, so everything else is preserved verbatim. Parsers see only the last value of a duplicate key.
    If such a key is in ``removals``, its earlier values were never searched and are dropped entirely.
    """
    prefix, members, suffix = _split_json_container(document)
    keys = [json.loads(_JSON_TOKEN.search(member)[0]) for member in members]
    last_index = {key: index for index, key in enumerate(keys)}
    target_keys = {key for key, _ in removals}
    output_members = []
    for index, (key, member) in enumerate(zip(keys, members, strict=True)):
        if key not in target_keys:
            output_members.append(member)
        elif index == last_index[key]:
            start, elements, end = _split_json_container(member)
            output_members.append(
                start
                + ",".join(
                    text for i, text in enumerate(elements) if (key, i) not in removals
                )
                + end
            )
    return prefix + ",".join(output_members) + suffix


def _split_json_container(text: str) -> tuple[str, list[str], str]:
    """Split JSON text into the prefix through its first opening bracket or brace, the top-level items, and the suffix."""
    depth, offsets = 0, []
    for token in _JSON_TOKEN.finditer(text):
        depth += token[0] in ("[", "{")
        if depth == 1 and token[0] in ("[", "{", ",", "}", "]"):
            offsets.append(token.start())
        depth -= token[0] in ("]", "}")
    return (
        text[: offsets[0] + 1],
        [text[start + 1 : stop] for start, stop in pairwise(offsets)],
        text[offsets[-1] :],
    )
