"""Tests for purging erased users from working copies and preventing re-ingestion. All data and keys are synthetic."""

import hmac
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from matchlake.plans.screening import XML_QUARANTINE
from matchlake.privacy import backup
from matchlake.privacy.expiry import find_files_with_erased_subjects
from matchlake.privacy.suppression import SUPPRESSION_LIST, hmac_sha256
from matchlake.sources.data_folder import DataFolder
from tests.odd_rows import friend, request
from tests.support import (
    document,
    like,
    message,
    rows,
    sheet_row,
    user,
    values,
    write_folder,
    xml_record,
)

KEY = b"0123456789abcdef"
GONE = "gone@x.test"
NO_USER = "gone.too@x.test"
STAYS = "stays@x.test"
TABLES = {
    "nutzer": [user(1, GONE), user(2, STAYS)],
    "profile_sheet": [
        sheet_row(1, " GONE@x.test"),
        sheet_row(2, STAYS),
        sheet_row(3, NO_USER, name="x" * 200),
    ],
    # The second record is deliberately truncated and has an erased user's email after an unrelated one.
    "hobby_xml": [
        xml_record(1, GONE, "Weg, Kim", ["Yoga"]),
        (2, "a.xml", f"<user><email>a@x</email><name>{GONE}"),
    ],
    "activity_docs": [
        document(
            1,
            GONE,
            likes=[like(STAYS)],
            messages=[message(STAYS, "hello", time=None)],
            friends=[STAYS],
        ),
        document(
            2,
            STAYS,
            likes=[like(NO_USER), like(GONE)],
            messages=[message(STAYS, "note", time=None)],
        ),
        document(3, "stranger@x.test", likes=[like(GONE), like(STAYS)]),
        document(4, NO_USER),
        (5, "a.jsonl", f'{{"_id": "a@x", "friends": ["{GONE}"'),
    ],
    "account_requests": [
        request(1, "erase", GONE.upper()),
        request(2, "erase", NO_USER),
        request(3, "erase", " "),
        friend(4, STAYS, GONE),
        request(5, "picture", GONE, picture_link="https://x.test/5"),
        request(6, "rectify", GONE, correction={"ort": "Wien"}),
    ],
}


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return DataFolder(spark, write_folder(tmp_path_factory.mktemp("exports"), **TABLES))


def local(uri):
    return Path(urlparse(uri).path)


def find_files_with_erased_user(files):
    return {
        file
        for file in files
        if "gone" in str(pq.ParquetFile(file).read().to_pylist()).lower()
    }


@pytest.mark.parametrize("key", [KEY, KEY * 5])
def test_hmac_sha256_matches_standard_library(spark, key):
    digest = spark.range(1).select(hmac_sha256(lit("jörg@x.test"), key)).first()[0]
    assert digest == hmac.digest(key, "jörg@x.test".encode(), "sha256")
