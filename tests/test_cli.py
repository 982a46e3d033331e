"""End-to-end tests of the store lifecycle through the CLI."""

import pytest

from matchlake.cli import main
from tests.support import rows, values


def test_nonexistent_store_exits_with_error(spark, folders, tmp_path):
    with pytest.raises(SystemExit, match="nothing has been committed"):
        main(
            [
                "erase",
                f"{folders['odd']}/account_requests.parquet",
                str(tmp_path / "typo"),
            ],
            spark,
        )


def test_query_writes_output_and_stream_processes_backlog(
    spark, folders, tmp_path, store
):
    assert (
        main(
            [
                "query",
                "find_users",
                folders["odd"],
                "--output",
                str(tmp_path / "found"),
            ],
            spark,
        )
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "found")), "id") == [1, 11]

    spark.read.parquet(f"{folders['odd']}/likes.parquet").write.parquet(
        str(tmp_path / "inbox")
    )
    assert main(["stream", "matches", str(tmp_path / "inbox"), store.root], spark) == 0
    assert rows(store.current()["matches"], "nutzer_id_1", "nutzer_id_2") == [
        (-4, 11),
        (1, 3),
        (8, 12),
    ]
