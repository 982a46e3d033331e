"""Predefined data quality queries for the exports and stored tables in a data folder."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from matchlake.concurrency import run_concurrently
from matchlake.model import LIKES, MASTER_DATA, MESSAGES, RATINGS, USERS, Table
from matchlake.operators import integrity
from matchlake.operators.frames import literal_frame
from matchlake.quality import accounts, dependencies, profiling, reconciliation
from matchlake.sources.data_folder import DataFolder
from matchlake.sources.sheet import SHEET_COLUMNS


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in the model's required columns.

    Empty strings are not null and pass this check.
    """
    return integrity.find_missing_values(DataFolder(spark, data_dir))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that violate a unique constraint in the model.

    Each result references the first row of its duplicate group, which deduplication would keep.
    """
    return integrity.find_duplicate_keys(DataFolder(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no matching parent row.

    Parquet does not enforce foreign keys, and inner joins would silently drop orphaned rows.
    """
    return integrity.find_foreign_key_violations(DataFolder(spark, data_dir))


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings that exceed the model's length limits.

    Length is measured in code points, matching how the target database enforces the limits.
    """
    return integrity.find_length_violations(DataFolder(spark, data_dir))


def check_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows and pending requests that violate a check constraint.

    Covers self-likes, self-friendships, out-of-range ratings, and pictures with neither binary data nor a link.
    """
    data = DataFolder(spark, data_dir)
    invalid_requests = accounts.find_invalid_requests(
        data["account_requests"]
    ).withColumn("table_name", lit("account_requests"))
    return integrity.find_check_violations(data).unionByName(invalid_requests)


def list_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the violations that block publishing, one per stored row and violated constraint."""
    return integrity.violations(DataFolder(spark, data_dir))


def check_profile_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who submitted more than one profile picture.

    The model allows only one, and the load keeps the first.
    """
    return accounts.find_multiple_profile_pictures(
        DataFolder(spark, data_dir)["account_requests"]
    )


def dependency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit pairwise functional dependencies between non-key user columns and save the counterexamples."""
    data = DataFolder(spark, data_dir)
    audit = profiling.audit_dependencies(
        data["nutzer"], [*MASTER_DATA, "geschlecht_id"]
    )
    data.sandbox().save("dependency_audit", counter_examples=audit.counter_examples)
    return audit.summary


def discover_dependencies(
    spark: SparkSession,
    data_dir: str,
    min_repeat_share: float = dependencies.MIN_REPEAT_SHARE,
    max_error_share: float = dependencies.MAX_ERROR_SHARE,
) -> DataFrame:
    """Find all minimal approximate functional dependencies of non-key columns, in tables that have such columns.

    IDs and emails are excluded because they determine every other column by design.
    """
    data = DataFolder(spark, data_dir)

    def discover_for_table(table: Table) -> list[dict]:
        df = data[table.name].drop("id", "email")
        dependents = [
            column for column in df.columns if column not in table.primary_key
        ]
        return [
            {
                "table_name": table.name,
                **dependency._asdict(),
                "determinants": ",".join(dependency.determinants),
            }
            for dependency in dependencies.discover_dependencies(
                df, dependents, min_repeat_share, max_error_share
            )
        ]

    results = run_concurrently(
        spark,
        [
            partial(discover_for_table, table)
            for table in (USERS, RATINGS, LIKES, MESSAGES)
        ],
    )
    key_schema = "table_name string, determinants string, dependent string"
    metric_schema = "rows_compared bigint, value_groups bigint, rows_to_remove bigint"
    return literal_frame(
        spark,
        [row for table_rows in results for row in table_rows],
        f"{key_schema}, {metric_schema}",
    )


def postal_code_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table from postal code to town, with the number of users who list a different town."""
    return profiling.extract_lookup(DataFolder(spark, data_dir)["nutzer"], "plz", "ort")


def audit_sheet_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw sheet column for missing values, padding, cardinality, lengths and delimited lists.

    Use this before a migration to identify columns that need cleaning or splitting.
    """
    return profiling.profile_text_columns(
        DataFolder(spark, data_dir)["profile_sheet"], SHEET_COLUMNS
    )


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sources contain each email and which source would create its user.

    Likes and messages for emails that appear only in the activity export will be skipped.
    """
    return reconciliation.count_emails_by_source(DataFolder(spark, data_dir))


def source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting names and phone numbers across the three exports.

    Load order resolves these conflicts silently. This query shows the affected values.
    """
    return reconciliation.find_field_conflicts(DataFolder(spark, data_dir))


def near_miss_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched XML emails that differ from a known email only by domain.

    The hobby load would create duplicate accounts for these users. This query does not merge them.
    """
    return reconciliation.find_near_miss_emails(DataFolder(spark, data_dir))


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct people in each source and each combination of sources.

    This sizes a migration in a single pass, without shuffling any emails.
    """
    return reconciliation.estimate_source_overlap(DataFolder(spark, data_dir))


def duplicate_account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of likely duplicate accounts.

    Accounts are matched on email, phone, or name and birth date. This query does not merge them.
    """
    return accounts.find_duplicate_clusters(DataFolder(spark, data_dir)["nutzer"])


def spot_check_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of users, stratified by gender.

    Stratification ensures that a manual review also covers less frequent genders.
    """
    return accounts.sample_per_gender(DataFolder(spark, data_dir)["nutzer"], size, seed)
