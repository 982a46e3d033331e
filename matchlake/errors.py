"""Errors that a caller is expected to handle."""

from __future__ import annotations

from collections.abc import Mapping


class RuleViolationError(Exception):
    """Rows violated data model rules. ``counts`` maps each violated rule to its row count."""

    def __init__(self, summary: str, counts: Mapping[str, int]):
        self.counts = dict(sorted(counts.items()))
        details = ", ".join(f"{rule} ({count})" for rule, count in self.counts.items())
        super().__init__(f"{summary}: {details}")


class LoadAbortedError(RuleViolationError):
    """A strict load aborted without making changes. ``offenders`` is the number of invalid records."""

    def __init__(self, invalid_count: int, counts: Mapping[str, int]):
        self.offenders = invalid_count
        super().__init__(f"load aborted, {invalid_count} invalid records", counts)


class PublishValidationError(RuleViolationError):
    """Tables failed the integrity checks and were not published."""

    def __init__(self, counts: Mapping[str, int]):
        super().__init__("publication refused", counts)


class KeyMismatchError(ValueError):
    """The key required by the stored data is missing or does not match. Nothing was changed."""


class ConcurrentCommitError(Exception):
    """Another job committed to the store first. Nothing was changed; retry the job."""
