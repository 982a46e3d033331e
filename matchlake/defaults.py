"""Default parameters of the built-in queries, fixed so that results are reproducible."""

from datetime import datetime, timezone

# When the platform switched from the legacy system to this data model.
CUTOVER = datetime(2025, 7, 1, tzinfo=timezone.utc)

# Includes an upper-case umlaut, so that spot checks also verify that the text encoding was preserved.
SPOT_CHECK_PATTERN = "JÖR%@%"
