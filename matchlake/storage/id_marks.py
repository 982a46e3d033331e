"""High-water marks for the highest ID ever stored or referenced per table, kept in a store's progress metadata.

Every write reports its own maximum IDs. Tables need to be scanned only once, after external files are imported.
"""

from __future__ import annotations

from collections.abc import Mapping, MutableMapping

from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from matchlake.model import MODEL
from matchlake.storage.tally import WriteMetrics

TABLES_WITH_ID = tuple(name for name, table in MODEL.items() if "id" in table.columns)


def last(name: str) -> str:
    """Return the progress key for a table's ID high-water mark."""
    return f"last {name} id"


def complete(name: str) -> str:
    """Return the progress key that is set while no stored file can contain an ID above the high-water mark."""
    return f"all {name} ids known"


def id_columns(dataset: str) -> dict[str, list[str]]:
    """Return a dataset's ID and foreign key columns, grouped by the table that assigns the IDs."""
    columns_by_table = {dataset: ["id"]} if dataset in TABLES_WITH_ID else {}
    for foreign_key in MODEL[dataset].foreign_keys if dataset in MODEL else ():
        columns_by_table.setdefault(foreign_key.parent, []).append(foreign_key.column)
    return columns_by_table


def build_max_id_metrics(dataset: str) -> WriteMetrics:
    """Build metrics that capture the maximum ID per table in the rows written to a dataset."""
    table_columns = id_columns(dataset).items()
    return WriteMetrics(
        **{
            last(name): F.max(greatest(lit(0), *columns))
            for name, columns in table_columns
        }
    )


def advance_high_water_marks(progress: MutableMapping, new_marks: Mapping) -> None:
    """Update the ID high-water marks in ``progress`` with any higher values from ``new_marks``."""
    for key in new_marks.keys() & map(last, TABLES_WITH_ID):
        progress[key] = max(progress.get(key, 0), new_marks[key])
