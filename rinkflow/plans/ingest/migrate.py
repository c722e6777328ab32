"""Schema migration for tables written by older releases."""

from datetime import datetime

from rinkflow.specs import TableSpec
from rinkflow.tables.versioned import VersionedTable


def migrate_table(
    table: VersionedTable, spec: TableSpec, run_time: datetime
) -> list[str]:
    """Add any columns in `spec` that are missing from the table, and return their names.

    Existing rows get each new column's default, which is `run_time` for audit columns. The
    migration is a no-op if no columns are missing, so it is safe to run before every load.
    """
    return table.add_columns(spec.fields_at(run_time))
