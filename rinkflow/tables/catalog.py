"""Register keyed tables in the session catalog so that they can be queried with plain SQL."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from rinkflow.folders import StorageFolder
from rinkflow.tables.keyed import KeyedTable

_OWNER = "rinkflow.folder"
_VERSION = "rinkflow.version"


class Namespace:
    """A database of external Parquet tables whose partitions point at a warehouse's folders.

    No data is copied, and dropping a table deletes no files. Treat the tables as read-only: loads
    write new folders and then update the partition locations one at a time.

    Each table has its data and audit columns and the partition column `id_range`. Filtering on a
    game or player already skips most row groups. For partition pruning, also filter on the range,
    as in `WHERE game_id = 7 AND id_range = plays_range(7)`.
    """

    def __init__(self, name: str, folder: StorageFolder):
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(
                f"A namespace is named by letters, digits and underscores: {name!r}"
            )
        self.name = name
        self.folder = folder
        self._sql = folder.spark.sql
        self._owner = "".join(folder.address())

    def table(self, name: str) -> DataFrame:
        """Read a table from the catalog by name."""
        return self.folder.spark.table(self._qualified(name))

    def is_taken(self, name: str) -> bool:
        """Return whether the name is used by a table that this warehouse does not own."""
        exists = self.folder.spark.catalog.tableExists(self._qualified(name))
        return exists and self._properties(name).get(_OWNER) != self._owner

    def expose(self, table: KeyedTable) -> None:
        """Sync a written table's catalog entry to its current version, registering it if absent.

        This is idempotent, so the next load completes an interrupted update.
        """
        spec, files = table.spec, table.files
        name = self._qualified(spec.name)
        version = files.version
        defaults = {field.name: field.default for field in spec.fields}
        column_ddls = {
            field.name: _column_ddl(field, defaults.get(field.name))
            for field in files.schema(version)
            if field.name in spec.columns
        }
        self._sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION {_quote_sql_string(self._owner)}"
        )
        self._sql(
            f"""CREATE TABLE IF NOT EXISTS {name} ({", ".join(column_ddls.values())}, id_range bigint)
            USING parquet PARTITIONED BY (id_range) LOCATION {_quote_sql_string(f"{self._owner}/{spec.name}")}
            TBLPROPERTIES ('{_OWNER}' = {_quote_sql_string(self._owner)}, '{_VERSION}' = 0)"""
        )
        existing_columns = self.table(spec.name).columns
        if new_columns := [
            ddl for column, ddl in column_ddls.items() if column not in existing_columns
        ]:
            self._sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(new_columns)})")
        catalog_version = int(self._properties(spec.name)[_VERSION])
        self._repoint(name, files.paths(catalog_version), files.paths(version))
        range_starts = f"from_json('{files.ranges().starts}', 'array<bigint>')"
        self._sql(f"""CREATE OR REPLACE FUNCTION {name}_range(id bigint) RETURNS bigint
            RETURN array_max(filter({range_starts}, start -> start <= id))""")
        self._sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{_VERSION}' = {version})")

    def _repoint(
        self, name: str, current_paths: list[str], target_paths: list[str]
    ) -> None:
        """Add, relocate or drop partitions to match `target_paths`. There is at most one per range."""
        unmatched = {
            row.partition for row in self._sql(f"SHOW PARTITIONS {name}").collect()
        }
        add_clauses = []
        for path in target_paths:
            partition = path.rpartition("/")[2]
            location = f"LOCATION {_quote_sql_string(''.join(StorageFolder(self.folder.spark, path).address()))}"
            if partition not in unmatched:
                add_clauses.append(f"PARTITION ({partition}) {location}")
            elif path not in current_paths:
                self._sql(f"ALTER TABLE {name} PARTITION ({partition}) SET {location}")
            unmatched.discard(partition)
        if add_clauses:
            self._sql(f"ALTER TABLE {name} ADD {' '.join(add_clauses)}")
        if unmatched:
            drop_clauses = ", ".join(
                f"PARTITION ({partition})" for partition in unmatched
            )
            self._sql(f"ALTER TABLE {name} DROP {drop_clauses}")

    def _qualified(self, name: str) -> str:
        return f"`{self.name}`.{name}"

    def _properties(self, name: str) -> dict[str, str]:
        return dict(self._sql(f"SHOW TBLPROPERTIES {self._qualified(name)}").collect())


def _column_ddl(field: StructField, declared_default: str | None) -> str:
    """Return a column's DDL with its default, which also applies to older files that lack it."""
    default = field.metadata.get("EXISTS_DEFAULT", declared_default)
    ddl = f"{field.name} {field.dataType.simpleString()}"
    return f"{ddl} DEFAULT {default}" if default else ddl


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"
