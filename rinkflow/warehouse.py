"""A job's output location and the tables it contains."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rinkflow.folders import StorageFolder, create_shared_folder
from rinkflow.session import run_concurrently
from rinkflow.sources.inputs import LANDING_DIR, RETRACTED_DIR, table_path
from rinkflow.sources.retries import RetryQueue
from rinkflow.specs import CORE_TABLES, Layout, TableSpec
from rinkflow.tables.catalog import Namespace
from rinkflow.tables.keyed import KeyedTable
from rinkflow.tables.ledger import Ledger
from rinkflow.tables.models import ModelRegistry
from rinkflow.tables.retractions import RetractionLog
from rinkflow.tables.versioned import VersionedTable, schema_with_defaults


class Warehouse:
    """A folder with one subfolder per table.

    `path` defaults to a new folder under `spark.checkpoint.dir`. A keyed table that has not been
    written yet is seeded from the table of the same name in `initial_dir`, if there is one.
    `run_time` (UTC, default: now) is the timestamp for data that a job fetches or migrates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        initial_dir: str | None = None,
        run_time: datetime | None = None,
    ):
        self.spark = spark
        self.run_time = run_time or datetime.now(UTC)
        self.folder = (
            StorageFolder(spark, path)
            if path
            else create_shared_folder(spark, "warehouse")
        )
        self.landing = self.folder / LANDING_DIR
        self.initial_dir = initial_dir

    def table(self, name: str, layout: Layout = Layout()) -> VersionedTable:
        """Return a versioned table that is written in full or by partition."""
        return VersionedTable(self.folder / name, layout)

    def keyed(self, spec: TableSpec) -> KeyedTable:
        """Return a keyed table that is maintained by upserts."""
        return KeyedTable(
            self.folder / spec.name, spec, self.initial_rows(spec), self._expose
        )

    def ledger(
        self, name: str, key: Sequence[str], partition_by: Sequence[str] = ()
    ) -> Ledger:
        """Return an append-only table."""
        return Ledger(self.folder / name, key, partition_by)

    def queue(
        self, name: str, requests: DataFrame, run_time: datetime | None = None
    ) -> RetryQueue:
        """Return a retry queue for `requests`, whose responses go to the landing folder."""
        folder = self.folder / "attempts" / name
        return RetryQueue(folder, self.landing, requests, run_time or self.run_time)

    def retracted(self, feed: str) -> RetractionLog:
        """Return the log of a feed's retracted responses, which every load must exclude."""
        return RetractionLog(self.folder / RETRACTED_DIR / feed)

    def models(self, name: str) -> ModelRegistry:
        """Return the registry of a model's saved versions."""
        return ModelRegistry(self.folder / "models" / name)

    def publish(self, name: str, df: DataFrame, layout: Layout = Layout()) -> DataFrame:
        """Overwrite a table with `df` and return its contents from storage."""
        table = self.table(name, layout)
        table.replace(df)
        return table.read()

    def create_views(self) -> None:
        """Register the current snapshots of the four core tables as temporary views."""
        for spec in CORE_TABLES:
            self.keyed(spec).read().createOrReplaceTempView(spec.name)

    def create_namespace(self, name: str) -> Namespace:
        """Register the four core tables in the session catalog, creating anything missing.

        The namespace is persisted in the warehouse and updated on every later write to the tables.
        """
        namespace = Namespace(name, self.folder / "catalog" / name)
        if conflicts := [
            spec.name for spec in CORE_TABLES if namespace.is_taken(spec.name)
        ]:
            raise ValueError(
                f"The namespace {name} has other tables named {', '.join(conflicts)}"
            )
        namespace.folder.create()

        def register_table(spec: TableSpec) -> None:
            table = self.keyed(spec)
            if table.version:
                namespace.expose(table)
            table.create_if_absent()

        run_concurrently(
            self.spark, *(partial(register_table, spec) for spec in CORE_TABLES)
        )
        return namespace

    def initial_rows(self, spec: TableSpec) -> DataFrame | None:
        """Return a table's seed data, if any, filling missing columns with their defaults."""
        if self.initial_dir is None:
            return None
        seed_folder = StorageFolder(self.spark, self.initial_dir)
        seed_table = KeyedTable(seed_folder / spec.name, spec)
        if seed_folder.address() != self.folder.address() and seed_table.version:
            return seed_table.read()
        parquet_source = StorageFolder(
            self.spark, table_path(self.initial_dir, spec.name)
        )
        if not parquet_source.exists():
            return None
        schema = schema_with_defaults(spec.fields_at(self.run_time))
        return self.spark.read.schema(schema).parquet(parquet_source.path)

    def _expose(self, table: KeyedTable) -> None:
        if table.spec.name in (spec.name for spec in CORE_TABLES):
            for name in (self.folder / "catalog").names():
                namespace = Namespace(name, self.folder / "catalog" / name)
                if not namespace.is_taken(table.spec.name):
                    namespace.expose(table)
