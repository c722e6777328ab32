"""Shared ingestion steps: decode, stage, validate, record rejects and upsert."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rinkflow.folders import ScratchStore
from rinkflow.operators.constraints import (
    cast_to_table_schema,
    find_violations,
    find_invalid_units,
)
from rinkflow.operators.reshape import union_all
from rinkflow.plans.ingest.migrate import migrate_table
from rinkflow.session import cached, run_concurrently
from rinkflow.sources.responses import decode, parse_valid_documents
from rinkflow.specs import TableSpec
from rinkflow.tables.keyed import KeyedTable
from rinkflow.tables.ledger import Ledger
from rinkflow.warehouse import Warehouse


@dataclass(frozen=True)
class ValidationResult:
    """The result of validating decoded responses.

    `accepted` holds the rows staged from the `decoded` responses that passed validation.
    `rejected_units` lists the units that violated a constraint, and `rejected_count` counts them.
    """

    decoded: DataFrame
    accepted: DataFrame
    rejected_units: DataFrame
    rejected_count: int


@dataclass(frozen=True)
class Loader:
    """Loads one feed into one keyed table.

    `fields` is the declared schema of the response body. `stage` transforms decoded responses into
    rows with the table's columns, the fetch order columns and `element_index`. Responses with the
    same values in the `unit` columns are accepted or rejected together.
    """

    feed: str
    spec: TableSpec
    fields: str
    stage: Callable[[DataFrame], DataFrame]
    unit: tuple[str, ...]

    def ingest(
        self,
        responses: DataFrame,
        warehouse: Warehouse,
        strict: bool = False,
        retracted: DataFrame | None = None,
        reload: bool = False,
    ) -> DataFrame:
        """Load responses into the target table, creating it if needed, and return its contents.

        With `strict`, a constraint violation raises ValueError before the table is modified;
        otherwise only the invalid unit is skipped. Loads are idempotent. Missing columns are first
        added to a table written by an older release. For `retracted`, see `merge`.

        When each response is its own unit, the load is incremental: already merged responses are
        skipped, so only new data is decoded and written. Set `reload` to process all responses.
        """
        if self.unit == ("response_id",) and retracted is None and not reload:
            responses = warehouse.keyed(self.spec).journal.unmerged(
                self.feed, responses
            )
        with self.admit(responses, warehouse) as validation:
            if strict and validation.rejected_count:
                ledger = self.rejects(warehouse)
                ledger.add(self._reject_rows(validation))
                raise ValueError(
                    f"Some values break constraints; see {ledger.folder.path}"
                )
            return self.merge(validation, warehouse, retracted).read()

    @contextmanager
    def admit(
        self, responses: DataFrame, warehouse: Warehouse
    ) -> Iterator[ValidationResult]:
        """Decode and validate responses, excluding those retracted in the warehouse."""
        decoded = self.decode(self.unretracted(responses, warehouse))
        with cached(decoded), self.screen(decoded) as validation:
            yield validation

    def merge(
        self,
        validation: ValidationResult,
        warehouse: Warehouse,
        retracted: DataFrame | None = None,
    ) -> KeyedTable:
        """Merge validated responses into the target table.

        Data previously loaded from the `retracted` responses is rolled back in the same operation.
        """
        table = warehouse.keyed(self.spec)
        self.store(
            validation, lambda df: table.load(self.feed, df, retracted), warehouse
        )
        return table

    def preview(self, responses: DataFrame) -> DataFrame:
        """Return the staged rows for `responses` without validating or writing them."""
        return self.stage(parse_valid_documents(responses, self.fields))

    def decode(self, responses: DataFrame) -> DataFrame:
        """Decode batch or streaming responses, keeping the raw body only for failures."""
        decoded = decode(responses, self.fields)
        return decoded.withColumn("body", expr("IF(doc IS NULL, body, NULL)"))

    @contextmanager
    def screen(self, decoded: DataFrame) -> Iterator[ValidationResult]:
        """Validate decoded responses. The result is only usable inside the `with` block.

        The responses are read several times, so cache or materialize them first.
        """
        with ScratchStore(decoded.sparkSession, "validation") as scratch:
            invalid_units, metrics = scratch.save_and_measure(
                "units",
                find_invalid_units(self.stage(decoded), self.spec, self.unit),
                count="count(*)",
            )
            valid_responses = decoded.filter("failure IS NULL").join(
                invalid_units, list(self.unit), "left_anti"
            )
            yield ValidationResult(
                decoded=decoded,
                accepted=cast_to_table_schema(self.stage(valid_responses), self.spec),
                rejected_units=invalid_units,
                rejected_count=metrics["count"],
            )

    def store(
        self,
        validation: ValidationResult,
        upsert: Callable[[DataFrame], None],
        warehouse: Warehouse,
    ) -> None:
        """Upsert the accepted rows and record the rejects. Both writes are idempotent."""
        if (table := warehouse.table(self.spec.name)).version:
            migrate_table(table, self.spec, warehouse.run_time)
        run_concurrently(
            warehouse.spark,
            lambda: upsert(validation.accepted),
            lambda: self.rejects(warehouse).add(self._reject_rows(validation)),
        )

    def rejects(self, warehouse: Warehouse) -> Ledger:
        """Return the feed's ledger of rejected records, each with a `reason` and `content`.

        A failed response is recorded with its failure and raw body. Each response in a rejected
        unit is recorded with the reason `rejected` and its declared fields, and each invalid value
        with its constraint violation and row.
        """
        key_columns = ("response_id", "element_index", "column_name")
        return warehouse.ledger(f"rejects/{self.feed}", key_columns)

    def unretracted(self, responses: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Filter out retracted responses. Accepts raw or decoded responses."""
        return warehouse.retracted(self.feed).without(responses)

    def met(self, warehouse: Warehouse) -> DataFrame:
        """Return the `response_id` of each response that has produced loaded rows or rejects."""
        loaded_ids = (
            warehouse.keyed(self.spec)
            .journal.written_by(self.feed)
            .select("response_id")
        )
        return loaded_ids.union(
            self.rejects(warehouse).read_like(loaded_ids)
        ).distinct()

    def _reject_rows(self, validation: ValidationResult) -> DataFrame:
        failed_responses = validation.decoded.filter("failure IS NOT NULL")
        documents = validation.decoded.filter("failure IS NULL")
        rejected_docs = documents.join(
            validation.rejected_units, list(self.unit), "left_semi"
        )
        response_columns = ("response_id", "fetched_at")
        response_rejects = failed_responses.selectExpr(
            *response_columns, "failure AS reason", "body AS content"
        ).union(
            rejected_docs.selectExpr(*response_columns, "'rejected'", "to_json(doc)")
        )
        violations = find_violations(self.stage(rejected_docs), self.spec).selectExpr(
            *response_columns,
            "element_index",
            "column_name",
            "violation AS reason",
            f"to_json(struct({', '.join(self.spec.data_columns)})) AS content",
        )
        return union_all([violations, response_rejects])
