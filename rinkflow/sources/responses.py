"""Parse landed responses into typed documents."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from rinkflow.functions.documents import json_object, json_value
from rinkflow.operators.dedup import last_per_key, deduplicate_by_key
from rinkflow.operators.reshape import add_columns_without_pushdown

# Responses of one run share `fetched_at`; within a run they follow the order of the requests.
FETCH_ORDER = ("fetched_at", "request_rank", "response_id")

IS_SUCCESSFUL = "fetch_error IS NULL AND http_status < 400"

_FAILURE_TYPE_EXPR = rf"""CASE
    WHEN fetch_error IS NOT NULL OR http_status IS NULL THEN 'transport'
    WHEN http_status >= 400 THEN 'http'
    WHEN doc IS NOT NULL THEN NULL
    WHEN body IS NULL OR body = '' THEN 'empty'
    WHEN {json_value("body")} IS NULL THEN 'malformed'
    WHEN body RLIKE r'^\s*\{{' THEN 'unexpected_type'
    ELSE 'not_object' END"""


def decode(responses: DataFrame, schema: str = "") -> DataFrame:
    """Add `doc`, the body parsed with `schema`, and `failure`, the reason if it cannot be parsed.

    The failure types are `transport` (no response), `http` (an error status), `empty`, `malformed`
    (invalid JSON), `not_object` (JSON that is not an object) and `unexpected_type` (a field does
    not match its declared type). Unknown keys are ignored and missing ones are null.
    """
    doc_expr = json_object(f"IF({IS_SUCCESSFUL}, body, NULL)", schema)
    return add_columns_without_pushdown(responses, doc=doc_expr).selectExpr(
        "*", f"{_FAILURE_TYPE_EXPR} AS failure"
    )


def parse_valid_documents(responses: DataFrame, schema: str = "") -> DataFrame:
    """Return the successful responses that can be parsed, with `doc` in place of `body`."""
    decoded = add_columns_without_pushdown(
        responses.filter(IS_SUCCESSFUL), doc=json_object("body", schema)
    )
    return decoded.filter("doc IS NOT NULL").drop("body")


def get_latest_documents(
    responses: DataFrame, schema: str, keys: Sequence[str]
) -> DataFrame:
    """Return the latest valid response for each key, by fetch order."""
    return last_per_key(parse_valid_documents(responses, schema), keys, FETCH_ORDER)


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Drop duplicate deliveries. The responses are scanned twice, so call this before decoding."""
    keys = [
        name for name in ("source_table", "response_id") if name in responses.columns
    ]
    return deduplicate_by_key(responses, keys)


def filter_fetched_since(responses: DataFrame, start_date: date | None) -> DataFrame:
    """Return the responses fetched on or after `start_date`, or all of them if it is None."""
    if start_date is None:
        return responses
    return responses.filter(f"fetched_at >= TIMESTAMP_NTZ '{start_date:%Y-%m-%d}'")
