"""Profiling of the values at every path in JSON documents.

Spark's JSON functions descend one level at a time, and a feed can nest to any depth, so each
document is traversed in Python. Spark distributes the documents and aggregates the statistics.
"""

import json
import re
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

# Ship this module's code with each task, so that executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROOT_PATH = "(root)"

# Path statistics use far more memory as Python objects than in Arrow, so keep batches small.
DOCUMENTS_PER_BATCH = 128

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_TEMPORAL_PATTERNS = {
    "date": re.compile(r"\d{4}-\d\d-\d\d", re.ASCII),
    "timestamp": re.compile(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)", re.ASCII
    ),
}
_PATH_STATS_TYPE = pa.list_(
    pa.struct(
        {
            "json_path": pa.string(),
            "occurrences": pa.int64(),
            "kind": pa.string(),
            "bits": pa.int64(),
        }
    )
)


def group_values_by_path(document: dict) -> dict[tuple[str, str], list[Any]]:
    """Group a document's values by path, such as `plays[].details.xCoord`, and JSON type."""
    grouped = defaultdict(list, {(ROOT_PATH, "object"): [document]})
    stack = [(key, [value]) for key, value in document.items()]
    while stack:
        path, values = stack.pop()
        types = set(map(type, values))
        for value_type in types:
            typed_values = (
                values
                if len(types) == 1
                else [item for item in values if type(item) is value_type]
            )
            grouped[path, _JSON_TYPES[value_type]] += typed_values
            if value_type is dict:
                for key in set().union(*typed_values):
                    stack.append(
                        (
                            f"{path}.{key}",
                            [item[key] for item in typed_values if key in item],
                        )
                    )
            elif value_type is list:
                stack.append(
                    (
                        f"{path}[]",
                        [element for item in typed_values for element in item],
                    )
                )
    return grouped


def infer_narrowest_type(json_type: str, values: list[Any]) -> tuple[str, int]:
    """Narrow numbers to integer (with bit width) or double, and strings to date or timestamp."""
    if json_type == "number":
        if float in map(type, values):
            return "double", 0
        return "integer", max(max(values), ~min(values)).bit_length() + 1
    if json_type == "string":
        for type_name, pattern in _TEMPORAL_PATTERNS.items():
            if all(map(pattern.fullmatch, values)):
                return type_name, 0
    return json_type, 0


def profile_json_paths(documents_df: DataFrame, narrow: bool = False) -> DataFrame:
    """Count `occurrences` per document, `json_path` and value type (`kind`).

    Each `body` must be a JSON object, which is itself reported under `ROOT_PATH`. Other columns
    pass through. `kind` is the JSON type or, with `narrow`, the type from `infer_narrowest_type`,
    along with its width in `bits`.
    """
    passthrough_columns = [name for name in documents_df.columns if name != "body"]

    def profile_document(body: str) -> Iterator[tuple]:
        for (path, json_type), values in group_values_by_path(json.loads(body)).items():
            type_name, bits = (
                infer_narrowest_type(json_type, values) if narrow else (json_type, 0)
            )
            # An escape in a key can produce a lone surrogate, which cannot be encoded as UTF-8.
            yield path.encode(errors="replace"), len(values), type_name, bits

    def profile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, DOCUMENTS_PER_BATCH):
                chunk = batch.slice(offset, DOCUMENTS_PER_BATCH)
                stats = [list(profile_document(body.as_py())) for body in chunk["body"]]
                yield chunk.select(passthrough_columns).append_column(
                    "findings", pa.array(stats, _PATH_STATS_TYPE)
                )

    schema = documents_df.select(passthrough_columns).schema.add(
        "findings", from_arrow_type(_PATH_STATS_TYPE)
    )
    return documents_df.mapInArrow(profile_batches, schema).selectExpr(
        *passthrough_columns, "inline(findings)"
    )
