"""Helpers for writing fuzzed copies of the input tables. All corruption is synthetic.

Fuzzing preserves the input guarantees: required columns, unique keys, and one JSON type per field.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from rinkflow.sources.inputs import RESPONSE_TABLES, SCHEMAS
from rinkflow.specs import CORE_TABLES
from tests.support.tables import write_tables

EDGE_CASE_CLOCKS = [
    "",
    "5:5",
    "05:60",
    "1:00 ",
    "01:00\n",
    "１:00",
    "0:07",
    "25:00",
    "-1:00",
]
EDGE_CASE_NUMBERS = [0, -1, 32767, 32768, -32769, 2**31, 2**40]

# An invalid value in any of these fields fails the whole run, so corrupting them often
# would prevent every run from loading.
RUN_FAILING_KEYS = {"gameDate", "abbrev", "score", "birthDate", "sweaterNumber"}


def write_fuzzed_copy(source_dir: str, target_dir: Path, seed: int) -> str:
    rng = random.Random(seed)
    tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    for name in RESPONSE_TABLES:
        tables[name] = _fuzz_responses(tables[name], rng)
    for spec in CORE_TABLES:
        _fuzz_rows(tables[spec.name], spec, rng)
    tables["clubs"] = [club for club in tables["clubs"] if rng.random() < 0.8]
    for file_index in (0, 1):
        write_tables(
            target_dir, **{name: rows[file_index::2] for name, rows in tables.items()}
        )
    return str(target_dir)


def _fuzz_rows(rows, spec, rng):
    """Fuzz non-key fields in place: copy other rows' values, null optional fields, corrupt clocks."""
    for row in rows:
        for field in spec.fields:
            if field.name in spec.key or rng.random() > 0.06:
                continue
            candidates = [rng.choice(rows)[field.name], rows[0][field.name]]
            if not field.required:
                candidates.append(None)
            if field.name in ("time_in_period", "start_time", "end_time", "duration"):
                candidates.append(rng.choice(EDGE_CASE_CLOCKS))
            row[field.name] = rng.choice(candidates)


def _fuzz_responses(rows, rng):
    """Simulate refetched requests, fuzz the response bodies, and add duplicate deliveries."""
    rows = list({row["response_id"]: row for row in rows}.values())
    refetched = [
        row
        | {"response_id": -row["response_id"], "fetched_at": row["fetched_at"] + offset}
        for row in rng.sample(rows, len(rows) // 2)
        for offset in [timedelta(hours=rng.choice([-30, 0, 0, 2]))]
    ]
    fuzzed = [row | {"body": _fuzz_body(row["body"], rng)} for row in rows + refetched]
    return fuzzed + rng.choices(fuzzed, k=len(rows) // 5)


def _fuzz_body(body, rng):
    try:
        document = json.loads(body)
    except (TypeError, ValueError):
        return body
    if not isinstance(document, dict):
        return body
    document = _fuzz_value(document, rng, rate=rng.choice([0.0005, 0.005, 0.05, 0.2]))
    extra_values = [
        None,
        1,
        1.0,
        1e30,
        "[1]",
        [],
        {},
        [[1], [None]],
        {"b": {"c.d": True}, "a": []},
    ]
    document[rng.choice(["extra", "Extra", "é.x"])] = rng.choice(extra_values)
    return json.dumps(
        document, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )


def _fuzz_value(value, rng, rate):
    if isinstance(value, list):
        if value and rng.random() < 4 * rate:
            value = rng.choice([[], value[::-1], value + rng.choices(value, k=2)])
        return [_fuzz_value(element, rng, rate) for element in value]
    if not isinstance(value, dict):
        return value
    fuzzed = {}
    for key, member in value.items():
        if rng.random() > rate:
            fuzzed[key] = _fuzz_value(member, rng, rate)
        elif rng.random() < 0.7:
            fuzzed[key] = (
                None
                if key in RUN_FAILING_KEYS
                else _pick_edge_case_value(key, member, rng)
            )
    return fuzzed


def _pick_edge_case_value(key, value, rng):
    if type(value) is int:
        return rng.choice([None, *EDGE_CASE_NUMBERS])
    if isinstance(value, str) and "UTC" in key:
        return rng.choice([None, "", "soon"])
    if isinstance(value, str):
        mutations = [value.swapcase(), f"{value} ", f"{value}\n", f"𝔁{value[1:]}"]
        return rng.choice([None, "", *mutations])
    return None
