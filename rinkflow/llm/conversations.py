"""Repair conversations with blank, duplicate or truncated turns, or out-of-order roles.

Rows are shuffled once by conversation and sorted by turn. They are then streamed in two passes,
neither of which holds more than one Arrow batch in memory:

1. The forward pass carries the dynamic programming frontier (see `turn_order`) across batches.
   A conversation that ends within a batch is backtracked immediately.
2. If a conversation spans batches, its rows are spilled to Spark's sorter with two bytes of
   backpointers each, and the task keeps one byte per batch. When it ends, a marker row per batch
   records the best path's state at the end of that batch. Each marker sorts before its rows.
3. The second pass follows the backpointers from those states and emits the edits.

The operators read only `conv_id`, `turn`, `role` and `text`. Rows within a conversation are ordered
by turn (nulls first), role and text. A null role or text is treated as an empty string, and rows
with a null ID form a single conversation. Empty input produces an empty result.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rinkflow.llm.arrays import changes
from rinkflow.llm.corpus import corpus_job, read_corpus
from rinkflow.llm.turn_order import (
    AFTER_USER,
    EXPECTED_ROLE,
    ROLE_INITIALS,
    MISSING_FINAL_ROLES,
    INITIAL_FRONTIER,
    IDENTITY_POINTER,
    TRUNCATED,
    UNUSABLE,
    EditCosts,
    TurnOrderSolver,
    compose_pointers,
    follow_pointer,
    constant_pointer,
)

FAULT_TYPES = "blank", "duplicate", "truncated"
VALID_ROLE_TRANSITIONS = "su", "ua", "au"

REPORTS_PER_BATCH = 4096

_WHITESPACE = r"' \t\n\u000B\u000C\r'"

# Pass IDs and turns as strings: pandas casts integer columns with nulls to float, losing precision.
_TRACE_SCHEMA = """conv_id string, turn string, role string, text string, fault string, kind int,
    place long, before smallint, after smallint, is_last boolean"""
_EDIT_SCHEMA = """conv_id string, step long, edit string, cost long, turn string, given_role string,
    fault string, role string, text string"""
_REPORT_SCHEMA = """conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long,
    cost long, audit string, repaired_sha256 string"""
_MARKER = -1

PandasBatches = Iterable[pd.DataFrame]


class _Edit(NamedTuple):
    conv_id: str | None
    step: int
    edit: str
    cost: int
    turn: str | None
    given_role: str | None
    fault: str | None
    role: str | None
    text: str


def compute_conversation_edits(
    turns_df: DataFrame, costs: EditCosts = EditCosts()
) -> DataFrame:
    """Return each conversation's minimum-cost edit sequence, one row per zero-based `step`.

    `edit` is K (keep), R (relabel the role), D (delete) or I (insert a row with empty text). Ties
    go to the lexicographically smallest sequence. Each row has its `cost`, the input row's `turn`,
    `given_role`, `text` and `fault`, and the repaired `role`, which is null for deleted rows.

    `fault` is the first that applies: `blank` (only ASCII whitespace), `duplicate` (same role and
    text as an earlier row) or `truncated` (does not end in `.`, `!` or `?`). Blank and duplicate
    rows, including exact copies of a row, are always deleted.
    """
    edits_df = _stream_edits(
        turns_df, costs, _EDIT_SCHEMA, lambda batches: map(pd.DataFrame, batches)
    )
    return edits_df.withColumn("turn", col("turn").cast("long"))


def repair_conversations(
    turns_df: DataFrame, costs: EditCosts = EditCosts()
) -> DataFrame:
    """Return the repaired `conv_id`, `role` and `text`, with an increasing `turn` that may have gaps."""
    repaired_df = compute_conversation_edits(turns_df, costs).where("edit != 'D'")
    return repaired_df.selectExpr("conv_id", "step AS turn", "role", "text")


def audit_conversations(
    turns_df: DataFrame, costs: EditCosts = EditCosts()
) -> DataFrame:
    """Summarize the output of `compute_conversation_edits` as one row per conversation.

    Counts each fault type, `gaps` (missing turn numbers, capped at the maximum bigint) and
    `illegal` role transitions. `audit` is the sequence of edit codes, and `repaired_sha256` is the
    digest of the repaired rows formatted as `role:text` lines.
    """
    return _stream_edits(turns_df, costs, _REPORT_SCHEMA, _build_reports)


def _stream_edits(
    turns_df: DataFrame,
    costs: EditCosts,
    schema: str,
    transform: Callable[[Iterable[list[_Edit]]], PandasBatches],
) -> DataFrame:
    """Apply `transform` to the ordered stream of edits in each partition."""
    traced_df = _flag_and_sort_turns(turns_df).mapInPandas(
        lambda batches: _compute_backpointers(batches, costs), _TRACE_SCHEMA
    )
    result_df = traced_df.sortWithinPartitions("place", "kind").mapInPandas(
        lambda batches: transform(_decode_edits(batches, costs)), schema
    )
    id_type = turns_df.select("conv_id").schema[0].dataType
    return result_df.withColumn("conv_id", col("conv_id").cast(id_type))


def _flag_and_sort_turns(turns_df: DataFrame) -> DataFrame:
    """Add `fault` and `kind` and sort the turns. Duplicate detection reuses the single shuffle."""
    normalized_df = turns_df.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "make_valid_utf8(coalesce(string(role), '')) AS role",
        "make_valid_utf8(coalesce(string(text), '')) AS text",
    ).repartition("conv_id")
    flagged_df = normalized_df.selectExpr(
        "*",
        f"right(trim(TRAILING {_WHITESPACE} FROM text), 1) AS ending",
        "row_number() OVER (PARTITION BY conv_id, role, text ORDER BY turn) AS copy",
    ).selectExpr(
        "*",
        """CASE WHEN ending = '' THEN 'blank' WHEN copy > 1 THEN 'duplicate'
            WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END AS fault""",
        f"instr('{ROLE_INITIALS}', rpad(role, 1, ' ')) AS initial",
    )
    return flagged_df.sortWithinPartitions(
        "conv_id", "turn", "role", "text", "copy"
    ).selectExpr(
        "string(conv_id) AS conv_id",
        "string(turn) AS turn",
        "role",
        "text",
        "fault",
        f"""CASE WHEN fault IS NULL THEN initial WHEN fault = 'truncated' THEN initial + {TRUNCATED}
            ELSE {UNUSABLE} END AS kind""",
    )


def _compute_backpointers(batches: PandasBatches, costs: EditCosts) -> PandasBatches:
    """Add each row's position in the partition (`place`) and its `before` and `after` pointers.

    The pointers map the conversation's last state in the batch to the states before and after the row.
    """
    solver = TurnOrderSolver(costs)
    composition_table = compose_pointers(
        np.arange(256)[:, None], np.arange(256)
    ).tolist()
    frontier, offset = INITIAL_FRONTIER, 0
    # (start position, composed backpointer) for each earlier batch of the current conversation.
    spilled: list[tuple[int, int]] = []
    for pdf, continues in _with_continuation_flag(batches):
        kinds = pdf["kind"].tolist()
        backpointers, before, after, is_last = (bytearray(len(pdf)) for _ in range(4))
        markers = []
        starts = np.flatnonzero(changes(pdf["conv_id"].to_numpy(object, na_value=None)))
        for start, stop in pairwise([*starts.tolist(), len(pdf)]):
            for row in range(start, stop):
                frontier, backpointers[row] = solver.step(frontier, kinds[row])
            is_last[stop - 1] = is_complete = stop < len(pdf) or not continues
            pointer = (
                constant_pointer(solver.best_ending(frontier))
                if is_complete
                else IDENTITY_POINTER
            )
            for row in reversed(range(start, stop)):
                after[row] = pointer
                before[row] = pointer = composition_table[pointer][backpointers[row]]
            if not is_complete:
                spilled.append((offset + start, pointer))
                continue
            for start_position, batch_pointer in reversed(spilled):
                markers.append((start_position, pointer))
                pointer = composition_table[pointer][batch_pointer]
            frontier, spilled = INITIAL_FRONTIER, []
        pdf = pdf.assign(
            place=offset + np.arange(len(pdf)),
            before=np.array(before, np.int16),
            after=np.array(after, np.int16),
            is_last=np.array(is_last, bool),
        )
        offset += len(pdf)
        yield pdf
        if markers:
            positions, pointers = zip(*markers)
            marker_pdf = pdf.iloc[[0] * len(markers)].assign(text="", kind=_MARKER)
            yield marker_pdf.assign(place=positions, after=pointers)


def _with_continuation_flag(
    batches: PandasBatches,
) -> Iterator[tuple[pd.DataFrame, bool]]:
    """Yield each non-empty batch and whether its last conversation continues in the next batch."""
    previous_pdf = None
    for pdf in filter(len, batches):
        if previous_pdf is not None:
            yield previous_pdf, _to_list(previous_pdf["conv_id"].tail(1)) == _to_list(
                pdf["conv_id"].head(1)
            )
        previous_pdf = pdf
    if previous_pdf is not None:
        yield previous_pdf, False


def _to_list(column: pd.Series) -> list:
    return column.to_numpy(object, na_value=None).tolist()


def _decode_edits(batches: PandasBatches, costs: EditCosts) -> Iterator[list[_Edit]]:
    """Follow the backpointers of the traced rows and yield the edits for each batch."""
    transitions = TurnOrderSolver(costs).moves
    exit_state = 0
    step = 0
    for pdf in batches:
        edits = []
        for row in zip(*(_to_list(column) for _, column in pdf.items())):
            conv_id, turn, given_role, text, fault, kind, _, before, after, is_last = (
                row
            )
            source = follow_pointer(before, exit_state)
            target = follow_pointer(after, exit_state)
            if kind == _MARKER:
                exit_state = target
                continue
            cost, edit_codes = transitions[kind][source, target]
            leading_roles = [EXPECTED_ROLE[source]] * edit_codes.count("I")
            if edit_codes[-1] == "R":
                role = "user" if target == AFTER_USER else "assistant"
            else:
                role = given_role if edit_codes[-1] == "K" else None
            row_edit = (
                edit_codes[-1],
                cost - costs.insert * len(leading_roles),
                turn,
                given_role,
                fault,
                role,
                text,
            )
            for inserted_role in (
                *leading_roles,
                None,
                *(MISSING_FINAL_ROLES[target] if is_last else ()),
            ):
                edit = (
                    ("I", costs.insert, None, None, None, inserted_role, "")
                    if inserted_role
                    else row_edit
                )
                edits.append(_Edit(conv_id, step, *edit))
                step += 1
            if is_last:
                step = 0
        if edits:
            yield edits


def _build_reports(batches: Iterable[list[_Edit]]) -> PandasBatches:
    reports = []
    edits = (edit for batch in batches for edit in batch)
    for conv_id, conv_edits in groupby(edits, attrgetter("conv_id")):
        reports.append((conv_id, *_summarize_edits(conv_edits)))
        if len(reports) == REPORTS_PER_BATCH:
            yield pd.DataFrame(reports)
            reports = []
    if reports:
        yield pd.DataFrame(reports)


def _summarize_edits(edits: Iterable[_Edit]) -> tuple:
    """Compute one conversation's metrics, keeping only one audit character per row in memory."""
    fault_counts = dict.fromkeys(FAULT_TYPES, 0)
    n_gaps = 0
    n_illegal = 0
    total_cost = 0
    audit = bytearray()
    digest = hashlib.sha256()
    separator = ""
    last_turn = last_initial = None
    for edit in edits:
        audit += edit.edit.encode()
        total_cost += edit.cost
        if edit.fault:
            fault_counts[edit.fault] += 1
        if edit.role is not None:
            digest.update(f"{separator}{edit.role}:{edit.text}".encode())
            separator = "\n"
        if edit.turn is not None:
            turn = int(edit.turn)
            n_gaps += 0 if last_turn is None else max(turn - last_turn - 1, 0)
            last_turn = turn
        if edit.given_role is not None:
            initial = edit.given_role[:1]
            n_illegal += (
                last_initial is not None
                and last_initial + initial not in VALID_ROLE_TRANSITIONS
            )
            last_initial = initial
    return (
        min(n_gaps, 2**63 - 1),
        *fault_counts.values(),
        n_illegal,
        total_cost,
        audit.decode(),
        digest.hexdigest(),
    )


@corpus_job
def conversation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fault counts and minimum-cost repair for each conversation."""
    return audit_conversations(read_corpus(spark, data_dir, "conversations"))


@corpus_job
def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all conversations with blank and duplicate turns removed and role order repaired."""
    return repair_conversations(read_corpus(spark, data_dir, "conversations"))
