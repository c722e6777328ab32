"""Minimum-cost edits to repair a conversation's role order, computed one row at a time.

A conversation is valid if its role initials match `(s?(ua)+)?`, the language of a four-state
automaton. Dynamic programming tracks the minimum-cost edit sequence that reaches each state. Only
relative costs matter, so there are few distinct frontiers, and each step is computed once and
memoized.
"""

from dataclasses import dataclass
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# The role each state expects next, and the state that role transitions to.
EXPECTED_ROLE = "user", "user", "assistant", "user"
NEXT_STATE = AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER
# The roles to append to complete a conversation that ends in each state.
MISSING_FINAL_ROLES = (), ("user", "assistant"), ("assistant",), ()

# A row's kind is the 1-based index of its role's initial here, or 0 for any other role. Truncated
# rows add `TRUNCATED`. Blank or duplicate rows are `UNUSABLE`, regardless of role.
ROLE_INITIALS = "sua"
TRUNCATED, UNUSABLE = 4, 8


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit and of keeping a truncated row. Keeping a valid row costs nothing."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "Every edit must cost something, and no cost may be negative"
            )


class Transition(NamedTuple):
    """One row's edit: K (keep), R (reassign role) or D (delete). An I prefix inserts a row first."""

    cost: int
    edits: str


# The unpruned states, each with its cost relative to the minimum. They are sorted lexicographically
# by the edit sequence that reaches them, which breaks ties.
Frontier = tuple[tuple[int, int], ...]
INITIAL_FRONTIER: Frontier = ((START, 0),)


class TurnOrderSolver:
    """Computes and memoizes the dynamic programming steps for the given edit costs."""

    def __init__(self, costs: EditCosts):
        self.costs = costs
        self.moves = [self._best_moves(kind) for kind in range(UNUSABLE + 1)]
        self._steps: dict[tuple[Frontier, int], tuple[Frontier, int]] = {}

    def step(self, frontier: Frontier, kind: int) -> tuple[Frontier, int]:
        """Advance by one row and return the new frontier and the row's backpointer."""
        cached = self._steps.get((frontier, kind))
        return cached or self._steps.setdefault(
            (frontier, kind), self._advance(frontier, kind)
        )

    def best_ending(self, frontier: Frontier) -> int:
        """Return the end state of the minimum-cost repair, before any final rows are appended."""
        insert_cost = self.costs.insert
        return min(
            frontier,
            key=lambda entry: entry[1]
            + insert_cost * len(MISSING_FINAL_ROLES[entry[0]]),
        )[0]

    def _best_moves(self, kind: int) -> dict[tuple[int, int], Transition]:
        """Return the best transition for each feasible (source, target) pair, given a row kind.

        Inserting before a deletion, or inserting twice, is never optimal after tie-breaking.
        """
        candidates = [
            (state, state, Transition(self.costs.delete, "D")) for state in STATES
        ]
        if kind != UNUSABLE:
            role_initial = f"?{ROLE_INITIALS}"[kind % TRUNCATED]
            truncation_cost = self.costs.truncated * (kind >= TRUNCATED)
            if role_initial == "s":
                candidates.append(
                    (START, AFTER_SYSTEM, Transition(truncation_cost, "K"))
                )
            for state in STATES:
                for insertion, row_state in ("", state), ("I", NEXT_STATE[state]):
                    edit = "K" if EXPECTED_ROLE[row_state][0] == role_initial else "R"
                    edit_cost = self.costs.insert * len(
                        insertion
                    ) + self.costs.rerole * (edit == "R")
                    candidates.append(
                        (
                            state,
                            NEXT_STATE[row_state],
                            Transition(truncation_cost + edit_cost, insertion + edit),
                        )
                    )
        return {
            (source, target): transition
            for source, target, transition in sorted(candidates, reverse=True)
        }

    def _advance(self, frontier: Frontier, kind: int) -> tuple[Frontier, int]:
        best_paths = {}
        for rank, (state, cost) in enumerate(frontier):
            for target in STATES:
                if transition := self.moves[kind].get((state, target)):
                    path = cost + transition.cost, rank, transition.edits, state
                    best_paths[target] = min(best_paths.get(target, path), path)
        min_cost = min(best_paths.values())[0]
        # Any state can follow another's path for at most this extra cost, so prune costlier states.
        prune_threshold = 2 * self.costs.insert + self.costs.delete
        sorted_states = sorted(best_paths, key=lambda target: best_paths[target][1:])
        relative_costs = (
            (target, best_paths[target][0] - min_cost) for target in sorted_states
        )
        backpointer = sum(path[-1] << 2 * target for target, path in best_paths.items())
        return (
            tuple(entry for entry in relative_costs if entry[1] <= prune_threshold),
            backpointer,
        )


def follow_pointer(pointer: int, state: int) -> int:
    """Return the state that `pointer` maps `state` to. A pointer is one byte, two bits per state."""
    return pointer >> 2 * state & 3


def compose_pointers(first: int, second: int) -> int:
    """Return the pointer equivalent to applying `first` and then `second`."""
    return sum(
        follow_pointer(second, follow_pointer(first, state)) << 2 * state
        for state in STATES
    )


def constant_pointer(state: int) -> int:
    """Return the pointer that maps every state to `state`."""
    return state * 0b01010101


# Maps each state to itself.
IDENTITY_POINTER = 0b11100100
