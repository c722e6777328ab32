"""Plain single-process versions of some operators, to compare them with."""

import hashlib
import re
from functools import cache
from itertools import groupby, pairwise

from tests.support.tables import nulls_first

VALID_ROLE_SEQUENCE = re.compile(r"(s?(ua)+)?")
VALID_ROLE_PREFIX = re.compile(r"s?(ua)*u?")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def find_violations(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        ending = text.rstrip(" \t\n\v\f\r")[-1:]
        found = {
            "blank": not ending,
            "duplicate": (role, text) in seen,
            "truncated": ending not in ".!?",
        }
        faults.append(next((name for name, applies in found.items() if applies), None))
        seen.add((role, text))
    return faults


def find_min_cost_repair(rows, faults, rerole=3, delete=4, insert=3, truncated=3):
    """The least (cost, edits, lines) over all edit scripts, searched from the last row back."""

    @cache
    def best(at, initials, inserts_left=3):
        if not VALID_ROLE_PREFIX.fullmatch(initials):
            return float("inf"), "", ()
        initials = initials.replace("uaua", "ua")
        done = at == len(rows) and VALID_ROLE_SEQUENCE.fullmatch(initials)
        ways = [(0 if done else float("inf"), "", (), (0, "", ()))]
        for role in ("user", "assistant") if inserts_left else ():
            rest = best(at, initials + role[0], inserts_left - 1)
            ways.append((insert, "I", (f"{role}:",), rest))
        if at < len(rows):
            _, given, text = rows[at]
            ways.append((delete, "D", (), best(at + 1, initials)))
            edits = (0, "K", given), (rerole, "R", "user"), (rerole, "R", "assistant")
            for price, letter, role in (
                edits if faults[at] in (None, "truncated") else ()
            ):
                rest = best(at + 1, initials + (role[:1] or "?"))
                price += truncated * (faults[at] == "truncated")
                ways.append((price, letter, (f"{role}:{text}",), rest))
        return min(
            (cost + r[0], edit + r[1], line + r[2]) for cost, edit, line, r in ways
        )

    for at in reversed(range(len(rows))):
        for initials in "", "s", "u", "su", "ua", "sua", "uau", "suau":
            best(at, initials)
    return best(0, "")


def reference_conversation_audit(rows, **costs):
    """The report on each conversation among rows of (conv_id, turn, role, text)."""
    filled = (
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    )
    for conv_id, own in groupby(sorted(filled, key=nulls_first), lambda row: row[0]):
        own = [row[1:] for row in own]
        turns = {turn for turn, _, _ in own} - {None}
        faults = find_violations(own)
        pairs = [one[1][:1] + other[1][:1] for one, other in pairwise(own)]
        cost, audit, lines = find_min_cost_repair(own, faults, **costs)
        yield (
            conv_id,
            min(max(turns) - min(turns) + 1 - len(turns), 2**63 - 1) if turns else 0,
            *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(pair not in ("su", "ua", "au") for pair in pairs),
            cost,
            audit,
            sha256("\n".join(lines)),
        )


def leaf_of(row):
    values = (row[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return sha256(
        "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def build_merkle_tree(nodes):
    """The top of a tree, level by level, and the (left, right) siblings above each given node."""
    proofs, places = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for proof, at in zip(proofs, places):
            first = at - at % 16
            proof.append(
                ("".join(nodes[first:at]), "".join(nodes[at + 1 : first + 16]))
            )
        nodes = [
            sha256("".join(nodes[at : at + 16])) for at in range(0, len(nodes), 16)
        ]
        places = [at // 16 for at in places]
    return nodes[0], proofs


def build_manifest_entries(rows):
    """The (doc_id, leaf, subroot, root, proof) of each row, in the order of the leaves."""

    def place(row):
        source = row["source"] is not None, (row["source"] or "").encode()
        return source, row["doc_id"] is None, row["doc_id"], leaf_of(row)

    sources = [
        list(own)
        for _, own in groupby(sorted(rows, key=place), lambda row: row["source"])
    ]
    trees = [build_merkle_tree(list(map(leaf_of, own))) for own in sources]
    root, upper_proofs = build_merkle_tree([subroot for subroot, _ in trees])
    return [
        (row["doc_id"], leaf_of(row), subroot, root, proof + upper)
        for own, (subroot, proofs), upper in zip(sources, trees, upper_proofs)
        for row, proof in zip(own, proofs)
    ]


def compute_root_from_proof(leaf, proof):
    for left, right in proof:
        leaf = sha256(left + leaf + right)
    return leaf
