"""Minimum-cost edit scripts for turn sequences, computed over a shared grammar rather than per sequence.

Re-Pair (Larsson and Moffat, DCC 1999) replaces the most frequent pair of symbols with a new symbol until no pair
repeats. Each symbol then gets a min-plus transfer matrix, which holds the minimum cost and corresponding script for
every pair of source and target dialogue states. A rule's matrix is the product of its two children's matrices, so a
run of turns is solved once no matter how many conversations contain it. Scripts are stored as ropes, and only the
selected ones are flattened to strings.

A turn is encoded as ``s``, ``u``, ``a`` or ``o`` (any other role), in upper case if it is truncated, or as ``-`` if it
must be deleted. In a script, ``K`` keeps a turn, ``D`` deletes it, ``u`` or ``a`` reassigns it to that role, and ``U``
or ``A`` inserts a turn with that role.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from heapq import heappop, heappush

FORCED_DELETE = "-"
END = "$"
TERMINALS = f"suaoSUAO{FORCED_DELETE}{END}"
# Translation from script letters to the edit initials used in audit strings.
SCRIPT_LETTERS, EDIT_INITIALS = "UAua", "IIRR"

# A valid dialogue is either empty, or an optional system turn followed by one or more user/assistant pairs.
START, INSTRUCTED, ASKED, ANSWERED = STATES = range(4)
_TRANSITIONS = {(START, "s"): INSTRUCTED, (START, "u"): ASKED, (INSTRUCTED, "u"): ASKED}
_TRANSITIONS |= {(ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}

Rope = str | tuple
# One row per source state, mapping each target state to (cost, rope). Entries are in ASCII order of audit string.
TransferMatrix = list[dict[int, tuple[int, Rope]]]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a turn is free; ``truncated`` is added for each retained truncated turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "no edit may cost less than nothing, and an insertion must cost something"
            )


def re_pair(
    sequences: Sequence[Sequence[int]], first_rule_id: int
) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Run Re-Pair and return the grammar rules, numbered from ``first_rule_id``, and the compressed sequences."""
    symbols = [
        None,
        *(symbol for sequence in sequences for symbol in (*sequence, None)),
    ]
    next_pos = list(range(1, len(symbols) + 1))
    prev_pos = list(range(-1, len(symbols)))
    occurrences = defaultdict(set)
    heap = []
    rules = []

    def pair_at(pos: int) -> tuple:
        return symbols[pos], symbols[next_pos[pos]]

    def index_pair(pos: int) -> tuple:
        if None not in (pair := pair_at(pos)):
            occurrences[pair].add(pos)
        return pair

    def enqueue(pairs: Iterable[tuple]) -> None:
        for pair in pairs:
            if len(occurrences[pair]) > 1:
                heappush(heap, (-len(occurrences[pair]), pair))

    enqueue({index_pair(pos) for pos in range(len(symbols) - 1)})
    while heap:
        neg_count, pair = heappop(heap)
        # A queued pair's count can only decrease, so stale heap entries are updated lazily when popped.
        if len(occurrences[pair]) < -neg_count:
            enqueue([pair])
            continue
        new_pairs = set()
        for pos in sorted(occurrences[pair]):
            if pos in occurrences[pair]:
                for affected_pos in (prev_pos[pos], pos, next_pos[pos]):
                    occurrences[pair_at(affected_pos)].discard(affected_pos)
                symbols[pos], next_pos[pos] = (
                    first_rule_id + len(rules),
                    next_pos[next_pos[pos]],
                )
                prev_pos[next_pos[pos]] = pos
                new_pairs |= {index_pair(prev_pos[pos]), index_pair(pos)}
        rules.append(pair)
        enqueue(new_pairs)

    compressed, pos = [], 0
    while pos < len(symbols) - 1:
        if symbols[pos] is None:
            compressed.append([])
        else:
            compressed[-1].append(symbols[pos])
        pos = next_pos[pos]
    return rules, compressed


def _min_cost_by_state(
    candidates: Iterable[tuple[int, int, Rope]],
) -> dict[int, tuple[int, Rope]]:
    """Build a matrix row from the first minimum-cost (state, cost, rope) candidate for each state.

    Candidates must be sorted by audit string, and the row preserves that order.
    """
    row = {}
    for state, cost, rope in candidates:
        if state not in row or cost < row[state][0]:
            row.pop(state, None)
            row[state] = cost, rope
    return row


def min_plus_product(first: TransferMatrix, second: TransferMatrix) -> TransferMatrix:
    """Return the min-plus product, breaking ties by ASCII order of the audit string.

    An audit string ends with the edit of its last turn, so it is never a prefix of another audit of the same turns.
    Entry pairs are therefore already ordered by their concatenated audits, and ropes never need to be compared.
    """
    return [
        _min_cost_by_state(
            (state, left_cost + right_cost, (left_rope, right_rope))
            for mid_state, (left_cost, left_rope) in row.items()
            for state, (right_cost, right_rope) in second[mid_state].items()
        )
        for row in first
    ]


def _symbol_transitions(
    symbol: str, state: int, costs: EditCosts
) -> list[tuple[int, int, str]]:
    """List the transitions that insert zero or more turns and then consume ``symbol``. ``END`` returns to ``START``."""
    candidates, insertions = [], ""
    for _ in STATES:
        expected_role = "a" if state == ASKED else "u"
        insert_cost = costs.insert * len(insertions)
        keep_cost = insert_cost + costs.truncated * symbol.isupper()
        if symbol != END:
            candidates.append((state, insert_cost + costs.delete, insertions + "D"))
        elif state in (START, ANSWERED):
            candidates.append((START, insert_cost, insertions))
        if (state, symbol.lower()) in _TRANSITIONS:
            candidates.append(
                (_TRANSITIONS[state, symbol.lower()], keep_cost, insertions + "K")
            )
        if symbol.isalpha():
            candidates.append(
                (
                    _TRANSITIONS[state, expected_role],
                    keep_cost + costs.rerole,
                    insertions + expected_role,
                )
            )
        state = _TRANSITIONS[state, expected_role]
        insertions = insertions + expected_role.upper()
    return sorted(
        candidates,
        key=lambda candidate: candidate[2].translate(
            str.maketrans(SCRIPT_LETTERS, EDIT_INITIALS)
        ),
    )


def build_transfer_matrices(
    sequences: Sequence[str], costs: EditCosts
) -> list[TransferMatrix]:
    """Build the transfer matrix of each symbol sequence from a shared grammar. Sequences must be non-empty."""
    rules, compressed = re_pair(
        [list(map(TERMINALS.index, sequence)) for sequence in sequences], len(TERMINALS)
    )
    matrices = [
        [
            _min_cost_by_state(_symbol_transitions(symbol, state, costs))
            for state in STATES
        ]
        for symbol in TERMINALS
    ]
    for left, right in rules:
        matrices.append(min_plus_product(matrices[left], matrices[right]))
    return [
        reduce(min_plus_product, (matrices[symbol] for symbol in sequence))
        for sequence in compressed
    ]


def flatten_rope(rope: Rope) -> str:
    leaves, stack = [], [rope]
    while stack:
        if isinstance(node := stack.pop(), str):
            leaves.append(node)
        else:
            stack += reversed(node)
    return "".join(leaves)
