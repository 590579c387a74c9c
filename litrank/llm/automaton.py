"""Compile multiple regular expressions over bytes into one minimal deterministic finite automaton (DFA).

Patterns are parsed with Python's own regex parser. Literals, character classes, alternation, groups, greedy
quantifiers and `(?i:...)` are supported; anchors, lookarounds and backreferences are not.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import count
from re import IGNORECASE, _parser

import numpy as np

MAX_PATTERNS = 63
MAX_STATES = 50_000

# A scan splits its input into lanes of this length and advances them all in one vectorized operation.
LANE_BYTES = 256

_ANY_BYTE = frozenset(range(256))


@dataclass(frozen=True)
class Automaton:
    """A DFA stored as lookup tables. State 0 is the start state."""

    byte_class: np.ndarray  # indexed by byte
    transitions: np.ndarray  # indexed by state and byte class
    accepts: np.ndarray  # indexed by state; a bitmask of the patterns that match there

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each byte.

        Each lane first runs speculatively from the start state. Its leading states are then recomputed from
        the actual final state of the previous lane, until the two runs converge.
        """
        classes = np.pad(self.byte_class.take(data), (0, -len(data) % LANE_BYTES))
        table = self.transitions.ravel()
        n_classes = self.transitions.shape[1]
        states_by_step = np.empty((LANE_BYTES, len(classes) // LANE_BYTES), table.dtype)
        lane_states = np.zeros_like(states_by_step[0])
        for step, step_classes in enumerate(classes.reshape(-1, LANE_BYTES).T):
            lane_states = states_by_step[step] = table.take(
                lane_states * n_classes + step_classes
            )

        states = states_by_step.T.flatten()
        state_at, class_at, next_state = map(memoryview, (states, classes, table))
        for start in range(LANE_BYTES, len(classes), LANE_BYTES):
            for pos in range(start, start + LANE_BYTES):
                state = next_state[state_at[pos - 1] * n_classes + class_at[pos]]
                if state == state_at[pos]:
                    break
                state_at[pos] = state
        return states[: len(data)]

    def longest_match(self, data: bytes, start: int) -> int:
        """Return the end offset of the longest match beginning at `start`, or `start` if there is none."""
        byte_class, transitions, accepts = map(
            memoryview, (self.byte_class, self.transitions, self.accepts)
        )
        state, end = 0, start
        for pos in range(start, len(data)):
            prev_state = state
            state = transitions[state, byte_class[data[pos]]]
            if accepts[state]:
                end = pos + 1
            elif state == prev_state and (self.transitions[state] == state).all():
                break
        return end


def compile_match_automaton(pattern: str) -> Automaton:
    """Compile a DFA that accepts whenever the bytes read so far match the pattern."""
    return _minimize(_determinize(_NFA([pattern], backwards=False)))


def compile_start_automaton(patterns: Sequence[str], barrier: int) -> Automaton:
    """Compile a reverse DFA that accepts at the start of every match not containing the `barrier` byte."""
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"an automaton holds at most {MAX_PATTERNS} patterns")
    nfa = _NFA(patterns, backwards=True)
    for moves in nfa.moves.values():
        moves[:] = [(label - {barrier}, next_node) for label, next_node in moves]
    nfa.moves[0].append((_ANY_BYTE, 0))
    return _minimize(_determinize(nfa))


class _NFA:
    """A nondeterministic finite automaton built with Thompson's construction. Node 0 is the start node."""

    def __init__(self, patterns: Sequence[str], backwards: bool):
        self.moves: dict[int, list[tuple[frozenset[int], int]]] = defaultdict(list)
        self._skips: dict[int, list[int]] = defaultdict(list)
        self._numbers = count(1)
        self._backwards = backwards
        trees = [_parser.parse(pattern.encode("ascii")) for pattern in patterns]
        self.ends = [
            self._node(self._sequence(tree, self._node(0), tree.state.flags))
            for tree in trees
        ]

    def closure(self, nodes: Iterable[int]) -> frozenset[int]:
        """Return the epsilon closure of `nodes`: all nodes reachable without consuming a byte."""
        visited, stack = set(), list(nodes)
        while stack:
            if (node := stack.pop()) not in visited:
                visited.add(node)
                stack += self._skips[node]
        return frozenset(visited)

    def _node(self, *predecessors: int) -> int:
        node = next(self._numbers)
        for predecessor in predecessors:
            self._skips[predecessor].append(node)
        return node

    def _sequence(self, items: Sequence, node: int, flags: int) -> int:
        for opcode, value in reversed(items) if self._backwards else items:
            node = self._item(opcode.name, value, node, flags)
        return node

    def _item(self, opcode: str, value, node: int, flags: int) -> int:
        if opcode == "BRANCH":
            return self._node(
                *(
                    self._sequence(branch, self._node(node), flags)
                    for branch in value[1]
                )
            )
        if opcode == "SUBPATTERN":
            _, add_flags, del_flags, items = value
            return self._sequence(items, node, (flags | add_flags) & ~del_flags)
        if opcode == "MAX_REPEAT":
            return self._repeat(*value, node, flags)
        next_node = self._node()
        self.moves[node].append((_to_byte_set(opcode, value, flags), next_node))
        return next_node

    def _repeat(
        self, min_count: int, max_count: int, items: Sequence, node: int, flags: int
    ) -> int:
        for _ in range(min_count):
            node = self._sequence(items, node, flags)
        exits = [self._node(node)]
        if max_count == _parser.MAXREPEAT:
            self._skips[self._sequence(items, exits[0], flags)].append(exits[0])
        else:
            for _ in range(max_count - min_count):
                exits.append(self._sequence(items, exits[-1], flags))
        return self._node(*exits)


def _to_byte_set(opcode: str, value, flags: int) -> frozenset[int]:
    if opcode in ("LITERAL", "RANGE"):
        members = bytes(
            [value] if opcode == "LITERAL" else range(value[0], value[1] + 1)
        )
        return frozenset(
            members + members.swapcase() if flags & IGNORECASE else members
        )
    if opcode == "NOT_LITERAL":
        return _ANY_BYTE - _to_byte_set("LITERAL", value, flags)
    if opcode == "IN":
        is_negated = value[0][0].name == "NEGATE"
        members = frozenset().union(
            *(_to_byte_set(op.name, arg, flags) for op, arg in value[is_negated:])
        )
        return _ANY_BYTE - members if is_negated else members
    raise ValueError(
        f"a pattern uses {opcode}, which the automaton lacks; spell out character classes"
    )


def _determinize(nfa: _NFA) -> Automaton:
    """Convert an NFA to a DFA by subset construction over byte equivalence classes."""
    labels = [_ANY_BYTE, *(label for moves in nfa.moves.values() for label, _ in moves)]
    membership = [[byte in label for label in labels] for byte in range(256)]
    _, representatives, byte_class = np.unique(
        membership, axis=0, return_index=True, return_inverse=True
    )

    subsets = [nfa.closure([0])]
    state_ids, transitions = {subsets[0]: 0}, []
    for subset in subsets:
        moves = [move for node in subset for move in nfa.moves[node]]
        for byte in representatives.tolist():
            target = nfa.closure(
                next_node for label, next_node in moves if byte in label
            )
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
            transitions.append(state_ids[target])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"the patterns need more than {MAX_STATES} states; use fewer counted repeats"
            )
    accepts = [
        sum(
            1 << pattern_idx
            for pattern_idx, end in enumerate(nfa.ends)
            if end in subset
        )
        for subset in subsets
    ]
    return Automaton(
        byte_class.astype(np.uint8),
        np.reshape(transitions, (len(subsets), -1)),
        np.array(accepts),
    )


def _minimize(automaton: Automaton) -> Automaton:
    """Minimize a DFA with Moore's algorithm: split blocks until all states in each transition to the same blocks."""
    n_blocks, (representatives, block_ids) = 0, _factorize_rows(
        automaton.accepts[:, None]
    )
    while len(representatives) > n_blocks:
        n_blocks = len(representatives)
        representatives, block_ids = _factorize_rows(
            np.column_stack([block_ids, block_ids[automaton.transitions]])
        )
    transitions = block_ids[automaton.transitions[representatives]].astype(np.int32)
    return Automaton(
        automaton.byte_class, transitions, automaton.accepts[representatives]
    )


def _factorize_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct row and a code for every row, numbered in order of appearance."""
    _, first_indices, codes = np.unique(
        rows, axis=0, return_index=True, return_inverse=True
    )
    return np.unique(first_indices[codes], return_inverse=True)
