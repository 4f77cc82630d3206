"""Infer a probabilistic automaton from example strings by merging states.

Implements ALERGIA (Carrasco and Oncina, 1994). A prefix tree is built from the examples and
traversed from the root. Each state is merged into an accepted state if a Hoeffding test finds no
significant difference between their suffix distributions, and is accepted itself otherwise.

Edges are keyed by character class so that random strings share states. Each state also counts
individual characters so that fixed prefixes are still learned character by character.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase, digits

END_SYMBOL = ""
# Digits, plus hex and non-hex letters in each case. Any other character is its own class.
CHAR_CLASSES = (digits, "abcdef", ascii_lowercase[6:], "ABCDEF", ascii_uppercase[6:])
_CHAR_TO_CLASS = {
    character: members for members in CHAR_CLASSES for character in members
}

# One transition table per state, mapping a character or END_SYMBOL to (log-prob, next state).
Automaton = list[dict[str, tuple[float, int]]]


@dataclass(eq=False)
class _State:
    seen: Counter = field(default_factory=Counter)
    successors: dict[str, _State] = field(default_factory=dict)
    visits: int = 0


def infer_automaton(examples: Iterable[str], significance: float = 0.05) -> Automaton:
    """Fit an automaton. A smaller ``significance`` merges more states and generalises further."""
    tolerance = math.sqrt(math.log(2 / significance) / 2)
    accepted = {_build_prefix_tree(examples): 0}
    while frontier := [
        (parent, edge, child)
        for parent in accepted
        for edge, child in parent.successors.items()
        if child not in accepted
    ]:
        parent, edge, state = max(frontier, key=lambda entry: entry[2].visits)
        compatible = [
            other for other in accepted if _are_compatible(other, state, tolerance)
        ]
        if compatible:
            parent.successors[edge] = min(
                compatible, key=lambda other: _max_frequency_difference(other, state)
            )
            _merge_subtree(state, parent.successors[edge])
        else:
            accepted[state] = len(accepted)
    return [_estimate_transitions(state, accepted, tolerance) for state in accepted]


def log_likelihood(automaton: Automaton, string: str) -> float:
    """Return the log-probability of the exact string, or -inf if the automaton rejects it."""
    total, state = 0.0, 0
    for character in (*string, END_SYMBOL):
        if character not in automaton[state]:
            return -math.inf
        log_probability, state = automaton[state][character]
        total += log_probability
    return total


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for character in (*example, END_SYMBOL):
            state.seen[character] += 1
            state.visits += 1
            if character != END_SYMBOL:
                state = state.successors.setdefault(
                    _CHAR_TO_CLASS.get(character, character), _State()
                )
    return root


def _count_by_char_class(state: _State) -> Counter:
    counts = Counter()
    for character, count in state.seen.items():
        counts[_CHAR_TO_CLASS.get(character, character)] += count
    return counts


def _max_frequency_difference(left: _State, right: _State) -> float:
    """Return the largest frequency difference over characters, classes and ``END_SYMBOL``."""
    left_counts = left.seen | _count_by_char_class(left)
    right_counts = right.seen | _count_by_char_class(right)
    return max(
        abs(left_counts[x] / left.visits - right_counts[x] / right.visits)
        for x in left_counts | right_counts
    )


def _are_compatible(accepted: _State, candidate: _State, tolerance: float) -> bool:
    stack = [(accepted, candidate)]
    while stack:
        left, right = stack.pop()
        bound = tolerance * (left.visits**-0.5 + right.visits**-0.5)
        if bound < 1 and _max_frequency_difference(left, right) > bound:
            return False
        # Skip branches with too few visits to fail the test: visit counts never increase
        # further down the candidate's subtree.
        stack += [
            (left.successors[edge], child)
            for edge, child in right.successors.items()
            if edge in left.successors and child.visits > tolerance**2
        ]
    return True


def _merge_subtree(subtree: _State, target: _State) -> None:
    stack = [(subtree, target)]
    while stack:
        source, destination = stack.pop()
        destination.seen.update(source.seen)
        destination.visits += source.visits
        for edge, child in source.successors.items():
            if destination.successors.setdefault(edge, child) is not child:
                stack.append((child, destination.successors[edge]))


def _estimate_transitions(
    state: _State, state_ids: dict[_State, int], tolerance: float
) -> dict:
    """Estimate a state's transition table.

    Characters within a class are assumed equally likely unless their counts are significantly
    skewed.
    """
    transitions = {}
    for edge, count in _count_by_char_class(state).items():
        members = list(edge) or [END_SYMBOL]
        uniform_prob = 1 / len(members)
        is_skewed = (
            max(state.seen[x] for x in members) / count - uniform_prob
            > tolerance * count**-0.5
        )
        next_state_id = state_ids.get(state.successors.get(edge), 0)
        for character in members:
            conditional_prob = (
                (state.seen[character] + uniform_prob) / (count + 1)
                if is_skewed
                else uniform_prob
            )
            transitions[character] = (
                math.log(count / state.visits * conditional_prob),
                next_state_id,
            )
    return transitions
