"""Probabilistic automata of string formats, inferred from examples.

Examples are read into a prefix tree that counts how often each state is
passed, left by each letter and ended in.  States whose later behaviour does
not differ significantly are merged (the ALERGIA method), which turns the tree
into a small automaton that also gives a likelihood to strings it never saw.
Letters are classes of characters, since a format fixes classes, not values.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, field

_CLASSES = {}
for _letters, _name in (("0123456789", "0"), ("abcdef", "a"), ("ghijklmnopqrstuvwxyz", "g"), ("ABCDEF", "A"), ("GHIJKLMNOPQRSTUVWXYZ", "G")):
    _CLASSES.update(dict.fromkeys(map(ord, _letters), _name))

# Characters in each class, to compare formats by single characters.
CLASS_SIZES = {"0": 10, "a": 6, "g": 20, "A": 6, "G": 20}

# Probability left for what no example did, in each state.
UNSEEN = 1e-3


def classes(value: str) -> str:
    return value.translate(_CLASSES)


@dataclass
class _State:
    passed: int = 0
    ended: int = 0
    next: dict[str, _State] = field(default_factory=dict)
    by: dict[str, int] = field(default_factory=dict)


def _differ(a: int, n: int, b: int, m: int, alpha: float) -> bool:
    """Hoeffding's bound on two observed frequencies."""
    return abs(a / n - b / m) > math.sqrt(0.5 * math.log(2 / alpha)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))


def _compatible(a: _State, b: _State, alpha: float) -> bool:
    pairs = [(a, b)]
    while pairs:
        a, b = pairs.pop()
        if not a.passed or not b.passed or a is b:
            continue
        if _differ(a.ended, a.passed, b.ended, b.passed, alpha):
            return False
        for letter in {**a.by, **b.by}:
            if _differ(a.by.get(letter, 0), a.passed, b.by.get(letter, 0), b.passed, alpha):
                return False
            if letter in a.next and letter in b.next:
                pairs.append((a.next[letter], b.next[letter]))
    return True


def _fold(into: _State, tree: _State) -> None:
    """Add a subtree's counts to the automaton from ``into`` on."""
    pairs = [(into, tree)]
    while pairs:
        a, b = pairs.pop()
        a.passed += b.passed
        a.ended += b.ended
        for letter, count in b.by.items():
            a.by[letter] = a.by.get(letter, 0) + count
            if letter in a.next:
                pairs.append((a.next[letter], b.next[letter]))
            else:
                a.next[letter] = b.next[letter]


@dataclass
class Automaton:
    """Log-probabilities by state: of ending, and of each letter with its next state."""

    ends: list[float]
    steps: list[dict[str, tuple[float, int]]]

    def log_likelihood(self, value: str) -> float:
        """Of the characters of ``value``, taken as equally likely within a class."""
        state, total, unseen = 0, 0.0, math.log(UNSEEN)
        for letter in classes(value):
            chance, following = self.steps[state].get(letter, (unseen, state))
            total += chance - math.log(CLASS_SIZES.get(letter, 1))
            state = following
        return total + self.ends[state]


def infer(examples: Iterable[str], alpha: float = 0.05) -> Automaton:
    """The automaton of the examples; without any, every string is as unlikely.

    A smaller ``alpha`` merges more states.
    """
    root = _State()
    for value in examples:
        state = root
        state.passed += 1
        for letter in classes(value):
            state.by[letter] = state.by.get(letter, 0) + 1
            state = state.next.setdefault(letter, _State())
            state.passed += 1
        state.ended += 1
    kept = [root]
    border = [(root, letter) for letter in sorted(root.next)]
    while border:
        parent, letter = border.pop(0)
        state = parent.next[letter]
        if any(state is k for k in kept):
            continue
        same = next((k for k in kept if _compatible(k, state, alpha)), None)
        if same is None:
            kept.append(state)
            border += [(state, x) for x in sorted(state.next)]
            continue
        parent.next[letter] = same
        _fold(same, state)
        # Folding may have hung subtrees onto kept states.
        waiting = {(id(p), x) for p, x in border}
        border += [(k, x) for k in kept for x in sorted(k.next) if (id(k), x) not in waiting and not any(k.next[x] is y for y in kept)]
    number = {id(k): i for i, k in enumerate(kept)}
    log = lambda count, state: math.log(UNSEEN + (1 - 2 * UNSEEN) * count / max(1, state.passed))
    return Automaton(
        [log(k.ended, k) for k in kept],
        [{x: (log(k.by[x], k), number[id(k.next[x])]) for x in k.next} for k in kept],
    )
