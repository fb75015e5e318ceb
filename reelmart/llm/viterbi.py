"""Streaming Viterbi segmentation of text into vocabulary pieces."""

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import repeat
from math import inf
from sys import intern

# A path is the best segmentation up to a boundary. It is stored as a list of these four fields
# because one is allocated per character, and a list is several times cheaper than an object.
_END, _PIECE, _SCORE, _PREVIOUS = range(4)
# Total cached scores and transitions per instance. Frequent ones appear before the cache fills.
_MAX_CACHE_ENTRIES = 600_000


class _BoundedCache(dict):
    """Cache of function results that stops adding entries once a shared budget is exhausted."""

    __slots__ = ("_compute", "_allowance")

    def __init__(self, compute: Callable, allowance: Iterator[bool]):
        self._compute = compute
        self._allowance = allowance

    def __missing__(self, key: str):
        value = self._compute(key)
        if next(self._allowance, False):
            self[key] = value
        return value


class StreamingViterbi:
    """Finds the segmentation that maximises the sum of ``score_fn(prev_piece, piece)``.

    Scores are log probabilities, so they are never positive. Only one path is kept per boundary, so
    ``score_fn`` may use the previous piece only to disallow a piece. Every single character is a
    candidate piece, even if out of vocabulary, and ``prev_piece`` is empty for the first piece.
    Ties are broken in favour of the longer last piece.
    """

    def __init__(self, pieces: Iterable[str], score_fn: Callable[[str, str], float]):
        self._pieces = frozenset(pieces)
        self._beginnings = {
            piece[:end] for piece in self._pieces for end in range(len(piece) + 1)
        }
        self._longest = max(map(len, self._pieces))
        self._remember = partial(
            _BoundedCache, allowance=repeat(True, _MAX_CACHE_ENTRIES)
        )
        self._gains = self._remember(
            lambda piece: self._remember(lambda prev_piece: score_fn(prev_piece, piece))
        )
        self._states = self._remember(self._state)

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield pieces incrementally, once later input can no longer change them.

        The sliding window holds a path for each boundary the longest piece can span. A path stays
        active only while a piece starting at its end could still match. When all active paths
        converge on one boundary, the pieces before it are final and are emitted and released.
        """
        window = deque([[0, "", 0.0, None]], self._longest + 1)
        transitions = self._states[""][-1]
        next_check = self._longest
        for position, character in enumerate(characters, 1):
            num_active, candidates, transitions = transitions[character]
            best_path, best_score = None, -inf
            for offset, piece, piece_scores in candidates:
                path = window[offset]
                score = path[_SCORE] + piece_scores[path[_PIECE]]
                if score > best_score:
                    best_path = [position, piece, score, path]
                    best_score = score
                    if score == 0.0:
                        break
            window.append(best_path)
            if position >= next_check:
                ancestor = _find_convergence_point(window, num_active)
                yield from _commit(ancestor)
                # Backtrack again when this boundary is about to leave the window. Back off
                # exponentially while paths fail to converge, which keeps the total work linear.
                next_check = ancestor[_END] + max(
                    self._longest, 2 * (position - ancestor[_END])
                )
        yield from _commit(window[-1])

    def _state(self, tail: str) -> tuple[int, list[tuple], _BoundedCache]:
        """Build the state for ``tail``: active path count, pieces ending here, and transitions."""
        suffixes = (tail[start:] for start in range(len(tail)))
        pieces = (
            intern(suffix)
            for suffix in suffixes
            if len(suffix) == 1 or suffix in self._pieces
        )
        candidates = [(-len(piece), piece, self._gains[piece]) for piece in pieces]
        return (
            len(tail) + 1,
            candidates,
            self._remember(partial(self._next_state, tail)),
        )

    def _next_state(self, tail: str, character: str) -> tuple:
        """Return the state for the longest suffix that prefixes a piece, or for ``character`` alone."""
        tail += character
        while len(tail) > 1 and tail not in self._beginnings:
            tail = tail[1:]
        return self._states[tail]


def _find_convergence_point(window: deque, num_active: int) -> list:
    """Return the latest common ancestor of the last ``num_active`` paths in the window."""
    ancestor = window[-1]
    for index in range(-num_active, -1):
        path = window[index]
        while path is not ancestor:
            if path[_END] > ancestor[_END]:
                path = path[_PREVIOUS]
            else:
                ancestor = ancestor[_PREVIOUS]
    return ancestor


def _commit(final_path: list) -> Iterator[str]:
    """Return the pieces since the last commit and clear the backpointer so they can be freed."""
    pieces, path = [], final_path
    while path[_PREVIOUS]:
        pieces.append(path[_PIECE])
        path = path[_PREVIOUS]
    final_path[_PREVIOUS] = None
    return reversed(pieces)
