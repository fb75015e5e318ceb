"""What a task does with bounded groups of vectors.

A *sketch* is a unit vector in half precision, packed as bytes. Sketches steer the search, and their
cosines are within ``SKETCH_ERROR`` of the true ones. All other cosines are in double precision.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelmart.llm.tasks import map_batches

SKETCH_ERROR = 0.002
CODE_BITS = 60

# Rows that are compared with a whole block at once.
_ROWS_PER_CHUNK = 512


def map_group_batches(
    rows: DataFrame,
    keys: Sequence[str],
    schema: str,
    compute: Callable[[pa.RecordBatch, np.ndarray], Iterator[Sequence]],
    order: Sequence[str] = ("node",),
) -> DataFrame:
    """Give ``compute`` batches of whole groups in ``order``, with the place where each starts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch, starts in _iter_complete_groups(batches, keys):
            if results := list(compute(batch, starts)):
                yield [np.concatenate(column) for column in zip(*results)]

    return map_batches(
        rows.repartition(*keys).sortWithinPartitions(*keys, *order), schema, run
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    schema: str,
    compute: Callable[[pa.RecordBatch], Sequence],
) -> DataFrame:
    """Apply ``compute`` to each group. Groups travel many to a batch, since most are tiny."""

    def each(batch: pa.RecordBatch, starts: np.ndarray) -> Iterator[Sequence]:
        return (
            compute(batch[start:end]) for start, end in pairwise([*starts, len(batch)])
        )

    return map_group_batches(rows, keys, schema, each)


def compute_sketches(vectors: pa.ListArray) -> np.ndarray:
    """The sketch of each vector."""
    packed = np.empty(len(vectors), object)
    for places in _group_indices_by_value(vectors.value_lengths().to_numpy()):
        packed[places] = list(
            map(bytes, _normalise_vectors(vectors.take(places)).astype("<f2"))
        )
    return packed


def cosine_similarities(pairs: pa.StructArray) -> np.ndarray:
    """The cosine of each pair of vectors. The two of a pair must have the same dimension."""
    left, right = pairs.flatten()
    found = np.empty(len(pairs))
    for places in _group_indices_by_value(left.value_lengths().to_numpy()):
        found[places] = (
            _normalise_vectors(left.take(places))
            * _normalise_vectors(right.take(places))
        ).sum(axis=1)
    return found


def codes(packed: pa.Array, orders: range) -> np.ndarray:
    """For each sketch and each random order of space, the sides of that order's planes as bits."""
    found = np.zeros((len(packed), len(orders)), np.int64)
    for places in _group_indices_by_value(pc.binary_length(packed).to_numpy()):
        rows = _unpack_sketches(packed.take(places))
        sides = rows @ _build_hyperplanes(rows.shape[1], orders) > 0
        found[places] = sides.reshape(len(rows), -1, CODE_BITS) @ (
            1 << np.arange(CODE_BITS)
        )
    return found


def propose(
    batch: pa.RecordBatch,
    starts: np.ndarray,
    window: int,
    link: float,
    shortest: int,
    longest: int,
) -> Iterator[list[np.ndarray]]:
    """Compare the members of each group; yield ``node``, ``other`` and ``cosine`` of useful pairs.

    A group is cut into even windows of at most ``window`` rows. Two rows of a window are compared
    if one is ``fresh`` and they are not of one ``family``. A row is offered its ``shortest``
    nearest, and up to ``longest`` that reach the cosine of a ``link``, if they beat its ``bar``.
    """
    node, family, fresh, bar = (
        _column_to_numpy(batch, n) for n in ("node", "family", "fresh", "bar")
    )
    starts = _window_starts(starts, len(batch), window)
    sizes = np.diff(starts, append=len(batch))
    widths = pc.binary_length(batch["sketch"]).to_numpy()[starts].astype(np.int64)
    for alike in _group_indices_by_value(widths * (window + 1) + sizes):
        size = sizes[alike[0]]
        members = starts[alike, None] + np.arange(size)
        own = members[:, :, None]
        other = members[:, None, :]
        rows = _unpack_sketches(batch["sketch"].take(members.ravel())).reshape(
            *members.shape, -1
        )
        near = rows @ rows.transpose(0, 2, 1)
        near[(family[own] == family[other]) | ~(fresh[own] | fresh[other])] = -np.inf
        useful = near > bar[own]
        if size > shortest:
            ranked = np.sort(near, axis=2)[:, :, ::-1]
            last_link = np.maximum(ranked[:, :, min(longest, size) - 1], link)
            useful &= (
                near >= np.minimum(ranked[:, :, shortest - 1], last_link)[:, :, None]
            )
            # Ties could otherwise make each of many parallel vectors useful to all the others.
            useful &= useful.cumsum(axis=2, dtype=np.int32) <= longest
        group, *ends = np.nonzero(useful)
        yield [
            *(node[members[group, end]] for end in ends),
            near[useful].astype(np.float64),
        ]


def count_links(tile: pa.RecordBatch, threshold: float) -> list[np.ndarray]:
    """For each ``node`` that ``asks``, the ``copies`` of the other rows that it is linked with."""
    asks, node, copies = (
        _column_to_numpy(tile, name) for name in ("asks", "node", "copies")
    )
    counts = [linked @ copies[~asks] for linked in _iter_match_masks(tile, threshold)]
    return [node[asks], np.concatenate(counts)]


def linked_others(tile: pa.RecordBatch, threshold: float) -> list[np.ndarray]:
    """The ``group`` of a tile beside each ``node`` that is linked with a row that ``asks``."""
    reached = np.any(
        [linked.any(axis=0) for linked in _iter_match_masks(tile, threshold)], axis=0
    )
    others = np.flatnonzero(~_column_to_numpy(tile, "asks"))[reached]
    return [
        _column_to_numpy(tile, "group")[others],
        _column_to_numpy(tile, "node")[others],
    ]


def _iter_match_masks(tile: pa.RecordBatch, threshold: float) -> Iterator[np.ndarray]:
    """Which asking rows are linked with which of the others, for some of the askers at a time."""
    asks = _column_to_numpy(tile, "asks")
    node = _column_to_numpy(tile, "node")
    rows = _normalise_vectors(tile["vector"])
    askers = np.flatnonzero(asks)
    others = rows[~asks].T
    for own in np.array_split(askers, len(askers) // _ROWS_PER_CHUNK + 1):
        yield (rows[own] @ others >= threshold) & (node[own, None] != node[~asks])


def _normalise_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one dimension as rows of length 1. Scaling first keeps the squares finite."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def _unpack_sketches(packed: pa.Array) -> np.ndarray:
    """Sketches of one dimension as rows."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(packed)], packed), b"")[
        0
    ].as_buffer()
    return np.frombuffer(joined, "<f2").astype(np.float32).reshape(len(packed), -1)


@lru_cache(maxsize=4)
def _build_hyperplanes(dimension: int, orders: range) -> np.ndarray:
    each = (
        np.random.default_rng(seed).standard_normal((dimension, CODE_BITS))
        for seed in orders
    )
    return np.hstack(list(each)).astype(np.float32)


def _window_starts(starts: np.ndarray, end: int, window: int) -> np.ndarray:
    sizes = np.diff(starts, append=end)
    counts = -(-sizes // window)
    groups = np.repeat(np.arange(len(starts)), counts)
    numbers = np.arange(len(groups)) - (np.cumsum(counts) - counts)[groups]
    return starts[groups] + numbers * sizes[groups] // counts[groups]


def _group_indices_by_value(values: np.ndarray) -> Iterator[np.ndarray]:
    return (np.flatnonzero(values == value) for value in np.unique(values))


def _column_to_numpy(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].to_numpy(zero_copy_only=False)


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    unfinished = None
    for batch in filter(len, batches):
        batch = pa.concat_batches([unfinished, batch]) if unfinished else batch
        columns = (_column_to_numpy(batch, key) for key in keys)
        changes = np.any([column[1:] != column[:-1] for column in columns], axis=0)
        *starts, last = np.flatnonzero(np.append(True, changes))
        if starts:
            yield batch[:last], np.array(starts)
        unfinished = batch[last:]
    if unfinished:
        yield unfinished, np.zeros(1, np.int64)
