"""Pack tokenised documents into training sequences using minimum bin slack bin packing.

Pieces of equal length are interchangeable, so the packing is planned on the length histogram,
which has at most ``capacity`` rows regardless of corpus size. The plan is a list of patterns, each
reused for many sequences. Spark ranks the pieces of each length and joins them to the plan's slots.
The result is a single global packing, which avoids leaving a partially filled sequence in every
partition.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from reelmart.llm.columns import text_or_empty, flatten_struct, temp_column_name
from reelmart.llm.tasks import map_batches, iter_slices
from reelmart.llm.token_ids import CACHE_BYTES, encoder
from reelmart.operators.ordering import preceding_rows_window
from reelmart.sources.scratch import materialize

SEQUENCE_CAPACITY = 2048

_ID_BYTES = 4
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = 0,
    memo_bytes: int = CACHE_BYTES,
) -> DataFrame:
    """Tokenise each ``text``, append ``eos_id``, and split into pieces of at most ``capacity`` ids.

    Returns only ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``
    (little-endian 32-bit integers). A null or empty text yields one piece containing ``eos_id``.
    Rows are processed independently, even if their id is null or duplicated, and empty input
    returns no rows. ``memo_bytes`` sets the size of each worker's word encoding cache and affects
    only speed and memory use.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    eos_bytes = eos_id.to_bytes(_ID_BYTES, "little")
    stride = capacity * _ID_BYTES

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        tokenize = encoder(tokenizer_bc.value, memo_bytes)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                encoded = (
                    ids + eos_bytes for ids in tokenize(batch["text"][row_slice])
                )
                row_indices, piece_indices, pieces = zip(
                    *(
                        (row_index, start // stride, ids[start : start + stride])
                        for row_index, ids in enumerate(encoded, row_slice.start)
                        for start in range(0, len(ids), stride)
                    )
                )
                yield [batch["doc_id"].take(list(row_indices)), piece_indices, pieces]

    texts = docs.select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))
    return map_batches(
        texts, "doc_id long, piece int, ids binary", tokenize_batches
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (octet_length("ids") / _ID_BYTES).cast("long").alias("length"),
        "ids",
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` so that each sequence is filled contiguously from 0.

    Every row is assigned exactly once, including duplicates, and pieces of equal length are
    assigned in arbitrary order. Raises ``ValueError`` if a ``length`` is null or not between 1 and
    ``capacity``. Existing output columns are overwritten, and empty input returns no rows.

    The rows are materialized once and shuffled once. Each length is salted with one salt value per
    shuffle partition, so a common length does not become a hot key.
    """
    spark = pieces.sparkSession
    num_salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = materialize(
        pieces.select(
            struct("*").alias("row"),
            col("length").cast("long").alias("length"),
            monotonically_increasing_id().alias("serial"),
        )
    ).withColumn("lane", pmod(xxhash64("serial"), lit(num_salts)))
    length_if_valid = when(col("length").between(1, capacity), col("length"))
    histogram = dict(salted.groupBy(length_if_valid).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    slots = spark.createDataFrame(_build_slot_table(histogram, capacity))

    rank_offset = coalesce(
        F.sum("count").over(preceding_rows_window(["length"], "lane")), lit(0)
    )
    salt_offsets = (
        salted.groupBy("length", "lane").count().withColumn("before", rank_offset)
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "lane").orderBy("serial")
    )
    ranked = salted.join(salt_offsets, ["length", "lane"]).withColumn(
        "rank", col("before") + local_rank - 1
    )
    rank_in_slot = col("rank") - col("first_rank")
    placement_col = temp_column_name()
    placement = struct(
        expr("first_sequence + (rank - first_rank) div copies").alias("sequence_id"),
        (col("first_offset") + rank_in_slot % col("copies") * col("length")).alias(
            "offset"
        ),
    )
    # Safe to broadcast: the slot count is bounded by the capacity alone; see plan_patterns.
    assigned = ranked.join(broadcast(slots), "length").where(
        (rank_in_slot >= 0) & (col("rank") < col("end_rank"))
    )
    return flatten_struct(
        assigned.select("row.*", placement.alias(placement_col)), placement_col
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with ``doc_ids``, ``offsets`` and concatenated ``ids``."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


def plan_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (a multiset of lengths) and the number of sequences that use it.

    The longest remaining piece has to be placed anyway, so it starts the next sequence, and the
    best-fitting combination of the others fills the rest. That pattern stays optimal until too few
    pieces of one of its lengths remain. The count for that length is then below ``capacity`` and
    less than half its previous value, so there are at most about ``capacity * log2(capacity)``
    patterns.
    """
    available = dict(sorted(histogram.items(), reverse=True))
    while available:
        longest = next(iter(available))
        remaining = available | {longest: available[longest] - 1}
        pattern = find_best_fit_combination(remaining, capacity - longest) + Counter(
            [longest]
        )
        num_sequences = min(
            available[length] // copies for length, copies in pattern.items()
        )
        for length, copies in pattern.items():
            available[length] -= num_sequences * copies
            if not available[length]:
                del available[length]
        yield pattern, num_sequences


def find_best_fit_combination(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the multiset of piece lengths with the largest sum that does not exceed ``capacity``.

    Solves subset sum with a bitset: bit ``s`` of ``sums`` is set if some combination sums to ``s``.
    Lengths are tried in the given order until there is an exact fit. Passing them longest first
    saves the short pieces for the gaps that need them.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in available.items():
        if length > capacity:
            continue
        for _ in range(min(count, capacity // length)):
            steps.append((length, sums))
            sums |= (sums << length) & capacity_mask
        if sums >> capacity:
            break
    total, selected = sums.bit_length() - 1, Counter()
    for length, previous_sums in reversed(steps):
        if not previous_sums >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def _build_slot_table(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build one row per pattern and length with its rank range, first sequence and first offset."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, num_sequences in plan_patterns(histogram, capacity):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += num_sequences * copies
            slots.append(
                (length, first_rank, next_rank[length], copies, sequence_id, offset)
            )
            offset += length * copies
        sequence_id += num_sequences
    schema = pa.schema((name, pa.int64()) for name in _SLOT_COLUMNS)
    return pa.Table.from_pylist(
        [dict(zip(_SLOT_COLUMNS, slot)) for slot in slots], schema
    )
