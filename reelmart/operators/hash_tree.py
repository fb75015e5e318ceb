"""A hash tree (Merkle tree) over id ranges, used to diff two versions of a table.

A leaf covers 256 ids, and each parent covers 1,024 child nodes. A node's 128-bit digest is the XOR
of its rows' hashes, so it is independent of row order and can be computed from its children.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_xor,
    call_function,
    col,
    count,
    explode,
    isnull,
    lit,
    struct,
    to_json,
    xxhash64,
)

from reelmart.operators.membership import split_by_bloom_filter
from reelmart.sources.pruning import MIN_RANGE_GAP, build_id_range_filter
from reelmart.sources.scratch import materialize, materialize_with_metrics

# Number of low-order id bits that a node spans at each level, from the top down.
_LEVEL_BIT_WIDTHS = (28, 18, 8)
_DIGEST_COLUMNS = ("high", "low")


def row_hashes(rows: DataFrame) -> list[Column]:
    """Return a 128-bit hash of each row as two 64-bit columns."""
    # xxhash64 skips nulls, so each column's null flag is hashed too.
    values = [
        to_json(struct(name)) if _is_nested(dtype) else name
        for name, dtype in rows.dtypes
    ]
    values += map(isnull, rows.columns)
    return [xxhash64(lit(name), *values).alias(name) for name in _DIGEST_COLUMNS]


def summarise(rows: DataFrame) -> DataFrame:
    """Build tree nodes (``width``, ``first_id``, digest) from distinct rows with a leading id."""
    hashes = row_hashes(rows)
    hashed = rows.select(
        lit(_LEVEL_BIT_WIDTHS[-1]).alias("width"), rows[0].alias("first_id"), *hashes
    )
    leaves = _aggregate_node_hashes(hashed)
    return _aggregate_node_hashes(
        leaves.withColumn("width", explode(lit(list(_LEVEL_BIT_WIDTHS))))
    )


def leaf_count(tree: DataFrame) -> int:
    """Count the leaves, one for each non-empty id range."""
    return tree.where(col("width") == _LEVEL_BIT_WIDTHS[-1]).count()


def find_differing_leaves(
    old_tree: DataFrame, new_tree: DataFrame
) -> tuple[DataFrame, int, int]:
    """Return the differing leaves' ``first_id``, their count, and how many exist in ``old_tree``.

    At each level, only the children of nodes that differed on the level above are compared.
    """
    diff_df, parent_width = None, None
    for width in _LEVEL_BIT_WIDTHS:
        level_dfs = [tree.where(col("width") == width) for tree in (old_tree, new_tree)]
        if diff_df is not None:
            level_dfs = filter_by_nodes(diff_df, level_dfs, "first_id", parent_width)
        old_nodes, new_nodes = (
            level_df.select("first_id", struct(*_DIGEST_COLUMNS).alias(name))
            for level_df, name in zip(level_dfs, ("old", "new"))
        )
        mismatches = old_nodes.join(new_nodes, "first_id", "full").where(
            "old IS DISTINCT FROM new"
        )
        diff_df, num_diffs, num_in_old = materialize_with_metrics(
            mismatches, count("*"), count("old")
        )
        if not num_diffs:
            break
        parent_width = width
    return diff_df.select("first_id"), num_diffs, num_in_old


def filter_by_nodes(
    nodes: DataFrame,
    tables: list[DataFrame],
    key: str,
    width: int = _LEVEL_BIT_WIDTHS[-1],
) -> list[DataFrame]:
    """Filter each table, without shuffling it, to rows whose ``key`` is in a node's id range.

    A few extra ranges may be included in full as false positives, the same ones for every table.
    """
    first_id = col("first_id")
    bounds = materialize(
        nodes.select(explode(array(first_id, first_id + (2**width - 1))).alias(key))
    )
    range_filter = build_id_range_filter(bounds, key, max(2**width, MIN_RANGE_GAP))
    pruned_dfs = (
        df.where(range_filter).withColumn("_node", _range_start_id(key, lit(width)))
        for df in tables
    )
    node_ids = nodes.select(first_id.alias("_node"))
    return [
        split_by_bloom_filter(df, node_ids, "_node")[0].drop("_node")
        for df in pruned_dfs
    ]


def _aggregate_node_hashes(hashes: DataFrame) -> DataFrame:
    grouped = hashes.groupBy(
        "width", _range_start_id("first_id", col("width")).alias("first_id")
    )
    return grouped.agg(*(bit_xor(name).alias(name) for name in _DIGEST_COLUMNS))


def _range_start_id(id_column: str, width: Column) -> Column:
    high_bits_mask = call_function("shiftleft", lit(-1).cast("long"), width)
    return col(id_column).cast("long").bitwiseAND(high_bits_mask)


def _is_nested(dtype: str) -> bool:
    return dtype.startswith(("array", "map", "struct"))
