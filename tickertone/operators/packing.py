"""Next-fit bin packing: append each item to the current block if it fits, or start a new block.

Items are rows of `example_id` and `n_tokens`. An exact fit stays in the current block, and an
oversized item gets its own. Block boundaries depend on all preceding items, so they cannot be
derived from a running sum.
"""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.numbers import floor_div
from tickertone.operators.ordering import SEGMENT_ROWS, with_row_index
from tickertone.operators.parsing import with_column_evaluated_once
from tickertone.session import checkpoint, ship_package

# Maximum number of transition table entries a task may hold while composing transitions.
TRANSITION_ENTRIES_PER_TASK = 1 << 22

_TRANSITION_SCHEMA = "node bigint, fill_after array<int>, blocks_opened array<bigint>"
_ENTRY_STATE_SCHEMA = "node bigint, fill int, blocks_before bigint"
_PLACEMENT_SCHEMA = "example_id bigint, n_tokens bigint, block_no bigint"


def pack_shards(
    items: DataFrame, token_limits: list[int], shard_size: int
) -> DataFrame:
    """Pack each range of `shard_size` IDs independently, once per token limit.

    Returns one row per `max_tokens`, `shard` and `block_no`, with the block's ordered rows in
    `items`. IDs are unique, so a shard never contains more than `shard_size` rows.
    """
    _check_positive(*token_limits, shard_size)
    item = F.struct("example_id", *items.drop("example_id").columns)
    shards = (
        items.groupBy(floor_div(F.col("example_id"), shard_size).alias("shard"))
        .agg(F.sort_array(F.collect_list(item)).alias("items"))
        .withColumn("max_tokens", F.explode(F.lit(token_limits)))
    )

    def slice_block(start: Column, block_index: Column) -> Column:
        end = F.coalesce(F.get("starts", block_index + 1), F.size("items"))
        return F.slice("items", start + 1, end - start)

    starts = _block_starts(F.col("items.n_tokens"), F.col("max_tokens"))
    blocks = F.posexplode(F.transform("starts", slice_block)).alias("block_no", "items")
    return (
        with_column_evaluated_once(shards, "starts", starts)
        .select("max_tokens", "shard", blocks)
        .withColumn("block_no", F.col("block_no").cast("long"))
    )


def _block_starts(sizes: Column, max_tokens: Column) -> Column:
    """Return the start index of each block for an array of item sizes."""

    def make_state(index: Column, fill: Column, starts: Column) -> Column:
        return F.struct(
            index.alias("index"), fill.alias("fill"), starts.alias("starts")
        )

    def add_item(acc: Column, size: Column) -> Column:
        index = acc["index"]
        fill = acc["fill"]
        starts = acc["starts"]
        same_block_state = make_state(index + 1, fill + size, starts)
        new_block_state = make_state(index + 1, size, F.concat(starts, F.array(index)))
        return F.when(fill + size <= max_tokens, same_block_state).otherwise(
            new_block_state
        )

    no_open_block = make_state(
        F.lit(0), max_tokens.cast("long") + 1, F.array().cast("array<int>")
    )
    return F.aggregate(sizes, no_open_block, add_item)["starts"]


def pack_sequence(
    items: DataFrame,
    max_tokens: int,
    segment_rows: int = SEGMENT_ROWS,
    fan_in: int | None = None,
) -> DataFrame:
    """Pack the whole table as one sequence and return each item with its `block_no`.

    The result is identical to a sequential pass, but rows are processed one segment at a time.
    A segment's only input state is the fill level of the open block: 0 to `max_tokens`, or
    `max_tokens + 1` if nothing can be appended. Each segment first computes its transition for
    every possible fill level. The transitions are composed in a tree to find each segment's actual
    starting fill level, and then all segments assign their items to blocks in parallel.
    """
    _check_positive(max_tokens)
    ship_package(items.sparkSession)
    fan_in = fan_in or max(2, TRANSITION_ENTRIES_PER_TASK // (max_tokens + 2))
    indexed_items = with_row_index(
        items.select("example_id", "n_tokens"), ["example_id"]
    )
    segments = indexed_items.select(
        floor_div(F.col("position"), segment_rows).alias("node"),
        "example_id",
        "n_tokens",
    )

    def compute_transition(key: tuple, segment: pd.DataFrame) -> pd.DataFrame:
        sizes = segment.sort_values("example_id")["n_tokens"].to_numpy()
        return _transition_row(key[0], _segment_transition(sizes, max_tokens))

    def assign_blocks(segment: pd.DataFrame) -> pd.DataFrame:
        segment = segment.sort_values("example_id")
        start_flags = _block_start_flags(
            segment["n_tokens"].tolist(), int(segment["fill"].iloc[0]), max_tokens
        )
        block_no = segment["blocks_before"] + np.cumsum(start_flags) - 1
        return segment[["example_id", "n_tokens"]].assign(block_no=block_no)

    transitions = segments.groupBy("node").applyInPandas(
        compute_transition, _TRANSITION_SCHEMA
    )
    n_segments = math.ceil(indexed_items.count() / segment_rows)
    states = _entry_states(transitions, n_segments, max_tokens, fan_in)
    return (
        segments.join(states, "node")
        .groupBy("node")
        .applyInPandas(assign_blocks, _PLACEMENT_SCHEMA)
    )


class _Transition(NamedTuple):
    """State transition table for consecutive items, indexed by the open block's initial fill."""

    fill_after: np.ndarray
    blocks_opened: np.ndarray


def _entry_states(
    transitions: DataFrame, n_nodes: int, max_tokens: int, fan_in: int
) -> DataFrame:
    """Return the starting fill level and preceding block count for each consecutive node."""
    children = transitions.withColumn("parent", floor_div(F.col("node"), fan_in))
    if n_nodes <= fan_in:
        children_with_state = children.withColumns(
            {"fill": F.lit(max_tokens + 1), "blocks_before": F.lit(0)}
        )
    else:
        children = checkpoint(children)
        parents = children.groupBy("parent").applyInPandas(
            _compose_child_transitions, _TRANSITION_SCHEMA
        )
        parent_states = _entry_states(
            parents, math.ceil(n_nodes / fan_in), max_tokens, fan_in
        )
        children_with_state = children.join(
            parent_states.withColumnRenamed("node", "parent"), "parent"
        )
    return children_with_state.groupBy("parent").applyInPandas(
        _child_entry_states, _ENTRY_STATE_SCHEMA
    )


def _compose_child_transitions(key: tuple, children: pd.DataFrame) -> pd.DataFrame:
    fill = np.arange(len(children["fill_after"].iloc[0]))
    blocks_opened = np.zeros_like(fill)
    for child in children.sort_values("node").itertuples():
        fill, blocks_opened = (
            child.fill_after[fill],
            blocks_opened + child.blocks_opened[fill],
        )
    return _transition_row(key[0], _Transition(fill, blocks_opened))


def _child_entry_states(children: pd.DataFrame) -> pd.DataFrame:
    fill = int(children["fill"].iloc[0])
    n_blocks = int(children["blocks_before"].iloc[0])
    states = []
    for child in children.sort_values("node").itertuples():
        states.append((child.node, fill, n_blocks))
        fill, n_blocks = int(child.fill_after[fill]), n_blocks + int(
            child.blocks_opened[fill]
        )
    return pd.DataFrame(states, columns=["node", "fill", "blocks_before"])


def _segment_transition(sizes: np.ndarray, max_tokens: int) -> _Transition:
    n_items = len(sizes)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    overflow_indices = np.searchsorted(
        offsets[1:], offsets[:-1] + max_tokens, side="right"
    )
    next_start = np.maximum(overflow_indices, np.arange(n_items) + 1).tolist()

    # For each possible block start, compute the remaining block count and the last block's start.
    n_blocks = [0] * (n_items + 1)
    last_start = list(range(n_items + 1))
    for start in reversed(range(n_items)):
        next_index = next_start[start]
        n_blocks[start] = n_blocks[next_index] + 1
        if next_index < n_items:
            last_start[start] = last_start[next_index]

    fills = np.arange(max_tokens + 2)
    first_start = np.searchsorted(offsets[1:], max_tokens - fills, side="right")
    last_block_fill = offsets[-1] - offsets[np.take(last_start, first_start)]
    fill_after = np.where(first_start == n_items, fills + offsets[-1], last_block_fill)
    return _Transition(
        np.minimum(fill_after, max_tokens + 1), np.take(n_blocks, first_start)
    )


def _transition_row(node: int, transition: _Transition) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "node": [node],
            "fill_after": [transition.fill_after.astype(np.int32)],
            "blocks_opened": [transition.blocks_opened.astype(np.int64)],
        }
    )


def _block_start_flags(sizes: list[int], fill: int, max_tokens: int) -> list[bool]:
    start_flags = []
    for size in sizes:
        start_flags.append(fill + size > max_tokens)
        fill = size if start_flags[-1] else fill + size
    return start_flags


def _check_positive(*values: int) -> None:
    if min(values) < 1:
        raise ValueError(f"token limits and shard sizes must be positive, got {values}")
