"""Splittable reader for CSV files of any size whose quoted fields may contain line breaks.

A task can't know whether its block starts inside a quoted field. The first pass therefore computes each block's
final quote state for both initial states, and a prefix scan over the file's blocks resolves the actual one. The
second pass joins lines into records within each block. Only fragments of the few records that cross a block
boundary are shuffled.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lag,
    last,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from recoup.sources.lines import BLOCK_KEY_COLUMNS, read_lines_with_blocks

_FIELD = r'(?:"(?:[^"]|"")*")?(?:[^",\r\n][^,\r\n]*)?'
_ENDS_IN_QUOTES = rf'\A(?:{_FIELD}[,\r\n])*"(?:[^"]|"")*\z'

_BLOCK_FIELDS = dict(zip(BLOCK_KEY_COLUMNS, ("string", "int64"), strict=True))
_BLOCK_SUMMARY_SCHEMA = pa.schema(
    {**_BLOCK_FIELDS, "lines": "int64", "opens": "bool", "stays_open": "bool"}
)
_FRAGMENT_SCHEMA = pa.schema(
    {
        **_BLOCK_FIELDS,
        "line_no": "int64",
        "text": "binary",
        "starts": "bool",
        "ends": "bool",
    }
)


def read_record_fragments(spark: SparkSession, path: str, line_sep: str) -> DataFrame:
    """Return ``file_path, line_no, text`` per record, or per fragment if it crosses a block or batch boundary.

    Complete records have both ``starts`` and ``ends`` set. Reassemble the rest with ``merge_record_fragments``.
    """

    def summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_key, chunks in _group_by_block(batches):
            line_count, in_quotes = 0, np.array([False, True])
            for chunk in chunks:
                line_count, in_quotes = (
                    line_count + len(chunk),
                    _quote_state_after_lines(chunk["value"], in_quotes)[:, -1],
                )
            yield pa.record_batch(
                [[value] for value in (*block_key, line_count, *in_quotes)],
                _BLOCK_SUMMARY_SCHEMA,
            )

    def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_key, chunks in _group_by_block(batches):
            was_in_quotes = line_no = None
            for chunk in chunks:
                if was_in_quotes is None:
                    was_in_quotes = chunk["starts_open"][0].as_py()
                    line_no = chunk["first_line"][0].as_py()
                in_quotes = np.append(
                    was_in_quotes,
                    _quote_state_after_lines(chunk["value"], np.array([was_in_quotes])),
                )
                offsets = np.concatenate(
                    [[0], np.flatnonzero(~in_quotes[1:-1]) + 1, [len(chunk)]]
                )
                texts = pc.binary_join(
                    pa.ListArray.from_arrays(offsets, chunk["value"]), line_sep.encode()
                )
                key_arrays = [pa.repeat(value, len(texts)) for value in block_key]
                starts, ends = offsets[:-1], offsets[1:]
                yield pa.record_batch(
                    [
                        *key_arrays,
                        line_no + starts,
                        texts,
                        ~in_quotes[starts],
                        ~in_quotes[ends],
                    ],
                    _FRAGMENT_SCHEMA,
                )
                was_in_quotes = in_quotes[-1]
                line_no = line_no + len(chunk)

    lines = read_lines_with_blocks(spark, path, line_sep).withColumn(
        "value", col("value").cast("binary")
    )
    start_states = _compute_block_start_states(
        lines.mapInArrow(summarize_blocks, from_arrow_schema(_BLOCK_SUMMARY_SCHEMA))
    )
    # The broadcast has one row per block, like the driver's own block list, and the join preserves line order.
    return lines.join(broadcast(start_states), list(BLOCK_KEY_COLUMNS)).mapInArrow(
        join_lines, from_arrow_schema(_FRAGMENT_SCHEMA)
    )


def merge_record_fragments(fragments: DataFrame, line_sep: str) -> DataFrame:
    """Reassemble fragments into complete records with columns ``file_path, line_no, text``."""
    file_window = Window.partitionBy("file_path").orderBy("line_no")
    first_line = F.max(when(col("starts"), col("line_no"))).over(file_window)
    sorted_fragments = sort_array(collect_list("part"))
    return (
        fragments.select(
            "file_path",
            first_line.alias("line_no"),
            struct("line_no", "text").alias("part"),
        )
        .groupBy("file_path", "line_no")
        .agg(
            array_join(sorted_fragments["text"].cast("array<string>"), line_sep).alias(
                "text"
            )
        )
    )


def _compute_block_start_states(summaries: DataFrame) -> DataFrame:
    """Compute ``first_line`` and ``starts_open`` per block, using the ``_quote_state_after_lines`` logic on blocks."""
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    is_flipped = count_if(expr("opens AND NOT stays_open")).over(file_window) % 2 == 1
    last_reset_state = last(
        expr("IF(opens = stays_open, opens <> is_flipped, NULL)"), ignorenulls=True
    ).over(file_window)
    return (
        summaries.withColumn("is_flipped", is_flipped)
        .withColumn(
            "ends_open", coalesce(last_reset_state, lit(False)) != col("is_flipped")
        )
        .select(
            *BLOCK_KEY_COLUMNS,
            lag("ends_open", default=False).over(file_window).alias("starts_open"),
            (F.sum("lines").over(file_window) - col("lines") + 1).alias("first_line"),
        )
    )


def _quote_state_after_lines(lines: pa.Array, initial_states: np.ndarray) -> np.ndarray:
    """Return, for each initial state, whether each line ends inside a quoted field.

    A line preserves the state, flips it, or resets it to a fixed value regardless of the previous state. The result
    is therefore the state at the last reset, inverted once for each flipping line since.
    """
    opens = np.asarray(pc.match_substring_regex(lines, _ENDS_IN_QUOTES))
    stays_open = np.asarray(
        pc.match_substring_regex(
            pc.binary_replace_slice(lines, 0, 0, '"'), _ENDS_IN_QUOTES
        )
    )
    is_flipped = np.logical_xor.accumulate(opens & ~stays_open)
    last_reset_index = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(lines)), -1)
    )
    return (
        np.where(
            last_reset_index < 0,
            initial_states[:, None],
            (opens ^ is_flipped)[last_reset_index],
        )
        ^ is_flipped
    )


def _group_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group a task's lines by block, yielding each block key with one or more chunks of lines."""

    def iter_chunks() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            ends = np.union1d(
                *(pc.run_end_encode(batch[name]).run_ends for name in BLOCK_KEY_COLUMNS)
            ).tolist()
            for start, end in zip([0, *ends], ends, strict=False):
                yield tuple(
                    batch[name][start].as_py() for name in BLOCK_KEY_COLUMNS
                ), batch[start:end]

    return (
        (block_key, map(itemgetter(1), group))
        for block_key, group in groupby(iter_chunks(), itemgetter(0))
    )
