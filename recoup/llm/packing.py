"""Pack documents into training sequences with little padding, splitting only those longer than a sequence."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from recoup.llm.documents import temp_column_name
from recoup.llm.packing_plan import Run, find_best_plan
from recoup.llm.segments import ID_TYPE
from recoup.sources.frames import create_small_df
from recoup.sources.workspace import materialize

SEQUENCE_TOKENS = 2048
# (groups, small-chunk fraction) pairs. The first groups only the longest chunks, at fine granularity, which suits
# corpora with many short chunks to fill the gaps. The second suits other corpora.
GROUPINGS = ((512, 1 / 3), (128, 1 / 8))

_SLOT_SCHEMA = dict.fromkeys(
    ("size", "first_rank", "end_rank", "copies", "first_sequence", "first_offset"),
    "bigint",
)


def split_into_chunks(
    tokenized: DataFrame, capacity: int = SEQUENCE_TOKENS, eos_id: int = 0
) -> DataFrame:
    """Append ``eos_id`` to each row's ``ids`` and split them into chunks of ``doc_id, piece, start, length, ids``.

    Every chunk except a document's first has exactly ``capacity`` tokens. An empty document yields a single
    one-token chunk. Rows are split independently, even if they share an id.
    """
    id_width = ID_TYPE.itemsize
    ids = concat(coalesce("ids", lit(b"")), lit(eos_id.to_bytes(id_width, "little")))
    return (
        tokenized.select("doc_id", ids.alias("ids"))
        .withColumn("last", expr(f"length(ids) DIV {id_width} - 1"))
        .withColumn("piece", expr(f"explode(sequence(0, int(last DIV {capacity})))"))
        .withColumn(
            "stop", col("last") % capacity + 1 + col("piece").cast("bigint") * capacity
        )
        .withColumn("start", greatest(col("stop") - capacity, lit(0)))
        .selectExpr(
            "doc_id",
            "piece",
            "start",
            "stop - start AS length",
            f"substring(ids, int(start * {id_width} + 1), int((stop - start) * {id_width})) AS ids",
        )
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    groupings: Sequence[tuple[int, float]] = GROUPINGS,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, both zero-based and without gaps.

    Only the ``length`` histogram is collected to the driver, where ``find_best_plan`` plans the sequences by linear
    grouping. Each chunk is then joined to its slot by its rank among chunks of the same length. Duplicate rows get
    separate slots, and chunks with a null or non-positive length get nulls. Raises ``ValueError`` if any chunk is
    longer than ``capacity``.
    """
    order_col = temp_column_name()
    length = col("length").cast("bigint")
    materialized = materialize(
        chunks.withColumn(order_col, monotonically_increasing_id())
    )
    length_counts = dict(
        materialized.filter(length > 0)
        .groupBy(least(length, lit(capacity + 1)))
        .count()
        .collect()
    )
    if capacity + 1 in length_counts:
        raise ValueError(
            f"{length_counts[capacity + 1]} pieces are longer than the capacity of {capacity}"
        )

    ranked = _rank_within_length(
        materialized.select(
            struct("*").alias("piece"),
            length.alias("length"),
            col(order_col).alias("order"),
        )
    )
    # Safe to broadcast: the plan's size is bounded by the capacity and the number of groups.
    slots = broadcast(
        create_small_df(
            chunks.sparkSession,
            _build_slots(find_best_plan(length_counts, capacity, groupings)),
            _SLOT_SCHEMA,
        )
    )
    assigned = ranked.join(
        slots, expr("length = size AND rank >= first_rank AND rank < end_rank"), "left"
    )
    chunk = (
        col("piece")
        .withField(
            "sequence_id", expr("first_sequence + (rank - first_rank) DIV copies")
        )
        .withField(
            "offset", expr("first_offset + (rank - first_rank) % copies * length")
        )
    )
    return assigned.select(chunk.alias("piece")).select("piece.*").drop(order_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded ``ids`` and the ``offsets`` where attention must reset."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids")))
    sequences = (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("parts.offset").alias("offsets")
    )


def _rank_within_length(chunks: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` per chunk length, salting the window to avoid skew when most chunks share a length."""
    num_salts = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = chunks.withColumn("stripe", pmod(xxhash64("order"), lit(num_salts)))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("stripe")
    ) - col("count")
    rank_offsets = (
        salted.groupBy("length", "stripe")
        .count()
        .select("length", "stripe", preceding_count.alias("start"))
    )
    local_rank = (
        row_number().over(Window.partitionBy("length", "stripe").orderBy("order")) - 1
    )
    return salted.join(rank_offsets, ["length", "stripe"], "left").withColumn(
        "rank", col("start") + local_rank
    )


def _build_slots(runs: list[Run]) -> list[tuple[int, ...]]:
    """Build one row per run and chunk length, mapping a range of ranks to its first sequence and offset."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for run in runs:
        offset = 0
        for length, copies in sorted(run.lengths.items(), reverse=True):
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + run.count * copies,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += run.count * copies
            offset += length * copies
        sequence_id += run.count
    return slots
