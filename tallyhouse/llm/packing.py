"""Pack tokenised documents into training windows that each follow the target source mixture.

Each source has a token queue, and the queues are scheduled by deficit round-robin (Shreedhar and Varghese, 1996).
In each cycle a queue is credited its share of one window, emits as many whole tokens as its credit covers, and carries
the remainder over as its deficit. The output stream is split into windows, so only the last one needs padding.

Deficits can be computed directly from the cycle number. Each partition can therefore compute its part of the global
schedule independently, and no task needs to read a whole queue.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.text import exprs
from tallyhouse.llm.arrays import offsets, run_indices, expand_ranges, encode_utf8
from tallyhouse.llm.rows import (
    Columns,
    column,
    map_batches,
    map_texts,
    slice_batch,
    text_of,
)
from tallyhouse.llm.tokenizer import Encoder, encoder_of, broadcast_vocabulary
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import RangePartitionedWindow, sum_preceding
from tallyhouse.workspace import materialize

# Credit uses fixed-point arithmetic with this many fractional bits, so that all tasks round identically.
_PLACES = 16


@dataclass(frozen=True)
class Mixture:
    """Target source proportions for each window.

    `weights` maps sources to positive weights. By default sources are weighted by token count, the only mixture that
    can be sustained until every document is packed. With other weights, the remaining queues keep their ratios once
    one is exhausted. Without weights, the `max_queues` largest sources each get a dedicated queue. All other sources,
    including null, go to one shared queue, which is weighted by its token count and interleaves them proportionally. A
    queue or source credited fewer than `min_turn` tokens per cycle accumulates credit until it can emit that many.
    """

    weights: Mapping[str, float] | None = None
    max_queues: int = 256
    min_turn: int = 16

    def __post_init__(self) -> None:
        if self.min_turn < 1 or not all(
            0 < weight < math.inf for weight in (self.weights or {}).values()
        ):
            raise ValueError("min_turn and all weights must be positive")


@dataclass(frozen=True)
class RoundRobinSchedule:
    """Deficit round-robin schedule with per-queue token `totals`, credit per cycle (`quanta`) and turn size (`turns`)."""

    totals: np.ndarray
    quanta: np.ndarray
    turns: np.ndarray
    window: int

    @classmethod
    def of(
        cls, totals: Sequence[int], shares: Sequence[float], window: int, min_turn: int
    ) -> RoundRobinSchedule:
        quanta = np.maximum(np.ceil(np.array(shares) * (window << _PLACES)), 1).astype(
            np.int64
        )
        return cls(
            np.array(totals, np.int64),
            quanta,
            np.maximum(quanta, min_turn << _PLACES),
            window,
        )

    def sent(self, queue: int, cycles: np.ndarray) -> np.ndarray:
        """Return the number of tokens a queue has emitted after `cycles` cycles: its total credit minus its deficit."""
        credit = cycles * self.quanta[queue]
        deficit = credit % self.turns[queue]
        return np.minimum((credit - deficit) >> _PLACES, self.totals[queue])

    def pieces(
        self, queues: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split documents at turn and window boundaries, given their token offsets (`starts`) in their `queues`.

        Returns each piece's document index, offset in the document, length and position in the output stream.
        """
        turn_size = self.turns[queues]
        first = (((starts + 1) << _PLACES) - 1) // turn_size
        last = (((starts + lengths) << _PLACES) - 1) // turn_size
        doc_idx = run_indices(last - first + 1)
        turn = expand_ranges(first, last - first + 1)
        queue = queues[doc_idx]
        turn_size = turn_size[doc_idx]
        begin = np.maximum(turn * turn_size >> _PLACES, starts[doc_idx])
        end = np.minimum((turn + 1) * turn_size >> _PLACES, (starts + lengths)[doc_idx])
        cycle = ((turn + 1) * turn_size - 1) // self.quanta[queue]
        pos = begin.copy()
        for other_queue in range(len(self.totals)):
            pos += self.sent(other_queue, cycle + (other_queue < queue)) * (
                other_queue != queue
            )

        # Merge consecutive turns with no other queue in between into one run, split only at window boundaries.
        run_starts = np.flatnonzero(
            np.r_[True, (np.diff(doc_idx) != 0) | (np.diff(pos - begin) != 0)]
        )
        doc_idx, begin, pos, length = (
            doc_idx[run_starts],
            begin[run_starts],
            pos[run_starts],
            np.add.reduceat(end - begin, run_starts),
        )
        n_windows = (pos + length - 1) // self.window - pos // self.window + 1
        run_idx = run_indices(n_windows)
        window_start = expand_ranges(pos // self.window, n_windows) * self.window
        piece_pos = np.maximum(pos[run_idx], window_start)
        piece_end = np.minimum((pos + length)[run_idx], window_start + self.window)
        return (
            doc_idx[run_idx],
            (begin - starts[doc_idx] - pos)[run_idx] + piece_pos,
            piece_end - piece_pos,
            piece_pos,
        )


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    window: int = 2048,
    mixture: Mixture | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Tokenise documents and split them into pieces, each assigned a position in a sequence of `window` tokens.

    Each document is encoded with the `tokenizers` file `vocabulary` and terminated with `end_id`. Every token belongs
    to exactly one piece. The output columns are `doc_id`, `source`, `start` (token offset in the document), `length`,
    `doc_tokens`, `sequence_id`, `offset` (in the sequence) and `ids` (little-endian uint32). No other input columns
    are read. Documents are queued in a pseudo-random order determined by `seed`, independent of partitioning.

    Null or empty text is encoded as just `end_id`, and long documents span as many sequences as needed. Rows with
    null or duplicate ids, and duplicate rows, are all packed. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("window must be positive")
    mixture = mixture or Mixture()
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, vocabulary)
    max_token_id = max(
        end_id, *Encoder(vocab_broadcast.value.decode()).library.get_vocab().values()
    )
    storage_dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
    rows = docs.select(
        column(id_column).alias("doc_id"),
        column(source_column).cast("string").alias("source"),
        xxhash64(lit(seed), column(id_column), column(text_column)).alias("ticket"),
        text_of(text_column),
    )

    def tokenise(batch: pa.RecordBatch) -> Columns:
        ids, bounds = encoder_of(vocab_broadcast).encode(encode_utf8(batch["text"]))
        ids = np.insert(ids, bounds[1:], end_id).astype(storage_dtype)
        lengths = np.diff(bounds) + 1
        passthrough = {name: batch[name] for name in ("doc_id", "source", "ticket")}
        return {
            **passthrough,
            "doc_tokens": lengths,
            "ids": _to_binary_array(ids, lengths),
        }

    schema = StructType(
        rows.drop("text").schema.fields
        + StructType.fromDDL("doc_tokens long, ids binary").fields
    )
    tokenised = map_texts(rows, tokenise, schema).withColumn(
        "serial", monotonically_increasing_id()
    )
    tokenised = materialize(tokenised, "zstd")
    sources, schedule = _plan_schedule(tokenised, mixture, window)
    source_pos = array_position(lit(sources).cast("array<string>"), col("source"))
    queued = tokenised.drop("ids").withColumn(
        "queue", when(source_pos > 0, source_pos - 1).otherwise(len(sources))
    )
    doc_offsets = RangePartitionedWindow(
        queued, ["queue", "source"], ["ticket", "serial"]
    ).scan(head=sum_preceding("doc_tokens"))
    spans = doc_offsets.selectExpr(
        "serial", "queue", "array(struct(head, doc_tokens AS length)) AS spans"
    )
    in_shared_queue = col("queue") == len(sources)
    if (
        schedule.totals[-1]
        and queued.filter(in_shared_queue).select("source").distinct().count() > 1
    ):
        shared_spans = _interleave_sources(
            doc_offsets.filter(in_shared_queue),
            int(schedule.totals.sum()) / window,
            mixture.min_turn,
        )
        spans = spans.filter(~in_shared_queue).unionByName(shared_spans)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in (
            chunk for batch in batches for chunk in slice_batch(batch, "ids")
        ):
            span_starts, span_lengths = (
                field.to_numpy() for field in chunk["spans"].flatten().flatten()
            )
            span_to_doc = run_indices(chunk["spans"].value_lengths().to_numpy())
            span_idx, _, length, pos = schedule.pieces(
                chunk["queue"].to_numpy()[span_to_doc], span_starts, span_lengths
            )
            doc_idx = span_to_doc[span_idx]
            start = (
                offsets(length)[:-1] - offsets(chunk["doc_tokens"].to_numpy())[doc_idx]
            )
            ids = np.frombuffer(
                b"".join(encode_utf8(chunk["ids"])), storage_dtype
            ).astype("<u4")
            yield {
                **{
                    name: chunk[name].take(doc_idx)
                    for name in ("doc_id", "source", "doc_tokens")
                },
                "start": start,
                "length": length,
                "sequence_id": pos // window,
                "offset": pos % window,
                "ids": _to_binary_array(ids, length),
            }

    piece_ddl = "source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    schema = StructType([rows.schema["doc_id"], *StructType.fromDDL(piece_ddl)])
    return map_batches(
        tokenised.join(spans.hint("shuffle_hash"), "serial"), split_documents, schema
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Group `pack_documents` output by sequence into `n_tokens`, `ids` (padded to `window`) and `piece_offsets`."""
    padding = pad_id.to_bytes(4, "little")
    return (
        pieces.groupBy("sequence_id")
        .agg(
            *exprs(
                "sum(length) AS n_tokens",
                "sort_array(collect_list(struct(offset, ids))) AS parts",
            )
        )
        .withColumn(
            "ids",
            expr("aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids))"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            expr(f"rpad(ids, {4 * window}, X'{padding.hex()}')").alias("ids"),
            col("parts.offset").alias("piece_offsets"),
        )
    )


def _plan_schedule(
    tokenised: DataFrame, mixture: Mixture, window: int
) -> tuple[list[str], RoundRobinSchedule]:
    """Return the sources with dedicated queues, largest first, and the schedule for those queues and the shared one."""
    source_sizes = (
        tokenised.filter("source IS NOT NULL")
        .groupBy("source")
        .agg(expr("sum(doc_tokens) AS total"))
    )
    weights = mixture.weights
    if weights:
        source_sizes = source_sizes.filter(col("source").isin(list(weights)))
    totals = dict(
        source_sizes.orderBy(desc("total"), "source").take(
            len(weights) if weights else mixture.max_queues
        )
    )
    total_tokens = tokenised.selectExpr("coalesce(sum(doc_tokens), 0)").first()[0]
    remaining_tokens = total_tokens - sum(totals.values())
    remaining_share = remaining_tokens / max(total_tokens, 1)
    target_weights = [(weights or totals)[source] for source in totals]
    shares = [
        (1 - remaining_share) * weight / sum(target_weights)
        for weight in target_weights
    ]
    return list(totals), RoundRobinSchedule.of(
        [*totals.values(), remaining_tokens],
        [*shares, remaining_share],
        window,
        mixture.min_turn,
    )


def _interleave_sources(docs: DataFrame, cycles: float, min_turn: int) -> DataFrame:
    """Compute each document's `spans` in the shared queue from `head`, its token offset within its source.

    Each source is split into turns, ordered by the fraction of that source emitted so far. A per-source phase offset
    staggers the turns of equally sized sources so that they are not all scheduled in the same window.
    """
    docs = materialize(docs)
    source_sizes = docs.groupBy(expr("struct(source) AS owner")).agg(
        expr("sum(doc_tokens) AS total")
    )
    source_sizes = source_sizes.withColumn(
        "size", greatest(floor(col("total") / cycles), lit(min_turn))
    )
    phase_expr = f"pmod(xxhash64(source), {1 << 32}) / {1 << 32}"
    turns = (
        lookup_join(docs.withColumn("owner", struct("source")), source_sizes, "owner")
        .selectExpr(
            "*",
            "explode(sequence(head - head % size, head + doc_tokens - 1, size)) AS sent",
        )
        .selectExpr(
            "serial",
            "queue",
            "source",
            "greatest(sent, head) AS begin",
            "least(sent + size, head + doc_tokens) - greatest(sent, head) AS length",
            f"(sent + {phase_expr} * least(size, total - sent)) / total AS due",
        )
    )
    turn_offsets = RangePartitionedWindow(
        turns, ["queue"], ["due", "source", "begin"]
    ).scan(head=sum_preceding("length"))
    return turn_offsets.groupBy("serial", "queue").agg(
        expr("sort_array(collect_list(struct(head, length))) AS spans")
    )


def _to_binary_array(ids: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Split `ids` into consecutive slices of the given `lengths`, with one Arrow binary value per slice."""
    byte_offsets = (offsets(lengths) * ids.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    )
