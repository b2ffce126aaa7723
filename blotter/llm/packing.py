"""Pack documents into training sequences of several lengths and schedule load-balanced steps.

Each piece of a document is assigned to the smallest *tier* (context length) that fits it. Tiers are
packed from largest to smallest, filling each window's remaining space with shorter pieces. A window
that whole pieces cannot fill exactly is promoted to a larger tier, so few documents are split.
Sequences of the same tier and similar attention cost are then grouped into *steps* with equal token
counts to avoid straggler devices. See Yao et al., "Hierarchical balance packing".

Documents are packed in pools within their input partition, so token ids are never shuffled, except
for each pool's one partially filled sequence.
"""

import bisect
import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.llm.arrays import slice_by_bytes
from blotter.llm.tokens import TOKEN_ID_DTYPE, Encoder
from blotter.llm.words import MAX_BATCH_BYTES
from blotter.plans.ordered import running_totals
from blotter.plans.workspace import stored

TIERS = (256, 512, 1024, 2048)
STEP_TOKENS = 32 * 1024
POOL_TOKENS = 2 * 1024 * 1024

_PACKED_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "doc_tokens": pa.int64(),
        "start": pa.int64(),
        "ids": pa.binary(),
        "length": pa.int64(),
        "window": pa.int64(),
        "offset": pa.int64(),
        "tier": pa.int32(),
        "is_full": pa.bool_(),
    }
)
# Each task assigns window ids from its own range to avoid collisions.
_WINDOWS_PER_TASK = 2**32
# Document fragments shorter than this provide too little context for training.
_MIN_FRAGMENT_TOKENS = 32


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, start: int, stop: int | None = None) -> "_Piece":
        return self._replace(start=self.start + start, ids=self.ids[start:stop])


class _PendingPieces:
    """A pool's pieces that are not yet assigned to a window, indexed by length."""

    def __init__(self, pool: Iterable[_Piece], max_length: int):
        self._pieces: dict[int, list[_Piece]] = defaultdict(list)
        self._has = np.zeros(max_length + 1, bool)
        for piece in pool:
            self.add(piece)

    def add(self, piece: _Piece) -> None:
        self._pieces[_piece_length(piece)].append(piece)
        self._has[_piece_length(piece)] = True

    def take(self, length: int) -> _Piece:
        self._has[length] = len(self._pieces[length]) > 1
        return self._pieces[length].pop()

    def longest(self, limit: int) -> int:
        """Return the largest pending piece length up to ``limit``, or 0 if there is none."""
        lengths = self._has[: max(limit + 1, 0)].nonzero()[0]
        return int(lengths[-1]) if len(lengths) else 0

    def closing(self, gap: int) -> list[int]:
        """Return the lengths of one or two pieces that fill ``gap`` exactly, or an empty list.

        The most balanced pair is preferred, which saves short pieces for small gaps.
        """
        if self._has[gap]:
            return [gap]
        has_complement = self._has[: gap + 1] & self._has[gap::-1]
        for shorter in map(int, has_complement[: gap // 2 + 1].nonzero()[0][::-1]):
            if 2 * shorter < gap or len(self._pieces[shorter]) > 1:
                return [gap - shorter, shorter]
        return []


@dataclass(frozen=True)
class PackingResult:
    """Packed documents, as two DataFrames with the join key ``window``.

    ``pieces`` has ``doc_id, doc_tokens, start, length, offset`` and the ``ids`` as little-endian
    32-bit integers. ``schedule`` has ``sequence_id, tier, tokens, attention_cost, step``. Sequences
    are numbered from 0 globally, and steps from 0 within each tier.
    """

    pieces: DataFrame
    schedule: DataFrame

    def sequences(self) -> DataFrame:
        """Return the schedule joined with each sequence's unpadded ``ids`` and piece lengths."""
        pieces = array_sort(collect_list(struct("offset", "length", "ids")))
        windows = self.pieces.groupBy("window").agg(pieces.alias("pieces"))
        contents = windows.select(
            "window",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.length").alias("piece_lengths"),
        )
        return self.schedule.join(contents, "window").drop("window")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    tiers: Sequence[int] = TIERS,
    step_tokens: int = STEP_TOKENS,
    pool_tokens: int = POOL_TOKENS,
) -> PackingResult:
    """Tokenize each ``text``, append ``eos_id`` and pack every token into exactly one piece.

    A document is split if it exceeds the largest tier, or to fill a window of that tier when whole
    pieces cannot. All sequences are full, except one per ``pool_tokens`` of leftovers. Null or
    empty text is encoded as just ``eos_id``. Rows are not deduplicated.
    """
    tiers = sorted(tiers)
    if tiers[0] < 1 or any(step_tokens % tier for tier in tiers):
        raise ValueError(
            f"each of the tiers {tiers} must divide step_tokens, {step_tokens}"
        )
    tokenizer_definition = Path(tokenizer_file).read_text(encoding="utf-8")
    # Workers keep broadcast values between tasks, so the encoder and its cache are reused.
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_definition}
    )

    def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = Encoder(tokenizer_bc.value["definition"])
        documents = _encode_documents(batches, tokenizer_bc.value["encoder"], eos_id)
        return _pack_pools(
            documents, tiers, pool_tokens, 2 * TaskContext.get().partitionId()
        )

    def pack_leftovers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        pieces = (
            _Piece(**row | {"ids": np.frombuffer(row["ids"], TOKEN_ID_DTYPE)})
            for row in rows
        )
        return _pack_pools(
            pieces, tiers, pool_tokens, 2 * TaskContext.get().partitionId() + 1
        )

    schema = from_arrow_schema(_PACKED_PIECE_SCHEMA)
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    first_pass = stored(texts.mapInArrow(pack_texts, schema))
    leftovers = (
        first_pass.where(~col("is_full"))
        .hint("rebalance", "window")
        .select(*_Piece._fields)
    )
    pieces = first_pass.where("is_full").union(
        stored(leftovers.mapInArrow(pack_leftovers, schema))
    )
    return PackingResult(
        pieces.drop("tier", "is_full"), _schedule_steps(pieces, step_tokens)
    )


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, eos_id: int
) -> Iterator[_Piece]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], MAX_BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"][row_slice])
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = (offsets + np.arange(len(offsets))).tolist()
            for doc_id, start, stop in zip(
                batch["doc_id"][row_slice].to_pylist(), offsets, offsets[1:]
            ):
                yield _Piece(doc_id, stop - start, 0, ids[start:stop])


def _pack_pools(
    documents: Iterable[_Piece], tiers: list[int], pool_tokens: int, task_id: int
) -> Iterator[pa.RecordBatch]:
    window_ids = itertools.count(task_id * _WINDOWS_PER_TASK)
    for pool in _iter_pools(documents, tiers[-1], pool_tokens):
        rows = []
        for window, window_id in zip(_pack_windows(pool, tiers), window_ids):
            *offsets, n_tokens = itertools.accumulate(
                map(_piece_length, window), initial=0
            )
            tier = _tier_for(n_tokens, tiers)
            for (*doc_fields, ids), offset in zip(window, offsets):
                window_fields = window_id, offset, tier, n_tokens == tier
                rows.append((*doc_fields, ids.tobytes(), len(ids), *window_fields))
        yield pa.record_batch(list(zip(*rows)), schema=_PACKED_PIECE_SCHEMA)


def _iter_pools(
    documents: Iterable[_Piece], max_length: int, pool_tokens: int
) -> Iterator[list[_Piece]]:
    pool, n_tokens = [], 0
    for document in documents:
        for start in range(0, _piece_length(document), max_length):
            pool.append(document.cut(start, start + max_length))
            n_tokens += _piece_length(pool[-1])
            if n_tokens >= pool_tokens:
                yield pool
                pool, n_tokens = [], 0
    if pool:
        yield pool


def _pack_windows(pool: list[_Piece], tiers: list[int]) -> Iterator[list[_Piece]]:
    """Start each window with the longest pending piece and greedily fill it to a tier size."""
    pending = _PendingPieces(pool, tiers[-1])
    while n_tokens := pending.longest(tiers[-1]):
        window = [pending.take(n_tokens)]
        while n_tokens not in tiers and (
            next_pieces := _select_next_pieces(pending, n_tokens, tiers)
        ):
            window += next_pieces
            n_tokens += sum(map(_piece_length, next_pieces))
        yield window


def _select_next_pieces(
    pending: _PendingPieces, n_tokens: int, tiers: list[int]
) -> list[_Piece]:
    """Take the next pieces for a window holding ``n_tokens``, or none if the pool is empty.

    Prefer whole pieces that exactly fill the smallest possible tier, then the longest piece that
    leaves ``_MIN_FRAGMENT_TOKENS`` free in the largest tier, then the longest piece split to fit.
    """
    gaps = [tier - n_tokens for tier in tiers if tier > n_tokens]
    for gap in gaps:
        if lengths := pending.closing(gap):
            return [pending.take(length) for length in lengths]
    max_gap = gaps[-1]
    if not (
        length := pending.longest(max_gap - _MIN_FRAGMENT_TOKENS)
        or pending.longest(tiers[-1])
    ):
        return []
    piece = pending.take(length)
    if length > max_gap:
        pending.add(piece.cut(max_gap))
    return [piece.cut(0, max_gap)]


def _schedule_steps(pieces: DataFrame, step_tokens: int) -> DataFrame:
    """Assign sequence ids by descending tier and attention cost, and batch each tier into steps."""
    windows = pieces.groupBy("window", "tier").agg(
        F.sum("length").alias("tokens"),
        F.sum(col("length") * col("length")).alias("attention_cost"),
        lit(1).alias("count"),
    )
    sort_keys = [desc("tier"), desc("attention_cost"), "window"]
    sequences = running_totals(windows, [], sort_keys, sums=["count"])
    sequences = sequences.withColumn("sequence_id", col("running_count") - 1)
    # Small enough to broadcast: one row per tier.
    first_ids = broadcast(
        sequences.groupBy("tier").agg(F.min("sequence_id").alias("first_id"))
    )
    step = expr(f"(sequence_id - first_id) * tier div {step_tokens}").alias("step")
    columns = ("window", "sequence_id", "tier", "tokens", "attention_cost", step)
    return stored(sequences.join(first_ids, "tier").select(*columns))


def _piece_length(piece: _Piece) -> int:
    return len(piece.ids)


def _tier_for(length: int, tiers: list[int]) -> int:
    return tiers[bisect.bisect_left(tiers, length)]
