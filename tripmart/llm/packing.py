"""Packing tokenized documents into fixed-length training sequences.

Lengths are at most the sequence length, so the whole corpus is described by a
histogram of that many counts. The configuration linear program over it (how
often to use each way of filling a sequence) is solved by multiplicative weights,
where a knapsack dynamic program finds the best filling at the current prices.
The solution is rounded to whole sequences, the rest is filled greedily, and
Spark deals the pieces out to their places.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.storage import partitions, written
from tripmart.llm.textarrays import flat_bytes, slices

# How byte-level BPE vocabularies split a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_SLICE = 1 << 24  # bytes of text encoded at once
_SPACES = r" (?:\s|\Z)"


def vocabulary(path: str) -> dict[bytes, int]:
    """Tokens of a byte-level BPE tokenizer file as bytes, with their ids.

    Such files write bytes as letters: printable Latin-1 bytes as themselves, the
    others as the letters from U+0100 on. Ids follow the order of the merges.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        held = json.load(file)
    special = {t["content"] for t in held["added_tokens"]}
    return {bytes(map(letters.__getitem__, t)): i for t, i in held["model"]["vocab"].items() if t not in special}


def special_tokens(path: str) -> dict[str, int]:
    """The tokens of a tokenizer file that stand for themselves wherever a text holds them, with their ids."""
    with open(path, encoding="utf-8") as file:
        return {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}


class TextEncoder:
    """Token ids of texts by a byte-level BPE vocabulary.

    A token never reaches across a space that stands between two other characters. Texts
    are cut there, and each distinct word of all texts given at once is encoded once.
    A special token in a text gets its own id.
    """

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]):
        import tiktoken

        self._encoding = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._unlike_words = re.compile("|".join([_SPACES, *map(re.escape, special)]))
        self._opens = np.zeros(max(ranks.values()) + 1, bool)  # tokens that begin with a space
        self._opens[[i for token, i in ranks.items() if token.startswith(b" ")]] = True

    def _ids(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn; null is empty."""
        texts = [t or "" for t in column.to_pylist()]
        # Encoded as they stand: first words, and whole texts with special tokens or other than single spaces.
        heads = [t if self._unlike_words.search(t) else t.partition(" ")[0] for t in texts]
        tails = pa.array([t[len(h) + 1:] or None for t, h in zip(texts, heads, strict=True)], pa.string())
        words = pc.split_pattern(tails, " ")
        distinct = words.flatten().dictionary_encode()
        ids = self._ids("".join([" " + w for w in distinct.dictionary.to_pylist()]))
        starts = np.flatnonzero(self._opens[ids])
        lengths = np.diff(np.append(starts, len(ids)))
        code = distinct.indices.to_numpy()
        ends = np.append(0, np.cumsum(lengths[code]))
        ids = ids[np.repeat(starts[code] - ends[:-1], lengths[code]) + np.arange(ends[-1])]
        cuts = ends[words.offsets.to_numpy()]
        for head, low, high in zip(heads, cuts, cuts[1:], strict=False):
            yield np.concatenate([self._ids(head), ids[low:high]])


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Every document's token ids and ``end_id``, cut into pieces of at most ``capacity``.

    Returns doc_id, piece (from 0), start (the document's ids before it), length and
    ids_crc32 (of its little-endian 32-bit ids). Only a document longer than
    ``capacity`` is cut; what does not fill a sequence is its first piece. Null text
    is empty: one piece with only ``end_id``. Repeated rows each give their pieces.
    """
    tokens = docs.sparkSession.sparkContext.broadcast((vocabulary(tokenizer), special_tokens(tokenizer)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(*tokens.value)
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        for batch in batches:
            for low, high in slices(flat_bytes(batch.column(1))[1], _SLICE):
                doc_ids, texts = (batch.column(c).slice(low, high - low) for c in (0, 1))
                out: list[tuple] = []
                for doc, ids in zip(doc_ids.to_pylist(), encoder.encode(texts), strict=True):
                    ids = np.append(ids, np.uint32(end_id))
                    n = len(ids)
                    start, end = 0, n % capacity or capacity
                    for piece in range(-(-n // capacity)):
                        out.append((doc, piece, start, end - start, crc32(ids[start:end])))
                        start, end = end, end + capacity
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, _PIECES)


def _best_fillings(prices: np.ndarray, capacity: int, wanted: np.ndarray) -> Iterator[Counter]:
    """For each length ``wanted`` in a sequence, what fits beside it at the highest total price (unbounded knapsack)."""
    best = np.zeros(capacity + 1)
    chosen = np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        value = prices[1:room + 1] + best[room - 1::-1]
        length = int(np.argmax(value)) + 1
        if value[length - 1] > best[room - 1]:
            best[room], chosen[room] = value[length - 1], length
        else:
            best[room] = best[room - 1]
    for length in map(int, wanted):
        filling, room = Counter([length]), capacity - length
        while room > 0:
            if chosen[room]:
                filling[int(chosen[room])] += 1
            room -= int(chosen[room]) or 1
        yield filling


def _fractional_plan(left: np.ndarray, capacity: int, steps: int, rate: float = 0.5, width: int = 64) -> Counter:
    """How often to use which filling, not in whole numbers, so that about all pieces ``left`` are placed.

    Multiplicative weights: a length is worth its tokens, the more so the longer it is,
    since short pieces find a place later as well; its price falls by a factor with the
    share of its pieces that is placed, and to nothing once all are. Each step solves one
    knapsack and takes fillings for up to ``width`` lengths that lag behind most, as far
    as they have no length in common.
    """
    placed, used = np.zeros(capacity + 1), Counter()
    for _ in range(steps):
        open_ = np.flatnonzero((left > 0) & (placed < 1))
        prices = np.zeros(capacity + 1)
        prices[open_] = open_ * (1 + 0.2 * open_ / capacity) * np.exp(-rate * placed[open_])
        behind = open_[np.lexsort((-open_, placed[open_]))[:width]]
        taken: set[int] = set()
        for filling in _best_fillings(prices, capacity, behind):
            if taken & filling.keys() or any(n > left[length] for length, n in filling.items()):
                continue
            taken |= filling.keys()
            amount = min(left[length] / n for length, n in filling.items()) / 2
            used[frozenset(filling.items())] += amount
            for length, n in filling.items():
                placed[length] += amount * n / left[length]
        if not taken:
            break
    return used


def program_fillings(left: np.ndarray, capacity: int, steps: int = 150, rounds: int = 5) -> list[tuple[dict[int, int], int]]:
    """Full sequences from the rounded solution of the linear program; takes their pieces out of ``left``.

    Amounts are rounded up, most used fillings first, as long as there are pieces. What
    that leaves is a smaller program of the same kind, solved in the next round.
    """
    plan: list[tuple[dict[int, int], int]] = []
    for _ in range(rounds):
        before = len(plan)
        for filling, amount in sorted(_fractional_plan(left, capacity, steps).items(), key=lambda x: (-x[1], sorted(x[0]))):
            if sum(length * n for length, n in filling) < capacity:
                continue  # the greedy fill does no worse
            times = min(int(np.ceil(amount)), *(int(left[length]) // n for length, n in filling))
            if times > 0:
                plan.append((dict(filling), times))
                for length, n in filling:
                    left[length] -= times * n
        if len(plan) == before:
            break
    return plan


def fillings(counts: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Ways to fill a sequence (copies of each length) and how often to use each.

    ``counts[L]`` pieces have length L. Every piece is placed exactly once and the
    number of fillings depends on ``capacity``, not on the counts.
    """
    left = counts.astype(np.int64).copy()
    plan = program_fillings(left, capacity)
    # What rounding leaves: the longest piece first, then the best fit for the room, for all alike at once.
    while left.any():
        filling, room = {}, capacity
        while room > 0 and (fits := np.flatnonzero(left[:room + 1])).size:
            for length in fits[::-1]:
                n = min(room // int(length), int(left[length]) - filling.get(int(length), 0))
                if n > 0:
                    filling[int(length)] = filling.get(int(length), 0) + n
                    room -= n * int(length)
                    break
            else:
                break
        times = min(int(left[length]) // n for length, n in filling.items())
        plan.append((filling, times))
        for length, n in filling.items():
            left[length] -= times * n
    return plan


def _places(plan: list[tuple[dict[int, int], int]]) -> dict[str, np.ndarray]:
    """For each length, in order of its pieces' ranks: the runs of sequences that take them."""
    rows, taken, sequence = [], Counter(), 0
    for filling, times in plan:
        offset = 0
        for length, n in sorted(filling.items(), reverse=True):
            rows.append((length, taken[length], n, sequence, offset))
            taken[length] += n * times
            offset += n * length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("length", "rank", "copies", "sequence", "offset"), table.T, strict=True))


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with sequence_id and offset, in as few sequences as the plan finds.

    ``pieces`` has doc_id, piece and length (1 to ``capacity``). Each sequence is
    filled gapless from 0 and holds whole pieces. An empty table stays empty.
    """
    spark, columns = pieces.sparkSession, pieces.columns
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[length] = n
    places = spark.sparkContext.broadcast(_places(fillings(counts, capacity)))
    # Rank the pieces of each length: count them by bucket, then number within the bucket,
    # so that a length that most pieces have is not sorted in one task.
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(4 * partitions(spark))))
    before = (dealt.groupBy("length", "bucket").count()
              .withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("bucket")) - F.col("count"))
              .drop("count"))
    number = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")) - 1
    ranked = (dealt.withColumn("number", number).join(before, ["length", "bucket"])
              .withColumn("rank", F.col("before") + F.col("number")).drop("bucket", "before", "number"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = places.value
        lows = np.searchsorted(runs["length"], np.arange(capacity + 2))
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            run = np.empty(len(rank), np.int64)
            order = np.argsort(length, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(order) else ():
                low, high = lows[length[own[0]]], lows[length[own[0]] + 1]
                run[own] = low + np.searchsorted(runs["rank"][low:high], rank[own], side="right") - 1
            nth, copy = np.divmod(rank - runs["rank"][run], runs["copies"][run])
            kept = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(runs["sequence"][run] + nth), pa.array(runs["offset"][run] + copy * length)],
                [*columns, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, schema + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenize, cut and pack whole documents; see :func:`token_pieces` and :func:`pack`."""
    return pack(written(token_pieces(docs, tokenizer, capacity, end_id), "token-pieces"), capacity)
