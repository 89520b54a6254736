"""Removal of long passages that an earlier document already has.

Works on bytes: a byte goes if it lies in a string of ``min_length`` bytes that also
starts in a document with a smaller id.

Documents are dealt into blocks by ascending id. A family of sorted suffix arrays
holds what earlier blocks have: each new block's array is scanned against the levels
for matches, then added, and levels of equal size merge, so there are only
logarithmically many. Key ranges of the family live in different tasks.

Sorting every suffix would cost many times the input, so the family works in two
steps, both exact up to collisions of 64-bit hashes:

1. Runs of neighbouring suffixes that share their smallest anchor hash (of a third of
   ``min_length`` bytes) form a segment, about one per 18 bytes for 50. Equal text gives equal segments, so most of a
   repeated passage is found by whole segments.
2. Where a passage begins or ends, segments differ but share that smallest hash.
   Only their suffixes are sorted one by one.

Only matches of ``min_length`` bytes count, so suffixes are sorted by a hash of so
many bytes instead of the bytes: equal ones still meet, at 8 bytes each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.llm.storage import partitions, whole_row
from tripmart.llm.textarrays import flat_bytes, mix, running_hash, slices

_SLICE = 1 << 18  # bytes of text worked on at once


class LevelledArrays:
    """Sorted arrays of suffix keys; equal-sized levels merge geometrically."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def seen(self, keys: np.ndarray) -> np.ndarray:
        """Which of the sorted ``keys`` a level holds."""
        found = np.zeros(len(keys), bool)
        for level in self.levels:
            at = np.searchsorted(level, keys)
            at[at == len(level)] = 0
            found |= level[at] == keys
        return found

    def add(self, keys: np.ndarray) -> None:
        """Add sorted keys that no level holds yet."""
        while self.levels and len(self.levels[-1]) <= 2 * len(keys):
            keys = np.concatenate([self.levels.pop(), keys])
            keys.sort(kind="stable")  # merges the two sorted halves
        if len(keys):
            self.levels.append(keys)

    def all(self) -> np.ndarray:
        return np.sort(np.concatenate(self.levels), kind="stable") if self.levels else np.empty(0, np.uint64)


def _segments(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[tuple]:
    """Slices of texts with their segments: (low text, high text, first byte, starts, ends, keys, anchors, sums, powers).

    A segment is the run of suffixes [start, end). Its key is a 64-bit hash of all its
    text; its anchor comes from its smallest anchor hash and tells where it is compared.
    """
    anchor = size // 3
    for low, high in slices(offsets, _SLICE):
        base = offsets[low]
        own, bounds = data[base:offsets[high]], offsets[low:high + 1] - base
        n = len(own) - size + 1
        if n <= 0:
            continue
        sums, powers = running_hash(own)
        least = mix((sums[anchor:] - sums[:-anchor]) * powers[:len(sums) - anchor])
        width, span = size - anchor + 1, 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < width:
            least = np.minimum(least[:span - width], least[width - span:])
        inside = np.zeros(len(own) + 1, np.int32)  # above 0: a suffix that starts here is too short
        np.add.at(inside, np.maximum(bounds[1:] - size + 1, bounds[:-1]), 1)
        np.add.at(inside, bounds[1:], -1)
        whole = np.cumsum(inside, dtype=np.int32)[:n] == 0
        change = np.empty(n, bool)
        change[0] = True
        np.not_equal(least[1:], least[:-1], out=change[1:])
        change[1:] |= whole[1:] != whole[:-1]
        cuts = bounds[1:-1]
        change[cuts[cuts < n]] = True
        starts = np.flatnonzero(change)
        ends = np.append(starts[1:], n)
        starts, ends = starts[whole[starts]], ends[whole[starts]]
        keys = mix((sums[ends + size - 1] - sums[starts]) * powers[starts] + (ends - starts).astype(np.uint64))
        # Least values crowd near 0; scrambled, they spread evenly over the key ranges.
        anchors = (mix(least[starts] + np.uint64(1)) >> np.uint64(32)).astype(np.uint32)
        yield low, high, base, starts, ends, keys, anchors, sums, powers


def _dealt(anchors: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, shards, cuts): entries order[cuts[i]:cuts[i+1]] belong to shards[i], an even share of the anchors' range.

    Within a shard the entries keep their order.
    """
    shard = (anchors.astype(np.uint64) * np.uint64(shards)) >> np.uint64(32)
    order = np.argsort(shard, kind="stable")
    shard = shard[order]
    cuts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]]) if len(shard) else np.empty(0, np.int64)
    return order, shard[cuts].astype(np.int64), np.append(cuts, len(shard))


def _numbers(column: pa.ChunkedArray, kind=np.uint64) -> np.ndarray:
    parts = [np.frombuffer(v.as_buffer(), kind) for v in column if v.is_valid and v.as_buffer().size]
    return np.sort(np.concatenate(parts)) if parts else np.empty(0, kind)


def _member(keys: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Which keys the sorted array ``held`` has."""
    if not len(held):
        return np.zeros(len(keys), bool)
    at = np.searchsorted(held, keys)
    at[at == len(held)] = 0
    return held[at] == keys


def _every(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All positions of the ranges [start, end), one after the other."""
    n = end - start
    return np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())


_KEYS = pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("keys", pa.binary()), ("anchors", pa.binary())])
_ANSWERS = pa.schema([("block", pa.int64()), ("seen", pa.binary()), ("unclear", pa.binary()), ("suffixes", pa.binary())])
_TEXTS = pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("keys", pa.binary()), ("text", pa.binary())])
_KEPT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()),
                   ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                   ("kept", pa.binary())])


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.binary(): "binary"}
    return ", ".join(f"{f.name} {names.get(f.type, 'array<struct<start:long,end:long>>')}" for f in schema)


def without_repeats(docs: DataFrame, min_length: int = 50, whole_characters: bool = False,
                    with_row: bool = False) -> DataFrame:
    """Each document's bytes without those that a smaller doc_id already has.

    ``docs`` has doc_id and text; other columns are ignored. Returns one row per
    document row: doc_id, n_bytes, removed (byte spans of the UTF-8 text, maximal, in
    order) and kept (the other bytes, which may split a character). Null text is
    empty. Rows of one doc_id never remove each other; rows without id come before
    all others. Matches are judged on the input, not on what is left of it.

    With ``whole_characters`` a character that a span cuts through is kept. With
    ``with_row`` the input row without its text follows as the struct ``row``.
    """
    if min_length < 24:
        raise ValueError("min_length must be 24 bytes at least: shorter strings repeat by chance")
    shards = width = partitions(docs.sparkSession)
    groups = 2 * width
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       *[whole_row(docs, "text")] * with_row)
    steps = [i / groups for i in range(1, groups)]
    bounds = docs.select(F.percentile_approx("doc_id", steps, 20 * groups).alias("b")).first().b or []
    edges = F.array(*[F.lit(b) for b in sorted(set(bounds))]).cast("array<long>")
    block = F.size(F.filter(edges, lambda b: b <= F.col("doc_id"))).cast("long")
    blocks = docs.withColumn("block", block).repartition(width, "block")

    def post_segments(table: pa.Table) -> pa.Table:
        data, offsets = flat_bytes(table["text"])
        found = [(keys, anchors) for *_, keys, anchors, _, _ in _segments(data, offsets, min_length)]
        keys, anchors = map(np.concatenate, zip(*found, strict=True)) if found else (np.empty(0, np.uint64), np.empty(0, np.uint32))
        keys, first = np.unique(keys, return_index=True)
        order, shard, cuts = _dealt(anchors[first], shards)
        keys, anchors = keys[order], anchors[first][order]
        return pa.table([pa.array(shard), pa.array(np.full(len(shard), table["block"][0].as_py())),
                         *[pa.array([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())
                           for x in (keys, anchors)]], schema=_KEYS)

    def match_segments(table: pa.Table) -> pa.Table:
        family, new, answers = LevelledArrays(), [], []
        rows = sorted(zip(table["block"].to_pylist(), table["keys"], table["anchors"], strict=True), key=lambda r: r[0])
        for number, *values in rows:
            keys, anchors = (np.frombuffer(v.as_buffer(), t) for v, t in zip(values, (np.uint64, np.uint32), strict=True))
            seen = family.seen(keys)
            family.add(keys[~seen])
            new.append((number, keys[~seen], anchors[~seen]))
            answers.append(keys[seen].tobytes())
        anchors = np.sort(np.concatenate([a for *_, a in new]))
        shared = np.unique(anchors[1:][anchors[1:] == anchors[:-1]])
        unclear = [keys[_member(anchors, shared)].tobytes() for _, keys, anchors in new]
        return pa.table([pa.array([n for n, *_ in new], pa.int64()), pa.array(answers, pa.binary()),
                         pa.array(unclear, pa.binary()), pa.nulls(len(new), pa.binary())], schema=_ANSWERS)

    def post_suffixes(table: pa.Table, answers: pa.Table) -> pa.Table:
        unclear = _numbers(answers["unclear"])
        if not len(unclear) or not len(table):
            return _TEXTS.empty_table()
        data, offsets = flat_bytes(table["text"])
        all_keys, all_anchors, texts = [], [], []
        for _, _, base, starts, ends, keys, anchors, _, _ in _segments(data, offsets, min_length):
            first = np.unique(keys, return_index=True)[1]
            for i in first[_member(keys[first], unclear)]:
                all_keys.append(keys[i])
                all_anchors.append(anchors[i])
                texts.append(data[base + starts[i]:base + ends[i] + min_length - 1].tobytes())
        first = np.unique(np.array(all_keys, np.uint64), return_index=True)[1]
        order, shard, cuts = _dealt(np.array(all_anchors, np.uint32)[first], shards)
        first = first[order]
        rows = [[texts[i] for i in first[a:b]] for a, b in zip(cuts, cuts[1:], strict=False)]
        return pa.table([pa.array(shard), pa.array(np.full(len(shard), table["block"][0].as_py())),
                         pa.array([np.array(list(map(len, r)), np.int64).tobytes() for r in rows], pa.binary()),
                         pa.array([b"".join(r) for r in rows], pa.binary())], schema=_TEXTS)

    def match_suffixes(table: pa.Table) -> pa.Table:
        family, numbers, answers = LevelledArrays(), [], []
        rows = sorted(zip(*(table[c].to_pylist() for c in ("block", "keys", "text")), strict=True), key=lambda r: r[0])
        for number, lengths, text in rows:
            data = np.frombuffer(text, np.uint8)
            ends = np.cumsum(np.frombuffer(lengths, np.int64))
            at = _every(np.r_[0, ends[:-1]], ends - min_length + 1)
            sums, powers = running_hash(data)
            array = np.unique(mix((sums[at + min_length] - sums[at]) * powers[at]))
            seen = family.seen(array)
            family.add(array[~seen])
            if seen.any():
                numbers.append(number)
                answers.append(array[seen].tobytes())
        none = pa.nulls(len(numbers), pa.binary())
        return pa.table([pa.array(numbers, pa.int64()), none, none, pa.array(answers, pa.binary())], schema=_ANSWERS)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        seen, unclear, suffixes = (_numbers(answers[c]) for c in ("seen", "unclear", "suffixes"))
        ids = table["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
        data, offsets = flat_bytes(table["text"])
        low, high, keys, owner, ranges = [], [], [], [], []
        for _, _, base, starts, ends, own, _, sums, powers in _segments(data, offsets, min_length):
            doc = ids[np.searchsorted(offsets, base + starts, side="right") - 1]
            low.append(base + starts), high.append(base + ends), keys.append(own), owner.append(doc)
            parts = np.flatnonzero(_member(own, unclear))
            at = _every(starts[parts], ends[parts])
            ranges.append((base + at, mix((sums[at + min_length] - sums[at]) * powers[at]),
                           np.repeat(doc[parts], ends[parts] - starts[parts])))
        change = np.zeros(len(data) + 1, np.int32)
        if keys:
            low, high, keys, owner = map(np.concatenate, (low, high, keys, owner))
            gone = _member(keys, seen) | _later(keys, owner)
            np.add.at(change, low[gone], 1)
            np.add.at(change, high[gone] + min_length - 1, -1)
            at, hashes, owner = (np.concatenate([r[i] for r in ranges]) for i in range(3))
            gone = _member(hashes, suffixes) | _later(hashes, owner)
            np.add.at(change, at[gone], 1)
            np.add.at(change, at[gone] + min_length, -1)
        removed = np.cumsum(change[:-1], dtype=np.int32) > 0
        edge = np.zeros(len(data) + 1, bool)
        edge[1:-1] = removed[1:] != removed[:-1]
        if len(data):
            edge[0], edge[-1] = removed[0], removed[-1]
        cuts = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
        cuts = cuts[removed[cuts] & removed[cuts - 1]]  # a span never runs on into the next text
        marks = np.flatnonzero(edge)
        marks = np.sort(np.r_[marks, cuts, cuts]) if len(cuts) else marks
        starts, ends = marks[0::2], marks[1::2]
        if whole_characters and len(starts):
            inner = np.append((data & 0xC0) == 0x80, False)  # bytes that continue a character
            for _ in range(3):
                starts, ends = starts + inner[starts], ends - inner[ends]
            starts, ends = starts[starts < ends], ends[starts < ends]
            change[:] = 0
            change[starts] += 1
            change[ends] -= 1
            removed = np.cumsum(change[:-1], dtype=np.int32) > 0
        spans, kept = [], []
        for (a, b), i, j in zip(zip(offsets, offsets[1:], strict=False), np.searchsorted(starts, offsets),
                                np.searchsorted(starts, offsets[1:]), strict=False):
            spans.append([{"start": s - a, "end": e - a} for s, e in zip(starts[i:j], ends[i:j], strict=True)])
            kept.append(data[a:b][~removed[a:b]].tobytes() if i < j else data[a:b].tobytes())
        result = pa.table([table["doc_id"], pa.array(np.diff(offsets)), pa.array(spans, _KEPT.field("removed").type),
                           pa.array(kept, pa.binary())], schema=_KEPT)
        return result.append_column("row", table["row"]) if with_row else result

    first = (blocks.groupBy("block").applyInArrow(post_segments, _ddl(_KEYS))
             .groupBy("shard").applyInArrow(match_segments, _ddl(_ANSWERS)))
    second = (blocks.groupBy("block").cogroup(first.groupBy("block")).applyInArrow(post_suffixes, _ddl(_TEXTS))
              .groupBy("shard").applyInArrow(match_suffixes, _ddl(_ANSWERS)))
    answers = reduce(DataFrame.unionByName, (first, second))
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        cut, StructType([*StructType.fromDDL(_ddl(_KEPT)), *[f for f in docs.schema if f.name == "row"]]))


def _later(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which entries have a key that a smaller owner has too."""
    order = np.lexsort((owner, keys))
    keys, owner = keys[order], owner[order]
    start = np.r_[True, keys[1:] != keys[:-1]] if len(keys) else np.empty(0, bool)
    least = owner[np.maximum.accumulate(np.where(start, np.arange(len(keys)), 0))]
    later = np.empty(len(keys), bool)
    later[order] = owner > least
    return later
