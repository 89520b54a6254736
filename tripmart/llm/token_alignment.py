"""How the tokens of two tokenizers correspond, text by text and over a whole corpus.

Both tokenizers cut the same bytes. Wherever both have a token end, the text falls into
groups, and each token of one side is linked with every token of the other in its group.
Texts are mostly alike for long stretches: there the two arrays of token ends differ by
a fixed shift of their indices. Ever longer stretches are compared at the current shift
and skipped; only where they part, the next groups are looked for nearby, which gives
the new shift.

How often an id pair is linked anywhere tells likely translations from chance. Documents
keep numbers into the list of distinct pairs of their block, so only these lists, not all
links, are counted over the corpus and sent back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.packing import TextEncoder, vocabulary
from tripmart.llm.storage import written
from tripmart.llm.textarrays import flat_bytes, slices

_SLICE = 1 << 22  # bytes of text aligned at once: a block
_NEARBY = 32  # tokens looked at first where a stretch ends
_MANY = 1 << 12  # links of a group from which on its ids are counted before they are paired
_UNLIKE_WORDS = re.compile(r" (?: |\Z)|\A |▁")
_ALIGNED = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "links array<int>, times array<long>, pairs array<long>, held array<int>")


class PieceEncoder:
    """Ids of texts by a sentencepiece model, as if each text followed a space.

    Where no piece reaches across a space, each distinct word of all texts is encoded once.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.tokens = [bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode()
                       for i, p in enumerate(pieces)]
        alone, twice = self._model.encode(["x", "x x"])
        self._by_word = alone * 2 == twice and not any(" " in t.decode(errors="ignore").lstrip(" ") for t in self.tokens)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts end to end, each text's number of ids)."""
        # Words stand between single spaces; other texts count as one word.
        single = [self._by_word and not _UNLIKE_WORDS.search(t) for t in texts]
        words = pc.split_pattern(pa.array([t if s else None for t, s in zip(texts, single, strict=True)], pa.string()), " ")
        words = pa.array([[t] if w is None else w for t, w in zip(texts, words.to_pylist(), strict=True)], pa.list_(pa.string()))
        distinct = words.flatten().dictionary_encode()
        encoded = self._model.encode(distinct.dictionary.to_pylist(), num_threads=1)
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter((i for e in encoded for i in e), np.int64, lengths.sum())
        starts, code = np.cumsum(lengths) - lengths, distinct.indices.to_numpy()
        ends = np.append(0, np.cumsum(lengths[code]))
        ids = ids[np.repeat(starts[code] - ends[:-1], lengths[code]) + np.arange(ends[-1])]
        return ids, np.diff(ends[words.offsets.to_numpy()])


def shared_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices i and j of all equal entries a[i] == b[j] of two rising arrays with the same last entry."""
    i = j = 0
    width, found = _NEARBY, [np.empty((2, 0), np.int64)]
    while i < len(a):
        probe = 8
        while i < len(a) and j < len(b):  # one to one at the shift j - i
            size = min(probe, len(a) - i, len(b) - j)
            same = a[i:i + size] == b[j:j + size]
            run = size if same.all() else int(same.argmin())
            found.append(np.arange(run) + [[i], [j]])
            i, j = i + run, j + run
            if run < size:
                break
            probe, width = probe * 2, _NEARBY
        while i < len(a):  # irregular: the ends that both have within a few tokens
            near, other = a[i:i + width], b[j:j + width]
            at = np.searchsorted(other, near)
            hits = np.flatnonzero(other[np.minimum(at, len(other) - 1)] == near)
            width = min(width * 2, 1024) if len(hits) else width * 2
            if len(hits):
                found.append(np.stack([hits + i, at[hits] + j]))
                i, j = i + int(hits[-1]) + 1, j + int(at[hits[-1]]) + 1
                break
    both = np.concatenate(found, axis=1)
    return both[0], both[1]


def _distinct_links(a: np.ndarray, b: np.ndarray, m: np.ndarray, n: np.ndarray, owner: np.ndarray,
                    factor: int, span: int):
    """(owner, pair, times) of all links, sorted; groups have m and n tokens of ``a`` and ``b`` and one owner each.

    A pair is the id of ``a`` times ``factor`` plus that of ``b``, less than ``span``.
    """
    first_a, first_b = np.cumsum(m) - m, np.cumsum(n) - n
    few = np.flatnonzero(m * n < _MANY)
    size = (m * n)[few]
    group = np.repeat(few, size)
    nth = np.arange(len(group)) - np.repeat(np.cumsum(size) - size, size)
    keys = [a[first_a[group] + nth // n[group]] * factor + b[first_b[group] + nth % n[group]] + owner[group] * span]
    keys, times = np.unique(keys[0], return_counts=True)
    many = np.flatnonzero(m * n >= _MANY)
    if len(many):
        more, counts = [keys], [times]
        for g in many:
            x, nx = np.unique(a[first_a[g]:first_a[g] + m[g]], return_counts=True)
            y, ny = np.unique(b[first_b[g]:first_b[g] + n[g]], return_counts=True)
            more.append((x[:, None] * factor + y + owner[g] * span).ravel())
            counts.append((nx[:, None] * ny).ravel())
        keys, at = np.unique(np.concatenate(more), return_inverse=True)
        times = np.zeros(len(keys), np.int64)
        np.add.at(times, at, np.concatenate(counts))
    return keys // span, keys % span, times


def _as_text(a: np.ndarray, b: np.ndarray, m: np.ndarray, n: np.ndarray, cuts: np.ndarray, digits: np.ndarray) -> pa.Array:
    """``a1,a2|b1;a3|b2,b3`` for the groups cuts[i]:cuts[i+1] of each text; ``digits`` has the ids as text."""
    ends_a, ends_b = np.cumsum(m), np.cumsum(n)
    at_a = np.arange(len(a)) + np.repeat(ends_b - n, m)
    at_b = np.arange(len(b)) + np.repeat(ends_a, n)
    marks = np.full(len(a) + len(b), ord(","), np.uint8)
    marks[at_a[ends_a - 1]] = ord("|")
    marks[at_b[ends_b - 1]] = ord(";")
    ends = np.append(0, ends_a + ends_b)[cuts]
    marks[ends[1:][ends[1:] > ends[:-1]] - 1] = 0  # nothing follows a text's last group
    ids = np.empty(len(marks), np.int64)
    ids[at_a], ids[at_b] = a, b
    letters = np.concatenate([digits[ids], marks[:, None]], axis=1)
    used = letters > 0
    offsets = np.append(0, np.cumsum(used.sum(axis=1)))[ends].astype(np.int64)
    large = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(letters[used])])
    return large.cast(pa.string())


def aligned_tokens(docs: DataFrame, byte_pairs: str, pieces: str) -> DataFrame:
    """The token groups of every document: those of a byte-level BPE file (A) and of a sentencepiece model (B).

    Both encode the text after a space, special tokens being plain text. ``docs`` has doc_id
    and text; other columns are ignored. Returns doc_id, n_a and n_b (tokens), n_groups,
    n_links and groups, as text: the ids of A and of B in each group, ``a1,a2|b1;a3|b2,b3``.
    A text that is null, empty, or not given back by the tokens of both has none.

    Further columns serve :func:`link_counts`: ``links`` and ``times``, a document's distinct
    links as numbers into the list ``pairs`` of its block, which stands in a row of its own
    (with ``held``, how many documents have each). Those rows have no n_a.
    """
    with open(pieces, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast((vocabulary(byte_pairs), file.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders, block = None, TaskContext.get().partitionId() << 32
        for batch in batches:
            if coders is None:
                ranks, model = shared.value
                first, second = TextEncoder(ranks, {}), PieceEncoder(model)
                bytes_a = [b""] * (max(ranks.values()) + 1)
                for token, i in ranks.items():
                    bytes_a[i] = token
                sizes = [np.fromiter(map(len, t), np.int64, len(t)) for t in (bytes_a, second.tokens)]
                factor, count = len(second.tokens), max(len(bytes_a), len(second.tokens))
                digits = np.array([str(i) for i in range(count)], "S").view(np.uint8).reshape(count, -1)
                coders = True
            for low, high in slices(flat_bytes(batch.column(1))[1], _SLICE):
                texts = [t or "" for t in batch.column(1).slice(low, high - low).to_pylist()]
                ids_a = [ids.astype(np.int64) for ids in first.encode(pa.array([" " + t if t else None for t in texts], pa.string()))]
                n_a = np.fromiter(map(len, ids_a), np.int64, len(texts))
                a = np.concatenate(ids_a)
                b, n_b = second.encode(texts)
                # Keep the texts that the tokens of both sides give back.
                joined, whole = [], np.ones(len(texts), bool)
                for ids, n, tokens, size in (a, n_a, bytes_a, sizes[0]), (b, n_b, second.tokens, sizes[1]):
                    joined.append((b"".join(map(tokens.__getitem__, ids.tolist())), np.append(0, np.cumsum(size[ids]))[np.append(0, np.cumsum(n))]))
                for i, text in enumerate(texts):
                    raw = b" " + text.encode()
                    whole[i] = bool(text) and all(data[cuts[i]:cuts[i + 1]] == raw for data, cuts in joined)
                a, b = a[np.repeat(whole, n_a)], b[np.repeat(whole, n_b)]
                n_a, n_b = n_a * whole, n_b * whole
                i, j = shared_ends(np.cumsum(sizes[0][a]), np.cumsum(sizes[1][b]))
                m, n = np.diff(i, prepend=-1), np.diff(j, prepend=-1)
                cuts = np.searchsorted(i, np.append(0, np.cumsum(n_a)))  # each text's first group
                owner = np.repeat(np.arange(len(texts)), np.diff(cuts))
                owner, links, times = _distinct_links(a, b, m, n, owner, factor, factor * len(bytes_a))
                pairs, links, held = np.unique(links, return_inverse=True, return_counts=True)
                pairs = (pairs // factor << 32) + pairs % factor
                ends = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
                total = np.append(0, np.cumsum(m * n))
                rows = len(texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(rows, block)), batch.column(0).slice(low, rows), pa.array(n_a), pa.array(n_b),
                     pa.array(np.diff(cuts)), pa.array(total[cuts[1:]] - total[cuts[:-1]]), _as_text(a, b, m, n, cuts, digits),
                     pa.ListArray.from_arrays(ends, links.astype(np.int32)), pa.ListArray.from_arrays(ends, times),
                     pa.nulls(rows, pa.list_(pa.int64())), pa.nulls(rows, pa.list_(pa.int32()))], names)
                one = [[block], None, None, None, None, None, None, None, None, [pairs], [held]]
                yield pa.RecordBatch.from_arrays([pa.array(v or [None], t) for v, t in zip(one, types, strict=True)], names)
                block += 1

    names = [c.split()[0] for c in _ALIGNED.split(", ")]
    numbers, lists = pa.int64(), [pa.list_(t) for t in (pa.int32(), pa.int64(), pa.int64(), pa.int32())]
    types = [*[numbers] * 6, pa.string(), *lists]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align, _ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n, best): in how many documents an id pair is linked, and whether no pair of its A id is in more.

    A pair has the id of A in its upper 32 bits and that of B in the lower ones.
    """
    counts = (aligned.where("pairs is not null").select(F.explode(F.arrays_zip("pairs", "held")).alias("p"))
              .groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.held").alias("n")))
    most = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))  # one row per id of B at most
    return counts.withColumn("best", F.col("n") == most)


def link_counts(aligned: DataFrame) -> DataFrame:
    """The documents of :func:`aligned_tokens` with how usual their links are in all of them.

    A link counts as often as documents hold its id pair. Adds count_sum, over all links of
    a document, and n_best, the links whose count is the highest that their A id has.
    Columns may have been added or left out before, but for those that the counts need.
    """
    table = written(aligned, "token-groups")
    asked = table.where("pairs is not null").select("block", F.posexplode("pairs").alias("at", "pair"))
    known = asked.join(pair_counts(table), "pair").select(F.col("block").alias("of_block"), "at", "n", "best")
    documents = table.where("pairs is null").drop("pairs", "held")
    kept = [f for f in documents.schema if f.name not in ("block", "links", "times")]

    def count(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        at = pairs["at"].to_numpy()
        n, best = np.zeros(len(at), np.int64), np.zeros(len(at), bool)
        n[at], best[at] = pairs["n"].to_numpy(), pairs["best"].to_numpy()
        links, times = (texts[c].combine_chunks() for c in ("links", "times"))
        cuts, link, time = links.offsets.to_numpy(), links.flatten().to_numpy(), times.flatten().to_numpy()
        out = texts.select([f.name for f in kept])
        for name, values in ("n_best", time * best[link]), ("count_sum", time * n[link]):
            sums = np.append(0, np.cumsum(values))[cuts - cuts[0]]
            out = out.append_column(name, pa.array(np.diff(sums)))
        return out

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", n_best long, count_sum long"
    return documents.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(count, schema)
