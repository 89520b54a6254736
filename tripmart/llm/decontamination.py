"""Benchmark decontamination with a generalised suffix automaton of test items.

The automaton holds every run of words of every item. Training text is streamed
through it word by word; the state tells the longest run that ends at the word
and occurs in an item. A run as long as the window (or a whole shorter item)
marks its words as hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripmart.llm.storage import whole_row, written

# Words are runs of digits, letters and anything beyond ASCII; A-Z count as a-z.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")
_TO_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
ITEM_WORDS_PER_PASS = 100_000


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()


class PhraseAutomaton:
    """All word runs of a set of items, with the items that hold each run."""

    def __init__(self, items: list[tuple[int, list[bytes]]], window: int):
        self.window = window
        self.words: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = []
        for item, words in items:
            if words:
                ids = [self.words.setdefault(w, len(self.words)) for w in words]
                last = 0
                for word in ids:
                    last = self._extend(last, word)
                coded.append((item, ids))
        self.shortest = min([window, *(len(ids) for _, ids in coded)])
        self.holders: list[set[int]] = [set() for _ in self.next]
        self.whole: dict[int, dict[int, set[int]]] = {}  # items shorter than the window, by state and length
        for item, ids in coded:
            state = 0
            for word in ids:
                state = self.next[state][word]
                up = state
                while up > 0 and item not in self.holders[up]:
                    self.holders[up].add(item)
                    up = self.link[up]
            if len(ids) < window:
                while self.length[self.link[state]] >= len(ids):
                    state = self.link[state]
                self.whole.setdefault(state, {}).setdefault(len(ids), set()).add(item)
        # From each state, the nearest one up its links that can report a match: itself, or that of its link.
        self.reports = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            own = self.length[self.link[state]] < window <= self.length[state] or state in self.whole
            self.reports[state] = state if own else self.reports[self.link[state]]

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            if self.length[known] == self.length[last] + 1:
                return known
            return self._split(last, word, known)
        new = len(self.next)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            longer = self.length[known] != self.length[last] + 1
            self.link[new] = self._split(last, word, known) if longer else known
        return new

    def _split(self, last: int, word: int, state: int) -> int:
        """Give the runs of ``state`` that also end elsewhere a state of their own."""
        copy = len(self.next)
        self.next.append(dict(self.next[state]))
        self.length.append(self.length[last] + 1)
        self.link.append(self.link[state])
        self.link[state] = copy
        while last >= 0 and self.next[last].get(word) == state:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def matches(self, ids: list[int]) -> Iterator[tuple[int, int, set[int]]]:
        """(start, end, items) of every window occurring in ``ids``, a run of known words."""
        state = length = 0
        for end, word in enumerate(ids, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            if length >= self.shortest:
                up = self.reports[state]
                while up > 0:
                    low = self.length[self.link[up]]
                    if low < self.window <= min(length, self.length[up]):
                        yield end - self.window, end, self.holders[up]
                    for size, items in self.whole.get(up, {}).items():
                        if size <= length:
                            yield end - size, end, items
                    up = self.reports[self.link[up]]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with those that touch or overlap joined."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def _find(automaton: PhraseAutomaton, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
    """Merged word spans of all occurring windows, and the items they come from."""
    spans: list[tuple[int, int]] = []
    found: set[int] = set()
    if len(words) < automaton.shortest:
        return spans, found
    ids = np.fromiter(map(automaton.words.get, words, repeat(-1)), np.int64, len(words))
    # A word that no item has resets the automaton, so only runs of known words are streamed.
    breaks = np.concatenate([[-1], np.flatnonzero(ids < 0), [len(ids)]])
    for k in np.flatnonzero(np.diff(breaks) > automaton.shortest):
        low, high = int(breaks[k]) + 1, int(breaks[k + 1])
        for start, end, items in automaton.matches(ids[low:high].tolist()):
            spans.append((low + start, low + end))
            found |= items
    return merged(spans), found


_FOUND = "doc_id long, n_words long, spans array<struct<start:long,end:long>>, items array<long>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _item_blocks(items: DataFrame, most: int) -> Iterator[list[tuple[int, list[bytes]]]]:
    """The test items in blocks of about ``most`` words, fetched a partition at a time; one block at least."""
    block, size = [], 0
    rows = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null")
    for row in rows.toLocalIterator():
        if size >= most:
            yield block
            block, size = [], 0
        words = words_of(row.text)
        block.append((row.item_id, words))
        size += len(words)
    yield block


def matched_spans(docs: DataFrame, items: DataFrame, window: int = 13,
                  words_per_pass: int = ITEM_WORDS_PER_PASS, with_row: bool = False) -> DataFrame:
    """Where runs of test-item words occur in training documents.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored. Returns one row per document row: doc_id, n_words, spans (word
    positions, merged, in order) and items (sorted ids with an occurring window).
    Null or empty text has no words and no spans; repeated rows are judged alike;
    items without words or id match nothing; without items nothing matches. With
    ``with_row`` the whole input row follows as the struct ``row``, and ``cut``: its
    text without the spans, or null if there are none.

    The items go to the tasks in blocks of about ``words_per_pass`` words, with one
    pass over the documents for each, so a task's memory does not grow with the
    test set.
    """
    held = docs.select("doc_id", "text", *[whole_row(docs)] * with_row, F.lit(None).cast("array<struct<start:long,end:long>>").alias("spans"),
                       F.lit(None).cast("array<long>").alias("items"))
    blocks = _item_blocks(items, words_per_pass)
    block = next(blocks)
    for following in blocks:
        held = written(_one_pass(held, block, window, ["text", *["row"] * with_row]), "matched-spans")
        block = following
    return _one_pass(held, block, window, ["row"] * with_row, with_cut=with_row)


def _one_pass(held: DataFrame, block: list[tuple[int, list[bytes]]], window: int, keep: list[str],
              with_cut: bool = False) -> DataFrame:
    """Adds the matches of one block of items to those that ``held`` has."""
    shared = held.sparkSession.sparkContext.broadcast(block)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = PhraseAutomaton(shared.value, window)
        for batch in batches:
            counts, spans, items, cut = [], [], [], []
            for text, old_spans, old_items in zip(*map(batch.column, ("text", "spans", "items")), strict=True):
                words = words_of(text.as_py())
                new, found = _find(automaton, words)
                old = [(s["start"], s["end"]) for s in old_spans.as_py() or ()]
                every = merged([*old, *new]) if old else new
                counts.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in every])
                cut.append(without_spans(text.as_py(), every) if with_cut and every else None)
                items.append(sorted(found.union(old_items.as_py() or ())))
            columns = {"doc_id": batch.column("doc_id").cast(pa.int64()), "n_words": pa.array(counts, pa.int64()),
                       "spans": pa.array(spans, _SPANS), "items": pa.array(items, pa.list_(pa.int64()))}
            columns |= {c: batch.column(c) for c in keep} | ({"cut": pa.array(cut, pa.string())} if with_cut else {})
            yield pa.RecordBatch.from_pydict(columns)

    fields = [*StructType.fromDDL(_FOUND), *[held.schema[c] for c in keep], *[StructField("cut", StringType())] * with_cut]
    return held.mapInArrow(scan, StructType(fields))


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, least_share: float = 0.05,
                  with_row: bool = False) -> DataFrame:
    """:func:`matched_spans` with n_hit (words inside spans) and the verdict ``contaminated``.

    A document is contaminated if it has a hit word and hit words make up at least
    ``least_share`` of its words.
    """
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    share = F.lit(round(1_000_000 * least_share)) * F.col("n_words") <= 1_000_000 * F.col("n_hit")
    return (matched_spans(docs, items, window, with_row=with_row).withColumn("n_hit", hit)
            .withColumn("contaminated", (F.col("n_hit") > 0) & share))


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of ``spans`` and what stands between them."""
    data = text.encode("utf-8", "surrogatepass")
    words = [m.span() for m in _WORD.finditer(data)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(data[at:words[start][0]])
        at = words[end - 1][1]
    return b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")
