"""Exact operators against plain brute-force versions, on small texts made up for the tests."""

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import cut_repeated_passages, drop_contaminated
from tripmart.llm import near_duplicates
from tripmart.llm.components import connected_components
from tripmart.llm.decontamination import PhraseAutomaton, _find, contamination, without_spans
from tripmart.llm.near_duplicates import _likely, _meetings, near_duplicate_groups
from tripmart.llm.packing import TextEncoder, fillings, pack_documents, program_fillings, special_tokens, vocabulary
from tripmart.llm.quality_rules import fit_votes, judged, text_counts
from tripmart.llm.repeats import LevelledArrays, _segments, without_repeats
from tripmart.llm.textarrays import flat_bytes, mix, running_hash

WORDS = [w + e for w in ("the", "or", "stone", "Ärger", "né", "lake", "7", "run") for e in ("", "s", "ing", "er")]


def made_up_texts(n: int, seed: int) -> list[tuple[int | None, str | None]]:
    """Random texts with copies, near copies, shared passages, and null, empty and odd ones."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 120))) for _ in range(n)]
    passage = " ".join(rng.choices(WORDS, k=40))
    for i in range(0, n, 5):
        words = texts[rng.randrange(n)].split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts[i] = " ".join(words)
        texts[(i + 1) % n] += "\n" + passage
    texts[3] = texts[2]
    odd = [None, "", "   \n\t", "one", "a b", "x " * 300, "é" * 120, "line\nline\nline\n"]
    return [*enumerate([*texts, *odd])]


def test_repeated_passages_equal_brute_force(documents):
    rows = made_up_texts(60, seed=1)
    first: dict[bytes, int] = {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first.setdefault(data[i:i + 50], doc)
    got = {r.doc_id: r for r in without_repeats(documents(rows), 50).collect()}
    assert len(got) == len(rows)
    for doc, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 49):
            if first[data[i:i + 50]] < doc:
                gone[i:i + 50] = True
        assert bytes(got[doc].kept) == bytes(np.frombuffer(data, np.uint8)[~gone])
        assert sum(s.end - s.start for s in got[doc].removed) == gone.sum()


def test_repeated_passages_can_keep_characters_whole(documents):
    rows = [(1, "ab" + "é" * 60), (2, "c" + "é" * 60 + "ü"), (2, "c" + "é" * 60 + "ü")]
    got = without_repeats(documents(rows), 51, whole_characters=True, with_row=True).collect()
    assert sorted(bytes(r.kept).decode() for r in got)[1:] == ["cü", "cü"]
    assert {r.row.lang for r in got} == {"en"}


def test_repeated_passages_of_short_words_are_cut(spark, documents):
    passage = " ".join(random.Random(9).choices("abcdefgh", k=51))
    got = cut_repeated_passages(spark, documents([(1, passage), (2, f"Before {passage}. After")]), "").collect()
    assert {r.doc_id: r.text for r in got} == {1: passage, 2: "Before . After"}


def test_segments_with_a_common_anchor_have_keys_of_their_own():
    rng = np.random.default_rng(4)
    strings = rng.integers(97, 123, 16 * 500_000).astype(np.uint8)
    sums, powers = running_hash(strings)
    at = int(np.argmin(mix((sums[16:] - sums[:-16]) * powers[:len(sums) - 16])))  # smallest in nearly every text that has it
    texts = rng.integers(97, 123, (400_000, 50)).astype(np.uint8)
    texts[:, 17:33] = strings[at:at + 16]
    found = [(keys, anchors) for *_, keys, anchors, _, _ in _segments(texts.ravel(), np.arange(0, texts.size + 1, 50), 50)]
    keys, anchors = map(np.concatenate, zip(*found, strict=True))
    assert np.unique(anchors, return_counts=True)[1].max() > 390_000
    assert len(np.unique(keys)) == len(keys) == 400_000
    assert len(np.unique(keys >> np.uint64(32))) < 400_000  # half as many bits would not tell them apart


def test_levels_stay_logarithmic_and_complete():
    family, rng, held = LevelledArrays(), np.random.default_rng(3), set()
    for _ in range(60):
        keys = np.unique(rng.integers(0, 5000, 50).astype(np.uint64))
        seen = family.seen(keys)
        assert {*keys[seen].tolist()} == {*keys.tolist()} & held
        family.add(keys[~seen])
        held |= {*keys.tolist()}
    assert len(family.levels) <= 12 and family.all().tolist() == sorted(held)


def grouped_by_brute_force(rows) -> dict[int, tuple[int, int]]:
    """Per document: size of its set of four-word shingles, and the smallest id reachable over links."""
    sets = {}
    for doc, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc] = {*zip(*(words[k:] for k in range(4)), strict=False)} if len(words) >= 4 else {tuple(words)} - {()}
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    return {d: (len(s), group[d]) for d, s in sets.items()}


def test_near_duplicates_equal_brute_force(documents):
    rows = made_up_texts(80, seed=2)
    got = near_duplicate_groups(documents(rows), 4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == grouped_by_brute_force(rows)


@pytest.mark.parametrize("limit", [1 << 20, 40])
def test_many_near_copies_around_the_limit_travel_as_members(documents, monkeypatch, limit):
    rng = random.Random(11)
    base = [f"w{i}" for i in range(200)]
    rows = []
    for doc in range(300):  # most pairs share a little less than 80 percent
        words = base.copy()
        for i in rng.sample(range(200), rng.randint(2, 8)):
            words[i] = f"new{rng.random()}"
        rows.append((doc, " ".join(words)))
    seen, keep = Counter(), near_duplicates.written

    def counted(df, purpose):
        kept = keep(df, purpose)
        seen[purpose] = max(seen[purpose], kept.count())
        return kept

    monkeypatch.setattr(near_duplicates, "written", counted)
    monkeypatch.setattr(near_duplicates, "LONG_LIST", min(limit, 4096))
    monkeypatch.setattr(near_duplicates, "MET_SHINGLES", limit * 200)
    got = near_duplicate_groups(documents(rows), 4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == grouped_by_brute_force(rows)
    assert seen["joining-links"] > 0
    assert limit == 40 or max(seen.values()) <= 300 * near_duplicates.POSTED


def test_components_follow_long_paths(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


@pytest.mark.parametrize("words_per_pass", [100_000, 20])
def test_contamination_equals_brute_force(spark, documents, words_per_pass):
    from tripmart.llm.decontamination import matched_spans

    rows = made_up_texts(50, seed=4)
    items = [(i, " ".join(t.split()[5:25])) for i, t in rows[:12]] + [(50, "Lake LAKE, lakes"), (51, ""), (52, None), (3, "né")]
    table = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    windows: dict[tuple, set] = {}
    for item, text in items:
        held = words(text)
        for i in range(max(1, len(held) - 12) if held else 0):
            windows.setdefault(tuple(held[i:i + 13]), set()).add(item)
    got = {r.doc_id: r for r in matched_spans(documents(rows), table, words_per_pass=words_per_pass).collect()}
    for doc, text in rows:
        held, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(held) - size + 1):
                if own := windows.get(tuple(held[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= own
        assert (got[doc].n_words, got[doc]["items"]) == (len(held), sorted(found))
        assert {i for s in got[doc].spans for i in range(s.start, s.end)} == hit


def test_repeated_words_are_matched_in_proportion():
    start = time.process_time()
    automaton = PhraseAutomaton([(1, [b"again"] * 2000)], 13)
    assert _find(automaton, [b"again"] * 40_000) == ([(0, 40_000)], {1})
    assert time.process_time() - start < 5


def test_texts_in_several_chunks_are_joined():
    data, offsets = flat_bytes(pa.chunked_array([["ab", None], ["", "é"]], pa.string()))
    assert bytes(data) == "abé".encode() and offsets.tolist() == [0, 2, 2, 2, 4]
    assert flat_bytes(pa.chunked_array([], pa.string()))[1].tolist() == [0]


def test_contaminated_share_and_removal(spark, documents):
    item = spark.createDataFrame([(1, "alpha beta")], "item_id long, text string")
    rows = [(1, "x " * 38 + "alpha beta"), (2, "x " * 39 + "alpha beta"), (3, None)]
    got = {r.doc_id: r.contaminated for r in contamination(documents(rows), item).collect()}
    assert got == {1: True, 2: False, 3: False}
    assert without_spans("Ü one, two! three", [(1, 3)]) == "Ü ! three"
    assert without_spans("A NEW McItem, One TWO. END", [(3, 5)]) == "A NEW McItem, . END"


def test_benchmark_passages_are_cut_from_documents_that_stay(spark, tmp_path):
    item = " ".join(f"item{i}" for i in range(15))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    before, after = "lake stone " * 200, " river" * 200
    rows = [(1, f"{before}{item},{after}"), (2, item + " end"), (3, "plain text"), (4, None)]
    docs = spark.createDataFrame([(d, t, "en", len(t or "")) for d, t in rows], "doc_id long, text string, lang string, n_chars long")
    got = {r.doc_id: r for r in drop_contaminated(spark, docs, str(tmp_path)).collect()}
    assert {d: r.text for d, r in got.items()} == {1: f"{before},{after}", 3: "plain text", 4: None}
    assert got[1].n_chars == len(got[1].text) and got[1].lang == "en"


def test_encoding_word_by_word_equals_the_tokenizer():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, ours = Tokenizer.from_file(path), TextEncoder(vocabulary(path), special_tokens(path))
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab's é  \n\t\x1c\x85.1,Z中😀<|endoftext|>re", k=rng.randint(0, 16))) for _ in range(6000)]
    texts += ["<|endoftext|>", "one two<|endoftext|> three  <|endoftext|><|endoftext|>four", "a <|endoftext|"]
    expected = [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in ours.encode(pa.array(texts))] == expected
    for text, ids in zip(texts[:500] + texts[-3:], expected[:500] + expected[-3:], strict=True):
        assert [i.tolist() for i in ours.encode(pa.array([None, text], pa.string()))] == [[], ids]


def test_packing_places_every_piece_once(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = made_up_texts(60, seed=6)
    pieces = pack_documents(documents(rows), path, capacity=64).collect()
    assert {p.doc_id for p in pieces} == {d for d, _ in rows}
    used = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == used[p.sequence_id] and 1 <= p.length <= 64
        used[p.sequence_id] += p.length
    assert max(used.values()) <= 64 and len(used) <= 1.03 * sum(used.values()) / 64 + 2


def test_fillings_use_each_piece_exactly_once():
    counts = np.random.default_rng(1).integers(0, 10_000, 65)
    counts[0] = 0
    plan, placed = fillings(counts, 64), Counter()
    for filling, times in plan:
        assert sum(length * n for length, n in filling.items()) <= 64
        placed.update({length: n * times for length, n in filling.items()})
    assert all(placed[i] == counts[i] for i in range(65)) and fillings(counts * 0, 64) == []


@pytest.mark.parametrize("copies", [1, 50])
def test_most_sequences_come_from_the_linear_program(copies):
    lengths = np.minimum(np.random.default_rng(2).lognormal(5.5, 1.2, 15_000).astype(int) + 1, 1024)
    counts = np.bincount(lengths, minlength=1025) * copies
    left = counts.copy()
    planned, total = (sum(times for _, times in plan) for plan in (program_fillings(left, 1024), fillings(counts, 1024)))
    assert planned >= 0.95 * total and total <= 1.002 * (counts * np.arange(1025)).sum() / 1024 + 1
    assert (left >= 0).all()


def test_text_counts_equal_brute_force(documents):
    rows = made_up_texts(40, seed=7) + [(90, "a b c d e f a b c d e x\na b\na b\n \n")]
    got = {r.doc_id: r for r in text_counts(documents(rows)).collect()}
    for doc, text in rows:
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        runs = Counter(zip(*(words[k:] for k in range(5)), strict=False))
        again = {j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = [line for line in (text or "").split("\n") if line.split()]
        assert (got[doc].n_words, got[doc].word_chars, got[doc].n_dup_lines, got[doc].n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len({*lines}), len(again))


def test_votes_are_weighed_and_empty_tables_pass(documents):
    prior, odds = fit_votes([([2, 2, 2], 900), ([0, 0, 2], 80), ([0, 2, 2], 5), ([2, 2, 0], 5)])
    assert prior > 0 and odds[0][0] < -2 and odds[1][0] < odds[2][0]
    assert judged(documents([])).count() == 0
    assert without_repeats(documents([])).count() == 0
    assert near_duplicate_groups(documents([])).count() == 0


def test_text_filter_loses_no_wanted_id(spark):
    ids = spark.range(-3000, 3000).toDF("id")
    wanted = ids.where("id % 7 = 0")
    found = {r.id for r in _likely(ids, wanted).collect()}
    assert {r.id for r in wanted.collect()} <= found
    assert len(found) < 1000


def test_members_of_large_groups_get_their_details_once(spark):
    members = spark.range(40).select("id", (F.col("id") % 7).alias("component"), F.lit(1).alias("list"))
    details = spark.range(50).select("id", (F.col("id") * 2).alias("n"))
    met = _meetings(members, "list", F.lit(1), 5, details)
    plan = met._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Join Inner, (id")  # details are joined below, before rows are dealt
    rows, sides = met.collect(), {}
    assert all(r.n == 2 * r.id for r in rows)
    for r in rows:
        sides.setdefault(r.meeting, []).append(r)
    pairs = {frozenset((a.id, b.id)) for side in sides.values() for a in side if a.on_left for b in side if b.on_right}
    assert all(frozenset((a, b)) in pairs for a in range(40) for b in range(a) if a % 7 != b % 7)
