"""Token files and token alignment against the tokenizer libraries, on small texts made up for the tests."""

import os
import random
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from tests.llm.test_text_operators import made_up_texts
from tripmart.llm import jobs
from tripmart.llm.packing import vocabulary
from tripmart.llm.token_alignment import PieceEncoder, shared_ends
from tripmart.llm.token_files import mapped, read_token_files, write_token_files
from tripmart.session import new_work_dir


@pytest.fixture(scope="session")
def byte_pairs():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_files_hold_every_document_in_order(spark, documents, byte_pairs, tmp_path):
    from tokenizers import Tokenizer

    rows = [*made_up_texts(40, seed=8), (90, "end<|endoftext|> of text"), (-5, "first"), (7, "again"), (7, "again")]
    documents(rows).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    plain, start, expected = Tokenizer.from_file(byte_pairs), 0, {}
    for doc, text in sorted((r for r in rows if r[0] != 7), key=lambda r: r[0]):
        if doc > 7 and 7 not in expected:
            start += sum(len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for d, t in rows if d == 7)
            expected[7] = None
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        expected[doc] = (start, len(ids), crc32(np.array(ids, "<u4")))
        start += len(ids)
    got = jobs.token_files(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in got if r.doc_id != 7} == {d: e for d, e in expected.items() if e}


def test_token_files_of_odd_tables(spark, documents, byte_pairs):
    folder = new_work_dir(spark, "token-test")
    assert write_token_files(documents([]), byte_pairs, folder).count() == 0
    assert read_token_files(spark, folder).count() == 0
    folder = new_work_dir(spark, "token-test")
    shards = write_token_files(documents([(None, "no id"), (1, None), (None, "")]), byte_pairs, folder, end_id=70000).collect()
    got = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, None, 1] and bytes(got[2]["ids"]) == np.uint32(70000).tobytes()
    assert {s.id_bytes for s in shards} == {4}
    tokens, offsets, _ = mapped(folder, shards[0]["name"], 4)
    assert offsets[0] == 0 and offsets[-1] == len(tokens)


def test_shared_ends_equal_the_common_entries():
    rng = np.random.default_rng(1)
    for size, share in (1, 1), (50, 0.5), (3000, 0.03), (3000, 0.97):
        every = np.cumsum(rng.integers(1, 5, size))
        a, b = (np.append(every[rng.random(size) < share], every[-1] + 1) for _ in range(2))
        i, j = shared_ends(a, b)
        assert a[i].tolist() == b[j].tolist() == np.intersect1d(a, b).tolist()


def test_pieces_encoded_word_by_word_equal_whole_texts():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        ours = PieceEncoder(file.read())
    plain, rng = sentencepiece.SentencePieceProcessor(model_file=path), random.Random(3)
    texts = ["".join(rng.choices("ab's é  \n\t.1Z中😀<s>▁re", k=rng.randint(0, 16))) for _ in range(3000)]
    ids, sizes = ours.encode(texts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == plain.encode(texts)


def test_alignment_equals_brute_force(spark, documents, byte_pairs, tmp_path):
    import sentencepiece
    from tokenizers import Tokenizer

    rows = [*made_up_texts(40, seed=9), (90, "<s> and <|endoftext|> are plain here"), (91, "one ▁ mark"), (92, "  two  spaces 中文😀 "),
            (93, "a" * 20000), (94, "Überraschung " * 500), (95, "é" * 9000)]
    documents(rows).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    first, bytes_a = Tokenizer.from_file(byte_pairs), {i: t for t, i in vocabulary(byte_pairs).items()}
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    links, groups = {}, {}
    for doc, text in rows:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        tokens = ([bytes_a[i] for i in a], [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                                           for i, p in zip(b, map(second.id_to_piece, b), strict=True)])
        links[doc], groups[doc] = [], []
        if not text or any(b"".join(t) != (" " + text).encode() for t in tokens):
            continue
        ends = [np.cumsum([len(t) for t in side]) for side in tokens]
        low = [0, 0]
        for end in np.intersect1d(*ends):
            high = [int(np.searchsorted(e, end)) + 1 for e in ends]
            own = a[low[0]:high[0]], b[low[1]:high[1]]
            groups[doc].append(own)
            links[doc] += [(x, y) for x in own[0] for y in own[1]]
            low = high
    counts, best = Counter(pair for own in links.values() for pair in {*own}), Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    got = {r.doc_id: r for r in jobs.token_alignment(spark, str(tmp_path)).collect()}
    assert {*got} == {doc for doc, _ in rows}
    for doc, own in groups.items():
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in own)
        assert got[doc].groups_sha256 == (sha256(text.encode()).hexdigest() if own else "")
        assert (got[doc].n_a, got[doc].n_b, got[doc].n_groups) == (sum(len(g[0]) for g in own), sum(len(g[1]) for g in own), len(own))
        assert (got[doc].n_links, got[doc].count_sum, got[doc].n_best) == (
            len(links[doc]), sum(counts[p] for p in links[doc]), sum(counts[p] == best[p[0]] for p in links[doc]))


def test_alignment_of_an_empty_table(spark, documents, tmp_path):
    documents([]).write.parquet(str(tmp_path / "documents.parquet"))
    assert jobs.token_alignment(spark, str(tmp_path)).count() == 0
