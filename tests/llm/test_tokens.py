"""Packing and the token store against the tokenizer applied to whole texts."""

from __future__ import annotations

import functools
import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from salesmart.llm import elias_fano
from salesmart.llm.packing import Pool, pack, packed_sequences
from salesmart.llm.token_store import Block, read_token_store, stored_documents, write_token_store
from salesmart.llm.word_encoder import WordEncoder, tokenizer_path
from salesmart.session import work_dir

from .conftest import prose


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def ids(tokenizer, rows):
    return [(row[0], tokenizer.encode(row[1] or "", add_special_tokens=False).ids) for row in rows]


@functools.cache
def small_encoder() -> WordEncoder:
    return WordEncoder(tokenizer_path(), remember=3, block=20)


@given(st.lists(st.text(max_size=40) | st.sampled_from(["<|endoftext|> A", "ΑΣ Σ", "é", "a\x1cb", "x" * 60, "ab, cd.", "it's.", "ª,", "ǅ!", "1,"]), max_size=5))
def test_words_encode_like_whole_texts(texts):
    encoder = small_encoder()
    tokenizer, encoder.young, encoder.old = encoder.tokenizer, {}, {}
    found = [list(f) for f in encoder.encode([t.encode() for t in texts])]
    assert found == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def crc(part: list[int]) -> int:
    return zlib.crc32(np.array(part, "<u4").tobytes())


def test_packed_pieces_are_the_documents(docs, ids):
    found = packed_sequences(docs, capacity=512).collect()
    whole = sorted((doc_id, crc([*part, 1])) for doc_id, part in ids)
    assert sorted((r["doc_id"], r["ids_crc32"]) for r in found if r["piece"] == 0 and r["length"] < 512) == \
        [w for w, (_, part) in zip(whole, sorted(ids, key=lambda d: (d[0], crc([*d[1], 1]))), strict=True) if len(part) < 511]
    assert all(crc(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == r["length"] for r in found)
    assert sum(r["length"] for r in found) == sum(len(part) + 1 for _, part in ids)
    sequences = defaultdict(list)
    for r in found:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        ends = [0, *(a + b for a, b in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 512


def test_packing_is_tight_and_whole():
    rng = random.Random(1)
    lengths = [min(1000, int(rng.lognormvariate(5, 1)) + 1) for _ in range(3000)]
    bins = list(pack(iter((n, i) for i, n in enumerate(lengths)), 1000, most=500))
    assert sorted(i for b in bins for _, i in b) == list(range(3000))
    assert all(sum(n for n, _ in b) <= 1000 for b in bins)
    assert len(bins) <= 1.01 * sum(lengths) / 1000 + 1


def test_two_pieces_against_all_pairs():
    rng = random.Random(5)
    for _ in range(300):
        pool, lengths = Pool(60), [rng.randint(1, 59) for _ in range(rng.randint(0, 9))]
        for n in lengths:
            pool.add(n, None)
        room, more_than = rng.randint(1, 60), rng.randint(0, 40)
        sums = [a + b for a, b in itertools.combinations(lengths, 2) if more_than < a + b <= room]
        found = pool.two(room, more_than)
        assert sum(found or (0,)) == max(sums, default=0)
        assert found is None or not Counter(found) - Counter(lengths)


def test_many_splits_pack_as_tightly(spark):
    texts = [(i, prose(i, int(random.Random(i).lognormvariate(4.5, 0.8)) + 1)) for i in range(1500)]
    packed = packed_sequences(spark.createDataFrame(texts, "doc_id long, text string").repartition(60), 2048, with_ids=False)
    rows = packed.select("sequence_id", "length").collect()
    assert len({r.sequence_id for r in rows}) <= 1.02 * sum(r.length for r in rows) / 2048 + 1


def test_smallest_piece_gives_way_to_two_that_fit():
    # Greedy: 6 + 3 leaves 1 open; 2 + 2 in place of 3 fill the bin.
    assert sorted(n for n, _ in next(pack(iter([(6, ""), (3, ""), (2, ""), (2, "")]), 10))) == [2, 2, 6]


@given(st.lists(st.integers(0, 5000), max_size=700).map(sorted))
def test_elias_fano_round_trip(values):
    coded = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.int64)))
    assert coded.decode().tolist() == values
    assert [coded[i] for i in range(len(values))] == values


def test_elias_fano_is_compact():
    values = np.sort(np.random.default_rng(0).integers(0, 1 << 30, 20_000))
    assert 8 * len(elias_fano.encode(values)) / len(values) < 2.5 + np.log2((1 << 30) / len(values))


def test_store_round_trip(spark, docs, ids):
    path = work_dir(spark, "test-store")
    write_token_store(docs, path, block_tokens=5000)
    blocks = read_token_store(spark, path)
    found = sorted(tuple(r) for r in stored_documents(blocks).collect())
    start, expected = 0, []
    for doc_id, part in sorted(ids, key=lambda d: d[0]):
        expected.append((doc_id, start, len(part) + 1, crc([*part, 2])))
        start += len(part) + 1
    assert found == expected
    by_id = dict(ids)
    row = blocks.first()
    block = Block(row["ids"], row["id_bytes"], row["ends"])
    assert block[len(block) - 1].tolist() == [*by_id[row["doc_ids"][-1]], 2]


def test_no_documents(spark, no_docs):
    assert packed_sequences(no_docs).count() == 0
    path = work_dir(spark, "test-store")
    write_token_store(no_docs, path)
    assert stored_documents(read_token_store(spark, path)).count() == 0
