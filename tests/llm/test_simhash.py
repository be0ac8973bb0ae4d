from __future__ import annotations

import itertools

import numpy as np
import pytest
import xxhash

from salesmart.llm.simhash import _finer_masks, close_links, covering_masks, keep_one_per_group, simhash, simhash_groups


def by_bits(text: str | None) -> int:
    words = bytes((text or ""), "utf8").lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def groups_by_pairs(prints: list[tuple[int, int]], radius: int) -> dict[int, int]:
    """Smallest reachable id by comparing all pairs."""
    name = {doc_id: doc_id for doc_id, _ in prints}
    for _ in prints:
        for (a, x), (b, y) in itertools.combinations(prints, 2):
            if (x ^ y).bit_count() <= radius:
                name[a] = name[b] = min(name[a], name[b])
    return name


@pytest.mark.parametrize("masks", [covering_masks(2), _finer_masks(2)])
def test_masks_cover_every_pair_of_bits(masks):
    for a, b in itertools.combinations_with_replacement(range(64), 2):
        assert any(not mask >> a & 1 and not mask >> b & 1 for mask in masks)


def test_finer_buckets_are_bounded():
    assert all(64 - mask.bit_count() <= 12 for mask in _finer_masks(2))


def test_groups(docs, rows):
    found = simhash_groups(docs).collect()
    prints = [(row[0], by_bits(row[1])) for row in rows]
    expected = groups_by_pairs(sorted(set(prints)), 2)
    assert sorted(map(tuple, found)) == sorted((d, f"{p:016x}", expected[d]) for d, p in prints)
    assert len({by_bits(row[1]) for row in rows}) > 30


@pytest.mark.parametrize("bucket", [1, 4096])
def test_links_connect_all_close_fingerprints(spark, bucket):
    rng = np.random.default_rng(2)
    start, prints = rng.integers(0, 1 << 63, 5).tolist(), []
    for value in start:
        for _ in range(40):
            value ^= sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 4), replace=False))
            prints.append(value)
    prints = sorted(set(prints))
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = [tuple(r) for r in close_links(df, 2, bucket).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    name = {p: p for p in prints}
    for _ in prints:
        for a, b in links:
            name[a] = name[b] = min(name[a], name[b])
    assert name == groups_by_pairs([(p, p) for p in prints], 2)


def test_one_document_of_each_group_stays(docs, rows, no_docs):
    kept = sorted(r["doc_id"] for r in keep_one_per_group(docs).collect())
    prints = sorted({(row[0], simhash(bytes(row[1] or "", "utf8"))) for row in rows})
    assert kept == sorted(set(groups_by_pairs(prints, 2).values()))
    assert keep_one_per_group(docs).columns == docs.columns
    assert simhash_groups(no_docs).count() == keep_one_per_group(no_docs).count() == 0
