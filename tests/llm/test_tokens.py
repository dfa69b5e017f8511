"""Tokenization, token files and packing against the tokenizer libraries and exact round trips."""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sellwise.llm import byte_bpe, chunks, packing, perfect_hash, token_files
from sellwise.llm.words import mix


@pytest.fixture(scope="module")
def ranks(tokenizers):
    return os.path.join(tokenizers, "byte_bpe_50k.tiktoken")


PIECES = st.sampled_from(
    [" ", "  ", "\n", "\t", "\r\n", "\xa0", "\x85", "\x1c", "　", "a", "word", "don't", "'s", "!", "...", "12", "²",
     "é", "日本", "\U0001f600", "\x00", "<|endoftext|>"]
)


@settings(max_examples=400, deadline=None)
@given(st.lists(PIECES, max_size=12).map("".join))
def test_pieces_encode_like_whole_texts(text):
    folder = os.environ["TOKENIZER_DIR"]
    file = os.path.join(folder, "byte_bpe_50k.json")
    whole = _tokenizer(file).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(chunks.library_encoder(file).encode([text])[0], "<u4").tolist() == whole
    vocabulary, encoder = byte_bpe.load(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    ids = np.frombuffer(encoder.encode([text])[0], "<u4").tolist()
    assert ids == whole and vocabulary.decode(ids) == text.encode()


_files: dict[str, Tokenizer] = {}


def _tokenizer(file: str) -> Tokenizer:
    if file not in _files:
        _files[file] = Tokenizer.from_file(file)
        _files[file].encode_special_tokens = True
    return _files[file]


def test_encoder_cache_is_bounded(monkeypatch):
    monkeypatch.setattr(chunks, "CACHED_PIECES", 5)
    encoder = chunks.ChunkEncoder(lambda token: [len(token)])
    text = " ".join(f"w{'x' * i}" for i in range(80))
    first = encoder.encode([text, "w wx", text])
    assert first[0] == first[2] and len(encoder.after_space) <= 80


def test_perfect_hash_numbers_every_key():
    keys = mix(np.arange(10_000, dtype=np.uint64))
    built = perfect_hash.build(keys)
    copy = perfect_hash.PerfectHash.from_bytes(built.to_bytes())
    assert sorted(copy.lookup(keys)) == list(range(10_000))
    assert [copy.find(int(k)) for k in keys[:50]] == built.lookup(keys[:50]).tolist()
    with pytest.raises(ValueError):
        perfect_hash.build(np.array([5, 5], dtype=np.uint64))


def test_own_bpe_matches_library(odd_documents, odd_rows, ranks):
    with open(ranks, "rb") as lines:
        vocabulary = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    reference = tiktoken.Encoding("own", pat_str=chunks.SPLIT.pattern, mergeable_ranks=vocabulary, special_tokens={})
    found = {r["doc_id"]: r for r in byte_bpe.decode(byte_bpe.encode(odd_documents, ranks), ranks).collect()}
    for doc_id, text in odd_rows:
        assert found[doc_id]["token_ids"] == reference.encode_ordinary(text or "")
        assert bytes(found[doc_id]["decoded"]) == (text or "").encode()


def test_token_files_round_trip(spark, clashing, odd_rows, library, tokenizers, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_TOKENS", 2_000)
    path = str(tmp_path / "tokens")
    repeated = clashing.union(clashing.where("doc_id = 8"))
    token_files.write_token_files(repeated, os.path.join(tokenizers, "byte_bpe_50k.json"), path)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])
    expected = sorted([*odd_rows, (8, "three short words")], key=lambda r: (r[0] is not None, r[0]))
    assert [r["doc_id"] for r in rows] == [i for i, _ in expected]
    start = 0
    for row, (_, text) in zip(rows, expected, strict=True):
        ids = np.frombuffer(row["token_ids"], "<u4").tolist()
        assert ids == [*library(text), 0] and row["start"] == start
        start += len(ids)


def test_keyed_access_rejects_absent_keys(spark, odd_documents, tokenizers, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(odd_documents, os.path.join(tokenizers, "byte_bpe_50k.json"), path)
    for shard in spark.read.parquet(path).collect():
        absent = token_files.document_keys(np.arange(1000, 1050, dtype=np.int64))
        assert token_files.find_tokens(shard.asDict(), absent) == [None] * 50


def test_packing_holds_every_piece_once(odd_documents, odd_rows, library, tokenizers):
    pieces = packing.pack_documents(odd_documents, tokenizers).collect()
    ids = {i: np.array([*library(t), 0], "<u4") for i, t in odd_rows}
    sequences, lengths = defaultdict(list), defaultdict(int)
    for p in pieces:
        own = ids[p["doc_id"]][p["start"] : p["start"] + p["length"]]
        assert len(own) == p["length"] and zlib.crc32(own.tobytes()) == p["ids_crc32"]
        assert p["piece"] == 0 or p["length"] == packing.CAPACITY
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        lengths[p["doc_id"]] += p["length"]
    assert lengths == {i: len(t) for i, t in ids.items()}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    assert len(sequences) <= -(-sum(lengths.values()) // packing.CAPACITY) + 1


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=200))
def test_plans_cover_the_histogram(lengths):
    counts = np.bincount(lengths, minlength=41)
    plan = packing.plan_sequences(counts, 40)
    held = np.zeros(41, dtype=int)
    for pattern, times in plan:
        assert sum(pattern) <= 40
        np.add.at(held, list(pattern), times)
    assert (held == counts).all()


def held_by_program(counts: np.ndarray) -> float:
    """Share of all tokens that the rounded patterns hold before best fit."""
    sizes, demand = packing.group_lengths(counts, packing.CAPACITY)
    left = counts.copy()
    packing.round_patterns(packing.solve_configurations(sizes, demand, packing.CAPACITY), sizes, left, packing.CAPACITY)
    return 1 - left @ np.arange(len(left)) / (counts @ np.arange(len(counts)))


def sequences(plan: list) -> int:
    return sum(times for _, times in plan)


def test_linear_program_packs_most_tokens():
    lengths = np.random.default_rng(1).lognormal(6, 0.9, 50_000).clip(1, packing.CAPACITY).astype(int)
    counts = np.bincount(lengths, minlength=packing.CAPACITY + 1)
    assert held_by_program(counts) >= 0.9
    assert sequences(packing.plan_sequences(counts)) <= 1.001 * lengths.sum() / packing.CAPACITY


def test_linear_program_beats_best_fit():
    """Lengths around a half and a quarter of a sequence, which best fit combines badly."""
    counts = np.zeros(packing.CAPACITY + 1, dtype=np.int64)
    counts[[1044, 552, 532, 472]] = 6000, 6000, 6000, 12000
    assert sequences(packing.plan_sequences(counts)) == 9000 < sequences(packing.best_fit(counts.copy(), packing.CAPACITY))


def test_empty_table(spark, no_documents, tokenizers, ranks, tmp_path):
    assert packing.pack_documents(no_documents, tokenizers).count() == 0
    assert byte_bpe.encode(no_documents, ranks).count() == 0
    path = str(tmp_path / "tokens")
    token_files.write_token_files(no_documents, os.path.join(tokenizers, "byte_bpe_50k.json"), path)
    assert token_files.read_token_files(spark, path).count() == 0


def test_ids_that_do_not_fit_are_an_error():
    ids = [np.array([70_000], "<u4").tobytes()]
    with pytest.raises(ValueError, match="does not fit"):
        token_files._shard(0, [1], ids, 2)
    token_files._shard(0, [1], ids, 4)
