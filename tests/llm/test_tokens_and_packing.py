"""Token ids, packing and id files against the tokenizer and exact round trips."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow.dataset as ds
import pytest
from tokenizers import Tokenizer

from finlake.llm import idcoder, idfiles, packing, tokens

TEXTS = {
    5: "Plain words, plain words; it's 1234 o'clock!!", 2: None, 9: "", 1: "İstanbul ΣΑΣ é é 日本 語 \x00\x07x", 7: "a\x1cb <|endoftext|>",
    3: "long text " * 3000, 8: "Plain words", 4: "Plain words", 6: "x" * 50_000,
}


@pytest.fixture(scope="module")
def ids():
    """Ids straight from the library, by document."""
    tokenizer = Tokenizer.from_file(tokens.vocabulary_path())
    tokenizer.encode_special_tokens = True
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in TEXTS.items()}


def documents(spark):
    rows = [(i, t, 1, "x") for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, length int, offset string").repartition(3)


def test_encoder_equals_library(ids, monkeypatch):
    for remembered in (400_000, 0):
        monkeypatch.setattr(tokens, "REMEMBERED", remembered)
        encode = tokens.text_encoder(tokens.vocabulary_path())
        for _ in range(2):
            assert {i: np.frombuffer(encode(t), "<u4").tolist() for i, t in TEXTS.items()} == ids


def test_characters_of_all_unicode_versions():
    """Letters and marks that were added late, or that libraries class in different ways."""
    tokenizer = Tokenizer.from_file(tokens.vocabulary_path())
    encode = tokens.text_encoder(tokens.vocabulary_path())
    for c in map(chr, [0x558, 0x88F, 0x1C89, 0xA7CB, 0x10D50, 0x1F600, 0x1E9E, 0x3B1, *range(0x530, 0x5F0)]):
        text = f"a{c}b {c} 1{c}. it's {c}x"
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, hex(ord(c))


def test_packed_sequences_hold_every_id_once(spark, ids):
    packed = packing.pack(packing.cut_documents(documents(spark))).collect()
    for i, own in ids.items():
        pieces = sorted((r for r in packed if r.doc_id == i), key=lambda r: r.piece)
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == [*own, 0]
        assert [r.start for r in pieces] == list(range(0, len(own) + 1, 2048))
        assert [r.piece for r in pieces] == list(range(len(pieces)))
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 2048
    assert packing.pack(packing.cut_documents(documents(spark).limit(0))).count() == 0


def test_plan_is_as_full_as_can_be():
    rng = np.random.default_rng(5)
    lengths, counts = np.unique(rng.integers(1, 101, 3000), return_counts=True)
    histogram = dict(zip(lengths.tolist(), counts.tolist()))
    slots = packing.plan_sequences(dict(histogram), 100)
    used = max(int(s.sequence.max()) for s in slots.values()) + 1
    assert used <= -(-sum(n * c for n, c in histogram.items()) // 100) + 100  # lengths over half can't share
    assert packing.fullest({3: 2, 5: 1, 9: 1}, 11) == [3, 3, 5][::1] or sum(packing.fullest({3: 2, 5: 1, 9: 1}, 11)) == 11


@pytest.mark.parametrize("ids", [[], [0], [5] * 9000, [2**32 - 2, 0, 7, 2**31] * 9, list(range(20_000))])
def test_coder_round_trip(ids):
    ids = np.array(ids, np.uint32)
    data = idcoder.encode(ids)
    assert idcoder.decode(data).tolist() == ids.tolist()


def test_coder_compresses_and_finds_damage():
    ids = np.tile(np.random.default_rng(1).integers(0, 49_000, 50), 100).astype(np.uint32)
    data = idcoder.encode(ids)
    assert len(data) < len(ids)
    for at in (60, len(data) - 300, len(data) - 100):
        with pytest.raises(ValueError, match="damaged"):
            idcoder.decode(data[:at] + bytes([data[at] ^ 1]) + data[at + 1 :])


def test_coder_needs_fewer_bits_than_zlib_and_single_frequencies(data_dir):
    encode = tokens.text_encoder(tokens.vocabulary_path())
    texts = ds.dataset(f"{data_dir}/sf0.01/documents.parquet").to_table(["text"])["text"].to_pylist()
    ids = np.frombuffer(b"".join(map(encode, texts)), "<u4")
    size = len(idcoder.encode(ids))
    shares = np.unique(ids, return_counts=True)[1] / len(ids)
    assert size < len(zlib.compress(ids.astype("<u2").tobytes(), 9))
    assert size * 8 < -(shares * np.log2(shares)).sum() * len(ids)


def test_files_come_back_in_order(spark, ids, tmp_path, monkeypatch):
    monkeypatch.setattr(idfiles, "SEGMENT_IDS", 5000)
    files = idfiles.write_ids(documents(spark), f"file://{tmp_path}/ids", end_id=2)
    got = {r.doc_id: (r.start, zlib.crc32(r.ids), len(r.ids) // 4) for r in idfiles.read_ids(spark, files).collect()}
    start, want = 0, {}
    for i in sorted(ids):
        data = np.array([*ids[i], 2], "<u4")
        want[i] = (start, zlib.crc32(data.tobytes()), len(data))
        start += len(data)
    assert got == want
    none = idfiles.write_ids(documents(spark).limit(0), f"file://{tmp_path}/none", end_id=2)
    assert idfiles.read_ids(spark, none).count() == 0


def test_tasks_of_one_process_share_an_encoder():
    path = tokens.vocabulary_path()
    encode = tokens.shared_encoder(path)
    assert tokens.shared_encoder(path) is encode
    assert encode("Shared words, naïve or not.") == tokens.text_encoder(path)("Shared words, naïve or not.")
