"""BPE against the tiktoken library, and token shards against the ids written."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from marketlens.llm.bpe import SPLIT, EncodedText, decode_ids, encode_texts, load_vocabulary, split
from marketlens.llm.wavelet import WaveletMatrix, read_documents, read_matrix, text_encoder, write_token_shards

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = ["It's  fine,\n\n\tisn't it? é日本 🙂 12ab", None, "", " ", "<|endoftext|>", "the " * 30_000, "a" * 5_000, "\x1c\x85 x"]


@pytest.fixture(scope="module")
def vocabulary(tokenizers):
    return load_vocabulary(f"{tokenizers}/byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(vocabulary):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def test_encode_and_decode(docs, tokenizers, reference):
    ranks = f"{tokenizers}/byte_bpe_50k.tiktoken"
    rows = decode_ids(encode_texts(docs(*TEXTS), ranks), ranks).collect()
    assert [r.ids for r in rows] == [reference.encode_ordinary(t or "") for t in TEXTS]
    assert [bytes(r.decoded).decode() for r in rows] == [t or "" for t in TEXTS]
    assert rows[0].source == "s"


def test_many_pieces_at_once(vocabulary, reference):
    rnd = random.Random(4)
    pieces = ["".join(rnd.choices(" aaeinorst'éü日🙂09=-", k=rnd.randrange(1, 90))) for _ in range(5000)]
    tokens = [t.decode(errors="replace") for t in vocabulary.ranks]
    pieces += ["".join(rnd.choices(tokens, k=3)) for _ in range(20_000)]
    for piece, ids in zip(pieces, vocabulary.encode_pieces(pieces), strict=True):
        assert np.frombuffer(ids, np.int32).tolist() == reference._encode_single_piece(piece)


def test_split_in_both_libraries():
    rnd = random.Random(5)
    for _ in range(3000):
        text = "".join(chr(rnd.choice([rnd.randrange(0x3100), rnd.randrange(0x80), 0x20])) for _ in range(60))
        assert split(text) == SPLIT.findall(text)


def test_edits_keep_the_encoding_exact(vocabulary, reference):
    rnd = random.Random(3)
    letters = "aaab  \n\t'strevelmd 09é🙂.,the ing"
    for _ in range(400):
        text = EncodedText(vocabulary, "".join(rnd.choices(letters, k=rnd.randrange(40))))
        for _ in range(4):
            start = rnd.randrange(len(text.text) + 1)
            text.replace(start, min(len(text.text), start + rnd.randrange(4)), "".join(rnd.choices(letters, k=3)))
            text.append(rnd.choice(letters))
            assert text.ids == reference.encode_ordinary(text.text)


def test_wavelet_matrix_answers():
    values = np.random.default_rng(1).integers(0, 300, 5000)
    matrix = WaveletMatrix.build(values, 9)
    assert (matrix.values() == values).all()
    for at in range(0, 5000, 97):
        value = int(values[at])
        where = np.flatnonzero(values == value)
        assert matrix.token(at) == value
        assert matrix.count(value, at) == (where < at).sum()
        assert matrix.find(value, len(where) - 1) == where[-1]
    assert matrix.find(300, 0) == -1 and matrix.count(300) == 0


def test_text_encoder_agrees_with_the_tokenizer(tokenizers):
    file = f"{tokenizers}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    rnd = random.Random(6)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x11000)]))  # holds each byte that UTF-8 uses, but F1 to F4
    mixed = ["".join(chr(rnd.choice([rnd.randrange(0x250), rnd.randrange(0x80), 0x20])) for _ in range(60))
             for _ in range(2000)]
    for text in [*filter(None, TEXTS), every, "\U00050000\U00090000\U000d0000\U00100000", *mixed]:
        ids = np.frombuffer(text_encoder(file)(text), np.int32).tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_known_words_stay_cheap_among_many(tokenizers):
    ids_of = text_encoder(f"{tokenizers}/byte_bpe_50k.json")
    ids_of(" ".join(map(str, range(300_000))))
    start = time.process_time()
    for number in range(500):
        ids_of(f"{number} {number + 1}")
    assert time.process_time() - start < 0.5


def test_token_shards_round_trip(spark, docs, tokenizers, tmp_path):
    file = f"{tokenizers}/byte_bpe_50k.json"
    write_token_shards(docs(*TEXTS), str(tmp_path / "shards"), file, shard_tokens=1000)
    shards = spark.read.parquet(str(tmp_path / "shards"))
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    start = 0
    for row in sorted(read_documents(shards).collect(), key=lambda r: r.doc_id):
        ids = [*tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.ids) == (start, ids)
        start += len(ids)
    first = read_matrix(shards.orderBy("part", "start_in_part").first())
    assert first.token(0) == tokenizer.encode(TEXTS[0]).ids[0]
