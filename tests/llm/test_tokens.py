import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketframe.llm import bpe, jobs, packing

ODD_TEXTS = [
    "It's they'll #'s '' 'tis", "a  b   c\n\n\nd \t e", "tail   ", "<|endoftext|> and <|endoftext|>", "a<|endof text|>",
    "caf\xe9 \xa0\xa0 x　　y  z", "\U0001f600\U0001f600 ok", "אב 中文abc中 123abc456", "\x00\x01\x85\x85b",
    "é́ x", "\r\n\r\n  x", "!!!???''''s''", "x" * 5000, " " * 3000 + "end", "�﻿",
]


@pytest.fixture(scope="module")
def library(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="module")
def codec(tokenizer_path):
    return bpe.Codec(bpe.read_definition(tokenizer_path))


def test_encoding_and_decoding_equal_the_library(codec, library):
    random.seed(1)
    parts = [*" \n\t'\xa0　", "  ", "'s", "'re", "the", "Wort", "\xe9t\xe9", "\xdf", "12", "%%", "中", "\U0001f600", "<|endoftext|>", "́"]
    mixed = ["".join(random.choices(parts, k=random.randint(1, 25))) for _ in range(3000)]
    for text in ODD_TEXTS + mixed:
        expected = library.encode(text, add_special_tokens=False).ids
        packed = codec.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == expected, repr(text)
        assert codec.decode(packed) == library.decode(expected, skip_special_tokens=False)


def test_ids_that_form_no_character_decode_like_the_library(codec, library):
    ids = library.encode("\U0001f600", add_special_tokens=False).ids[:1]
    assert codec.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)


def test_null_and_empty_texts_have_no_ids(make_docs, tokenizer_path):
    docs = make_docs([None, "", "the end"])
    rows = docs.select("doc_id", bpe.encoder(bpe.read_definition(tokenizer_path))("text").alias("ids")).orderBy("doc_id").collect()
    assert [len(row["ids"]) for row in rows] == [0, 0, 8]


@pytest.mark.parametrize("seed", range(5))
def test_plan_fills_every_slot_once_with_few_sequences(seed):
    random.seed(seed)
    capacity = random.choice([7, 64, 2048])
    counts = {random.randint(1, capacity): random.randint(1, 400) for _ in range(60)}
    spans = {}
    ranks = {length: [] for length in counts}
    for length, first_rank, end_rank, first_sequence, place, each in packing.plan_slots(counts, capacity):
        ranks[length].append((first_rank, end_rank))
        for rank in range(end_rank - first_rank):
            spans.setdefault(first_sequence + rank // each, []).append((place + rank % each * length, length))
    for length, taken in ranks.items():
        assert [start for start, _ in sorted(taken)] == [0, *[end for _, end in sorted(taken)][:-1]]
        assert max(end for _, end in taken) == counts[length]
    for sequence in spans.values():
        end = 0
        for place, length in sorted(sequence):
            assert place == end
            end += length
        assert end <= capacity
    # First fit, longest first, one piece at a time.
    rooms = []
    for length in sorted((n for n, count in counts.items() for _ in range(count)), reverse=True):
        at = next((i for i, room in enumerate(rooms) if room >= length), None)
        rooms.append(capacity - length) if at is None else rooms.__setitem__(at, rooms[at] - length)
    assert len(spans) <= len(rooms) * 1.01 + 1


def test_packed_pieces_are_gapless_and_carry_their_ids(make_docs, library, monkeypatch):
    monkeypatch.setattr(packing, "RANKED_TOGETHER", 3)
    texts = [None, "", *["the same text"] * 20, "long " * 100, "of all", "of all", *[f"number {i}" for i in range(30)]]
    packed = jobs.pack_documents(make_docs(texts), capacity=32).toPandas().sort_values(["doc_id", "piece"])
    assert list(packed["doc_id"].unique()) == list(range(len(texts)))
    for doc_id, pieces in packed.groupby("doc_id"):
        ids = library.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        for piece in pieces.itertuples():
            own = np.array(ids[piece.start : piece.start + piece.length], "<u4")
            assert piece.ids_crc32 == zlib.crc32(own.tobytes()) and len(own) == piece.length
            assert piece.piece == 0 or piece.length == 32
        assert pieces["length"].sum() == len(ids)
    placed = packed.sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id")["length"].cumsum()
    assert (ends - placed["length"] == placed["offset"]).all() and ends.max() <= 32


def test_packing_repeated_rows_and_an_empty_table(make_docs):
    assert jobs.pack_documents(make_docs([(1, "twice"), (1, "twice"), (None, "no id")])).count() == 3
    assert jobs.pack_documents(make_docs([]).limit(0)).count() == 0
