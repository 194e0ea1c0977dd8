"""Encoding, packing and token files against the tokenizers library. All texts are made up for the tests."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from caseflow.llm import packing, token_files
from caseflow.llm.bpe import Bpe, decode_column, encode_column

TEXTS = [
    "The state of the art isn't WHAT it was.", "", None, "  two  spaces\n\n\nand lines \t end ", "aaaa aaaaaaa", "x" * 3000,
    "I'M he'll don't 's'S", "ÉÀÜ ß ÿ × ÷ Σ ΣΑΣ İ éa", "<|endoftext|>a <|startoftext|> <|ENDOFTEXT|>", "日本語 12345 ½ 🙂", "\x00\x1c  a　b", "a.b,c|d!e\nF", "a, b",
]
FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=FILES)
def codec(request):
    return Bpe(path(request.param)), Tokenizer.from_file(path(request.param))


def check(codec, texts):
    own, library = codec
    ids, offsets = own.encode(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        mine, wanted = ids[offsets[i] : offsets[i + 1]], library.encode(text or "", add_special_tokens=False).ids
        assert mine.tolist() == wanted, text
        assert own.decode(mine) == library.decode(wanted, skip_special_tokens=False)


def test_ids_and_texts_equal_the_library(codec):
    check(codec, TEXTS)


def test_white_space_beyond_ascii_stays_with_the_line_break_before_it(codec):
    check(codec, ["1\n\xa0", "a\n\xa0b", "\xa0\n", "a\n\u3000", "a  ", "b"])


def test_long_words_that_a_running_sum_confuses(codec):
    """The Thue-Morse word and its complement have equal polynomial hashes, whatever the base."""
    word = "".join("ab"[bin(i).count("1") % 2] for i in range(2048))
    check(codec, [word, word.translate(str.maketrans("ab", "ba")), word])


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("aeT'sl .,\n\t|<>1é́ß 😀"), max_size=30), min_size=1, max_size=4))
def test_any_texts_equal_the_library(codec, texts):
    check(codec, texts)


def test_columns_keep_the_other_columns(spark):
    bpe = Bpe(path("byte_bpe_50k.json"))
    docs = spark.createDataFrame([(1, "a b", 9), (1, "a b", 9), (None, None, None)], "doc_id long, text string, token_ids int")
    back = decode_column(encode_column(docs, bpe), bpe)
    assert back.columns == ["doc_id", "text", "token_ids", "decoded"]
    assert sorted(r.decoded for r in back.collect()) == ["", "a b", "a b"]
    assert encode_column(docs.limit(0), bpe).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 12), max_size=9))
def test_plans_hold_every_piece_and_are_close_to_the_best(sizes):
    counts = np.bincount(np.array(sizes, np.int64), minlength=13)
    plan = packing.plan_sequences(counts)
    held = np.zeros(13, np.int64)
    for times, content in plan:
        assert sum(n * k for n, k in content) <= 12
        for n, k in content:
            held[n] += times * k
    assert (held == counts).all()

    def best(left, rooms):  # exhaustive search
        if not left:
            return len(rooms)
        fits = {r for r in rooms if r >= left[0]} | {12}
        return min(best(left[1:], tuple(sorted([*(rooms[: rooms.index(r)] + rooms[rooms.index(r) + 1 :] if r in rooms else rooms), r - left[0]]))) for r in fits)

    if len(sizes) <= 6:
        assert sum(t for t, _ in plan) <= best(sorted(sizes, reverse=True), ()) + 1


def test_packed_pieces_are_gapless_and_whole(spark):
    bpe = Bpe(path("word_bpe_49k.json"))
    rows = [(i, " ".join(["word"] * (i * 7 % 90))) for i in range(200)] + [(3, "twice"), (3, "twice"), (None, None), (7, "long " * 500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    pieces = packing.pack_documents(docs, bpe, capacity=64).toPandas()
    assert pieces.length.sum() == sum(len(t.split()) + 1 for _, t in rows if t) + sum(not t for _, t in rows)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 64
    assert packing.pack_documents(docs.limit(0), bpe).count() == 0


def test_planes_round_trip():
    ids = np.random.default_rng(1).integers(0, 1 << 16, 1001).astype(np.uint32)
    for width in (2, 4):
        for bits in (False, True):
            assert (token_files.from_planes(token_files.to_planes(ids, width, bits), len(ids), width) == ids).all()


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_read_back_in_order(spark, tmp_path, bits):
    bpe, library = Bpe(path("byte_bpe_50k.json")), Tokenizer.from_file(path("byte_bpe_50k.json"))
    rows = [(9, "nine"), (2, "b"), (2, "a a a"), (5, None), (None, "none"), (4, "long text " * 30000)]
    folder = str(tmp_path / "ids")
    token_files.write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), bpe, folder, bits=bits)
    found = sorted(token_files.read_tokens(spark, folder).collect(), key=lambda r: r.start)
    start = 0
    for row, (doc, text) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.doc_id, row.start, zlib.crc32(row.ids)) == (doc, start, zlib.crc32(ids))
        start += len(ids)
