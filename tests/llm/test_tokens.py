"""Token counts and packing against the tokenizer library on whole texts."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tripmart.llm import packing, token_count
from tripmart.llm.encoders import byte_level_encoder, read_vocabulary

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], token_count.VOCABULARY)
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
# Invented texts with odd white space, special strings and scripts.
ODD = ["", " ", "  ", "a", " a  b ", "a\n b", "a \n\n b\t\tc ", "it's  we'll 12345", "x<|endoftext|> y <|endoftext|>",
       "<|startoftext|> Hi", "é ́a", "\x1c a \x1c", "  b　c 　", "漢字 かな\r\n", "a᠎ b ᠎c",
       "İΣ ΑΣ ς", "🙂 🙂🙂", "a " * 50, "\n" * 9 + "b"]
SIGNS = st.text(st.sampled_from(list(" \n\tabcAB'sé漢1.,<|>́ \x1c")), max_size=60)


@pytest.fixture(scope="module")
def word_tokenizer():
    return Tokenizer.from_file(WORDS)


def test_byte_level_ids_equal_the_library():
    encoder, library = byte_level_encoder(read_vocabulary(BYTES)), Tokenizer.from_file(BYTES)
    assert encoder.fast is not None

    @settings(max_examples=400, deadline=None)
    @given(SIGNS)
    def same(text):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids

    same()
    for text in ODD:
        same.hypothesis.inner_test(text)


def test_spliced_and_remembered_counts_equal_the_library(word_tokenizer):
    counter = token_count.TokenCounter(read_vocabulary(WORDS))

    @settings(max_examples=300, deadline=None)
    @given(SIGNS)
    def same(text):
        n = len(word_tokenizer.encode(text, add_special_tokens=False).ids)
        assert counter.count(text, 10_000, 10) == n
        assert token_count.count_spliced(text, word_tokenizer, chunk=8, overlap=3) == n

    same()
    for text in [*ODD, "ab" * 300 + " c", "word, " * 500]:
        same.hypothesis.inner_test(text)


def test_count_tokens_keeps_every_row(spark, word_tokenizer):
    rows = [(i, t, 7) for i, t in enumerate(ODD)] + [(0, "again", 7), (99, None, 7), (None, "no id", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = sorted(map(tuple, token_count.count_tokens(docs, WORDS, limit=40).collect()), key=str)
    size = [(i, len((t or "").encode()), len(word_tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows]
    assert got == sorted([(i, b, n, n > 40) for i, b, n in size], key=str)
    assert token_count.count_tokens(docs.limit(0), WORDS).count() == 0


def _check_pieces(pieces, ids_of, size):
    """Every id lies in one piece; sequences are gapless and full or a power of two."""
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    assert by_doc.keys() == ids_of.keys()
    for doc_id, own in by_doc.items():
        ids, at = np.array(ids_of[doc_id], "<u4"), 0
        for p in sorted(own, key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            at += p.length
            assert p.ids_crc32 == zlib.crc32(ids[p.start:at].tobytes())
        assert at == len(ids)
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at == size or at < size and at & (at - 1) == 0


def test_packing_round_trip(spark):
    library = Tokenizer.from_file(BYTES)
    texts = dict(enumerate([*ODD, None, *("lorem ipsum dolor " * n for n in range(0, 400, 7))]))
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, start int")
    pieces = packing.pack_documents(docs.repartition(3), BYTES, size=64).collect()
    _check_pieces(pieces, {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts.items()}, 64)
    assert packing.pack_documents(docs.limit(0), BYTES).count() == 0


def test_best_level_has_the_least_sum_of_squares():
    rng = np.random.default_rng(5)
    packer = packing.SquaresPacker(16)
    for _ in range(300):
        length = int(rng.integers(1, 16))

        def squares(level, length=length):
            after = packer.open.copy()
            after[level] -= level > 0
            after[level + length] += 1
            return int((after[1:16] ** 2).sum())

        usable = [h for h in range(17 - length) if h == 0 or packer.open[h]]
        assert squares(packer.best_level(length)) == min(map(squares, usable))
        packer.add(0, bytes(4 * length))
