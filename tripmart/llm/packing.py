"""Packing of tokenised documents into sequences of one length.

Each task packs the documents it reads, online, by the sum-of-squares rule:
a document goes into the open window whose choice leaves the least sum of
squared counts of partly filled windows over all fill levels.  The counts sit
in one array by level, so a choice costs the same however many windows are
open.  Documents longer than a window are cut into full windows first.  What
is still open when the input ends is cut anew into full windows, and the last
rest into powers of two, which need no padding.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tripmart.llm.encoders import byte_level_encoder, read_vocabulary
from tripmart.llm.tables import id_and_text, read_texts

VOCABULARY = "byte_bpe_50k.json"
WINDOW = 1024
END_OF_DOCUMENT = (0).to_bytes(4, "little")

#: A piece of a document: its id, tokens before the piece, the piece's ids, tokens of the document.
Piece = tuple[object, int, bytes, int]


class SquaresPacker:
    """Places pieces into windows of ``size`` tokens; ``done`` holds finished windows."""

    def __init__(self, size: int = WINDOW):
        self.size = size
        self.open = np.zeros(size + 1, np.int64)  # open windows at each fill level; none at 0 and size
        self.windows: dict[int, list[list[Piece]]] = defaultdict(list)
        self.done: list[list[Piece]] = []

    def best_level(self, length: int) -> int:
        """The fill level to raise by ``length``; 0 stands for a new window."""
        levels = self.open[: self.size + 1 - length]
        change = 2 * (self.open[length:] - levels + 1)
        change[-1] -= 1  # a full window is counted nowhere: one square less
        change[levels == 0] = np.iinfo(np.int64).max
        change[0] = 2 * self.open[length] + 1
        return int(np.argmin(change))

    def add(self, doc_id: object, ids: bytes) -> None:
        total = len(ids) // 4
        full = total - total % self.size
        for start in range(0, full, self.size):
            self.done.append([(doc_id, start, ids[4 * start: 4 * (start + self.size)], total)])
        length = total - full
        if not length:
            return
        level = self.best_level(length)
        window = self.windows[level].pop() if level else []
        self.open[level] -= level > 0
        window.append((doc_id, full, ids[4 * full:], total))
        if level + length == self.size:
            self.done.append(window)
        else:
            self.open[level + length] += 1
            self.windows[level + length].append(window)

    def finish(self) -> None:
        """Cut the contents of all open windows into full ones and powers of two."""
        pieces = [p for level in sorted(self.windows, reverse=True) for w in self.windows[level] for p in w]
        left = sum(len(p[2]) for p in pieces) // 4
        pieces.reverse()
        while left:
            room = self.size if left >= self.size else 1 << (left.bit_length() - 1)
            left -= room
            window = []
            while room:
                doc_id, start, ids, total = pieces.pop()
                if len(ids) > 4 * room:
                    pieces.append((doc_id, start + room, ids[4 * room:], total))
                    ids = ids[: 4 * room]
                window.append((doc_id, start, ids, total))
                room -= len(ids) // 4
            self.done.append(window)
        self.open[:] = 0
        self.windows.clear()


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = WINDOW) -> DataFrame:
    """Pack all texts of ``docs`` (``doc_id``, ``text``) into sequences of at most ``size`` tokens.

    A document is the ids of its text, a NULL one as empty, and the end token
    0; so an empty text still has one token.  Rows with the same ``doc_id``
    are documents of their own.  One row for each piece: ``doc_id``, ``start``
    (tokens of the document before it), ``length``, ``ids_crc32`` (of the ids
    as little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence.  Each task packs its own rows as they come and
    holds only open windows; nothing is shuffled.  Sequence ids start with the
    partition number, so a repeated task gives the same ones.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))
    texts = id_and_text(docs)
    schema = (f"doc_id {dict(texts.dtypes)['doc_id']}, start long, length long, ids_crc32 long, "
              "doc_tokens long, sequence_id long, offset long")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = byte_level_encoder(vocabulary.value), SquaresPacker(size)
        sequence = TaskContext.get().partitionId() << 33
        id_type = pa.int64()

        def finished() -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for window in packer.done:
                offset = 0
                for doc_id, start, ids, total in window:
                    rows.append((doc_id, start, len(ids) // 4, zlib.crc32(ids), total, sequence, offset))
                    offset += len(ids) // 4
                sequence += 1
            packer.done.clear()
            columns = list(zip(*rows, strict=True)) or [()] * 7
            return pa.RecordBatch.from_arrays(
                [pa.array(c, id_type if i == 0 else pa.int64()) for i, c in enumerate(columns)],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            id_type = batch.column("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                packer.add(doc_id, encoder.encode(text) + END_OF_DOCUMENT)
                if len(packer.done) >= 4096:
                    yield finished()
        packer.finish()
        if packer.done:
            yield finished()

    return texts.mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    docs = read_texts(spark, data_dir, "documents", "doc_id", "text")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
