"""Token counts of whole texts, huge ones included.

A huge text is encoded in overlapping chunks.  Two neighbouring chunks are
spliced at a white-space character inside their overlap, and only where both
encodings agree, token by token, on everything between the first white space
of the overlap and that point.  This word vocabulary never joins characters
across white space, so such a point is a true token boundary of the whole
text.  If an overlap has no such point it is widened, at last to the whole
chunk, and then the chunk itself grows.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from tripmart.llm.encoders import PieceCache, read_vocabulary
from tripmart.llm.tables import id_and_text, read_texts

VOCABULARY = "word_bpe_49k.json"
_SPACE = re.compile("[ \n]")


def _tokens_between(encoding: Encoding, base: int, start: int, stop: int) -> list[tuple[int, int, int]]:
    """(begin, end, id) of the tokens in ``[start, stop)``; offsets count from the whole text."""
    return [(a + base, b + base, i) for (a, b), i in zip(encoding.offsets, encoding.ids, strict=True)
            if start <= a + base and b + base <= stop]


def count_spliced(text: str, tokenizer: Tokenizer, chunk: int = 50_000, overlap: int = 1_000) -> int:
    """Number of tokens of ``text``, encoded in chunks of about ``chunk`` characters."""
    def encode(a: int, b: int) -> Encoding:
        return tokenizer.encode(text[a:b], add_special_tokens=False)

    total, counted, base, end = 0, 0, 0, chunk
    left = encode(base, end)
    while end < len(text):
        width, point = overlap, None
        while point is None and width < end - counted:
            start = end - width
            right = encode(start, start + max(chunk, 2 * width))
            spaces = [m.start() for m in _SPACE.finditer(text, start, end)]
            if len(spaces) > 1 and (_tokens_between(left, base, spaces[0], spaces[-1])
                                    == _tokens_between(right, start, spaces[0], spaces[-1])):
                point = spaces[-1]
            else:
                width *= 2
        if point is None:  # no common boundary since the last one: take in more text
            end += end - base
            left = encode(base, end)
            continue
        total += len(_tokens_between(left, base, counted, point))
        counted, base, end, left = point, start, start + max(chunk, 2 * width), right
    return total + len(_tokens_between(left, base, counted, len(text)))


class TokenCounter:
    """Counts tokens: huge texts by overlapping chunks, others by remembered words."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = PieceCache(lambda word: len(self.tokenizer.encode(word, add_special_tokens=False).ids))

    def count(self, text: str, chunk: int, overlap: int) -> int:
        if len(text) > chunk:
            return count_spliced(text, self.tokenizer, chunk, overlap)
        return sum(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def _counter(vocabulary: str) -> TokenCounter:
    return TokenCounter(vocabulary)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048,
                 chunk: int = 50_000, overlap: int = 1_000) -> DataFrame:
    """Tokens of each text of ``docs`` (``doc_id``, ``text``) under a word vocabulary.

    One row for each input row, repeated ones too: ``doc_id``, ``n_bytes``
    (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).  A
    NULL text counts as empty and has no tokens.  No special tokens are
    added; their strings inside a text are encoded as the library does by
    default.  Rows are independent, so nothing is shuffled.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary.value)
        for batch in batches:
            n = [counter.count(text, chunk, overlap) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(n, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    texts = id_and_text(docs).withColumn("n_bytes", F.octet_length("text").cast("long"))
    counted = texts.mapInArrow(count, f"doc_id {dict(texts.dtypes)['doc_id']}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents."""
    docs = read_texts(spark, data_dir, "documents", "doc_id", "text")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
