"""Token ids of a corpus in compressed files, in document order.

File format: Parquet, one row per segment of whole documents.  The ids of a segment are cut
into blocks of ``BLOCK_IDS``; each block is transposed into its four byte planes, so that the
rarely changing high bytes lie together, and every plane is compressed with zstandard.
A segment's row also holds the chunk index: ids per block, and the id and length of every
document.  Spark's writer commits the files, so lost executors leave no partial ones.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwatch.llm.near_duplicates import chunks

BLOCK_IDS = 65_536
SEGMENT_IDS = 1_048_576
PLANES = 4
SEGMENTS = ("part int, first bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
            "block_ids array<int>, planes array<binary>")
KNOWN_WORDS = 1_000_000   # words remembered by each Python worker
JOINED_WORDS = 64         # new words given to the tokenizer in one text
PUNCTUATION = punctuation.encode()


class WordEncoder:
    """Encodes texts word by word with a tokenizer that never joins words.

    White space only separates words for such a tokenizer, so ids of a word do not depend on
    its neighbours and can be remembered.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.marks = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}
        vocabulary, suffix = self.tokenizer.get_vocab(), getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix and all(letter + suffix in vocabulary for letter in ByteLevel.alphabet()):
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield array("I", found.ids).tobytes()

    def _encode_joined(self, words: list[str]) -> Iterator[bytes]:
        """Ids of words of letters, many in one text, which takes the tokenizer less time.

        Each leaves one token that ends a word.  Where there are more, letters were normalised into something else,
        and where there are none, the vocabulary does not mark ends; such words are encoded one by one.
        """
        groups = [words[i:i + JOINED_WORDS] for i in range(0, len(words), JOINED_WORDS)]
        for group, ids in zip(groups, self._encode([" ".join(g) for g in groups])):
            ends = (np.flatnonzero(self.ends_word[np.frombuffer(ids, np.uint32)]) + 1) * PLANES
            if len(ends) == len(group):
                yield from (ids[a:b] for a, b in pairwise([0, *ends.tolist()]))
            else:
                yield from self._encode(group)

    def learn(self, words: set[bytes]) -> None:
        """Encode the words not met before.

        Closing punctuation has tokens of its own after ASCII letters and digits, unless it belongs to a
        mark such as <|endoftext|>, which is one token.
        """
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = words.difference(self.known)
        folded = b" ".join(new).lower()
        marks = [m for m in self.marks if m in folded]
        marked = {w for w in new if any(m in w.lower() for m in marks)} if marks else set()
        cut = {w: (core, w[len(core):]) for w in new - marked
               if len(core := w.rstrip(PUNCTUATION)) < len(w) and core[-1:].isalnum()}
        pieces = new.difference(cut).union(*cut.values()).difference(self.known)
        letters = [p for p in pieces - marked if p.decode().isalpha()]
        others = list(pieces.difference(letters))
        self.known.update(zip(letters, self._encode_joined([p.decode() for p in letters])))
        self.known.update(zip(others, self._encode([p.decode() for p in others])))
        for w, (core, rest) in cut.items():
            self.known[w] = self.known[core] + self.known[rest]

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """32-bit ids of each text; null counts as empty."""
        for some in chunks(texts):
            words = [t.split() for t in some]
            self.learn(set().union(*words))
            for w in words:
                yield b"".join(map(self.known.__getitem__, w))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker.

    Spark runs a task on every core, so threads of the tokenizer would only wait for each other.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path)


def pack(ids: bytes) -> tuple[list[int], list[bytes]]:
    """Ids per block, and four compressed byte planes for each block."""
    squeeze = zstandard.ZstdCompressor(level=3).compress
    values = np.frombuffer(ids, np.uint8).reshape(-1, PLANES)
    blocks = [values[i:i + BLOCK_IDS] for i in range(0, len(values), BLOCK_IDS)]
    return [len(b) for b in blocks], [squeeze(b[:, k].tobytes()) for b in blocks for k in range(PLANES)]


def unpack(block_ids: list[int], planes: list[bytes]) -> bytes:
    """The ids that ``pack`` was given."""
    expand, out = zstandard.ZstdDecompressor().decompress, []
    for i, n in enumerate(block_ids):
        block = np.empty((n, PLANES), np.uint8)
        for k in range(PLANES):
            block[:, k] = np.frombuffer(expand(planes[i * PLANES + k]), np.uint8)
        out.append(block.tobytes())
    return b"".join(out)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every text of ``docs`` (doc_id, text), append ``end_id``, and write the files to ``path``.

    Documents are ordered by doc_id, null first; rows that repeat an id follow each other in no set
    order.  A null text counts as empty and leaves only the end id.  Other columns are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = word_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        texts: list[bytes] = []

        def segment() -> pa.RecordBatch:
            ids = b"".join(texts)
            block_ids, planes = pack(ids)
            row = [part, first, len(ids) // PLANES, doc_ids, [len(t) // PLANES for t in texts], block_ids, planes]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                     pa.list_(pa.int32()), pa.list_(pa.binary())]
            names = [c.split()[0] for c in SEGMENTS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

        held = 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                held += len(ids) // PLANES + 1
                if held >= SEGMENT_IDS:
                    yield segment()
                    first, held, doc_ids, texts = first + held, 0, [], []
        if texts:
            yield segment()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(segments, SEGMENTS).write.option("compression", "uncompressed").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: doc_id, start (ids of all documents before it), ids as bytes.

    The ids are little-endian 32-bit numbers and include the end id.
    """
    files = spark.read.schema(SEGMENTS).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1).to_pylist()[0]
                ids = unpack(one["block_ids"], one["planes"])
                ends = np.cumsum(one["lengths"])
                starts = ends - one["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([one["part"]] * len(ends), pa.int32()), pa.array(one["doc_ids"], pa.int64()),
                     pa.array(starts + one["first"], pa.int64()),
                     pa.array([ids[a * PLANES:b * PLANES] for a, b in zip(starts, ends)], pa.binary())],
                    ["part", "doc_id", "at", "ids"])

    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    return (files.mapInArrow(documents, "part int, doc_id bigint, at bigint, ids binary")
            .join(F.broadcast(bases), "part")   # one row per written partition
            .select("doc_id", (F.col("base") + F.col("at")).alias("start"), "ids"))
