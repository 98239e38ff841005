"""Encoding text into SentencePiece ids, and decoding it, with weighted finite-state machines.

Three machines are composed with each text.  The normaliser marks spaces and the start of the
text.  The piece transducer has one weighted arc for every vocabulary piece, and arcs
that spell a character outside the vocabulary in bytes.  The pair acceptor
allows two pieces in a row only if merging would leave them apart.  The shortest path in the
tropical semiring then is the segmentation that byte-pair merging arrives at: for
a vocabulary of this kind weights alone would prefer other, shorter ones.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"
# A run of marked spaces with the word after it, a bare word, or a line break.  No piece crosses these.
PARTS = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
KNOWN_PARTS = 250_000   # remembered by each Python worker, at about 200 bytes each
KNOWN_PAIRS = 200_000
OTHER = 1 << 20   # a character outside the vocabulary has this plus its code point for a number
START = 3 * OTHER   # the number of the empty piece before a part
ROWS = 512   # converted at a time, so that a worker holds few texts and their ids at once


class PieceMachine:
    """The composed machine for one vocabulary file with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.ids: dict[str, int] = {}
        self.score: dict[str, float] = {}
        self.spelled: dict[int, int] = {}
        self.output: list[bytes] = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.spelled[int(piece[3:5], 16)] = i
                self.output.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.output.append(b"")
            else:
                self.ids[piece], self.score[piece] = i, model.get_score(i)
                self.output.append(piece.replace(SPACE, " ").encode())
        self.longest = max(map(len, self.ids))
        self.reach: dict[str, int] = {}   # the longest piece that starts with these three characters
        for piece in self.ids:
            self.reach[piece[:3]] = max(len(piece), self.reach.get(piece[:3], 2))
        self.touching = {p[k:k + 2] for p in self.ids for k in range(len(p) - 1)}
        self.pairs: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """Join the best-scored neighbours, leftmost first, until no two form a piece."""
        parts, score = list(text), self.score
        while True:
            best, at = -np.inf, -1
            for k in range(len(parts) - 1):
                found = score.get(parts[k] + parts[k + 1])
                if found is not None and found > best:
                    best, at = found, k
            if at < 0:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def follows(self, pair: int, left: str, right: str) -> bool:
        """Add an arc to the pair acceptor, which is built as texts need it; the start of a part is an empty left piece."""
        if len(self.pairs) > KNOWN_PAIRS:
            self.pairs.clear()
        found = self.pairs[pair] = self.merged(left + right) == ([left, right] if left else [right])
        return found

    def shortest_path(self, text: str) -> list[int]:
        """Numbers of the pieces of one part: their ids, or ``OTHER`` and more for characters outside the vocabulary.

        A state of the composed machine is a position and the piece that ends there.  The acceptor leaves
        exactly one path to the end, so the first complete path is the shortest one, and its cost
        need not be compared with others.  Long pieces are tried first; dead states are not tried again.
        """
        ids, pairs, reach, n = self.ids, self.pairs, self.reach, len(text)
        path: list[int] = []
        pieces = [""]
        dead: set[tuple[int, str]] = set()
        at, last, before = 0, "", START
        to = min(n, reach.get(text[:3], 2))
        while at < n:
            while to > at:
                piece = text[at:to]
                number = ids.get(piece)
                if number is None and to == at + 1:
                    number = OTHER + ord(piece)
                if number is not None:
                    pair = before << 22 | number
                    fits = pairs.get(pair)
                    if fits is None:
                        fits = self.follows(pair, last, piece)
                    if fits and not (dead and (to, piece) in dead):
                        break
                to -= 1
            else:
                dead.add((at, last))
                pieces.pop()
                path.pop()
                to = at - 1
                at -= len(last)
                last, before = pieces[-1], path[-1] if path else START
                continue
            path.append(number)
            pieces.append(piece)
            at, last, before = to, piece, number
            to = min(n, at + reach.get(text[at:at + 3], 2))
        return path

    def part(self, text: str) -> bytes:
        """Ids of a part that no piece crosses, as little-endian 32-bit numbers."""
        cuts = [0, len(text)]
        if len(text) > self.longest:   # no piece holds the two characters around a cut
            cuts[1:1] = [k for k in range(1, len(text)) if text[k - 1:k + 1] not in self.touching]
        numbers = [i for a, b in zip(cuts, cuts[1:]) for i in self.shortest_path(text[a:b])]
        if max(numbers) >= OTHER:
            numbers = [i for n in numbers for i in ([n] if n < OTHER else [self.spelled[c] for c in chr(n - OTHER).encode()])]
        return array("I", numbers).tobytes()

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if "  " in text or SPACE in text or text[0] == " ":
            parts = PARTS.findall(SPACE + text.replace(" ", SPACE))
        else:
            parts = (SPACE + text.replace(" ", " " + SPACE).replace("\n", " \n ")).split(" ")
        known = self.known
        for p in parts:
            if p not in known:
                if len(known) > KNOWN_PARTS:
                    known.clear()
                    return self.encode(text)
                known[p] = self.part(p) if p else b""
        return b"".join(map(known.__getitem__, parts))

    def decode(self, ids: np.ndarray) -> str:
        out = b"".join(map(self.output.__getitem__, ids.tolist()))
        return out.decode(errors="replace").removeprefix(" ")


@lru_cache(maxsize=1)
def piece_machine(path: str) -> PieceMachine:
    """One machine for all tasks of a Python worker."""
    return PieceMachine(path)


def _replace(docs: DataFrame, old: str, new: T.StructField, convert) -> DataFrame:
    """Put the column ``new`` in place of ``old``; all other columns pass through."""
    keep = [f for f in docs.schema.fields if f.name not in (old, new.name)]

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in found:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                columns = [batch[f.name] for f in keep] + [convert(batch[old])]
                yield pa.RecordBatch.from_arrays(columns, [*[f.name for f in keep], new.name])

    return docs.select(*[F.col(f"`{f.name}`") for f in keep], old).mapInArrow(batches, T.StructType([*keep, new]))


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with the column ids (array of int) in place of text.

    A null or empty text has no ids.  An existing column ids is replaced, every other one stays;
    repeated rows are encoded alike, and an empty table stays empty.
    """
    def convert(texts: pa.Array) -> pa.Array:
        machine = piece_machine(model_path)
        ids = [machine.encode(t or "") for t in texts.to_pylist()]
        ends = np.cumsum([0, *[len(x) // 4 for x in ids]])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))

    return _replace(docs, "text", T.StructField("ids", T.ArrayType(T.IntegerType())), convert)


def decode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with the column text in place of ids; null ids give an empty text."""
    def convert(ids: pa.Array) -> pa.Array:
        machine = piece_machine(model_path)
        return pa.array([machine.decode(np.asarray(x.values)) if x.is_valid else "" for x in ids], pa.string())

    return _replace(docs, "ids", T.StructField("text", T.StringType()), convert)
