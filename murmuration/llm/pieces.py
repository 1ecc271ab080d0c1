"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The transducer reads normalised text and writes piece ids. It has an arc for every piece
and, for characters in no piece, arcs for their bytes. Composed with a text it is a lattice
from the text's start to its end, and the encoding is the cheapest path. For a unigram
model an arc costs the piece's negative log-probability. For a byte-pair model two pieces
may follow each other only if merging their joined text gives them back, which leaves a
single path: the one that merging the whole text would give.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType
from sentencepiece import sentencepiece_model_pb2

from .batches import map_column
from .tables import read_table, replace_columns

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
_MEMORY = 300_000  # remembered words per Python worker, each of at most 64 characters
_PAIRS = 200_000  # remembered pairs of pieces


class Transducer:
    """The compiled normaliser, pieces and byte fallback of one model."""

    def __init__(self, model: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kind = proto.SentencePiece.Type
        self.normalise = sentencepiece.SentencePieceProcessor(model_proto=model).normalize
        self.names = [p.piece for p in proto.pieces]
        usable = (kind.NORMAL, kind.USER_DEFINED)
        self.pieces = {p.piece: (i, -p.score) for i, p in enumerate(proto.pieces) if p.type in usable}
        self.codes = {p: array("i", [i]).tobytes() for p, (i, _) in self.pieces.items()}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == kind.BYTE}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.unknown = next((i for i, p in enumerate(proto.pieces) if p.type == kind.UNKNOWN), 0)
        self.silent = {i for i, p in enumerate(proto.pieces) if p.type == kind.CONTROL}
        self.merges = proto.trainer_spec.model_type == proto.trainer_spec.BPE
        self.prefixed = proto.normalizer_spec.add_dummy_prefix
        # All beginnings of pieces as a tree of characters; "" holds the piece that ends at a branch.
        self.beginnings: dict = {}
        for piece in self.pieces:
            branch = self.beginnings
            for char in piece:
                branch = branch.setdefault(char, {})
            branch[""] = piece
        self.longest = max(map(len, self.pieces), default=1)
        # No piece crosses these places, so each part has its own path, which can be remembered.
        inner_space = any(SPACE in p.lstrip(SPACE) for p in self.pieces)
        line = "" if any("\n" in p for p in self.pieces) else "\n"
        self.parts = re.compile(".+" if inner_space else f"[{SPACE}]*[^{SPACE}{line}]+|[{SPACE}]+|\n+", re.DOTALL)
        self.path = lru_cache(maxsize=_MEMORY)(self._path)
        self.halves: dict[str, tuple[str, str] | None] = {}
        # The same pieces meet again and again in new words.
        self.may_follow = lru_cache(maxsize=_PAIRS)(self._may_follow)
        # What each id stands for in a text, as UTF-8, since a character may be spread over byte pieces.
        self.texts = [b"" if i in self.silent else bytes([self.byte_of[i]]) if i in self.byte_of else p.encode() for i, p in enumerate(self.names)]

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two parts whose merge completes ``piece``; None for a character or if merging never gives it."""
        if piece not in self.halves:
            parts, last = list(piece), None
            while len(parts) > 1:
                joined = [(self.pieces[a + b][1], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.pieces]
                if not joined:
                    last = None
                    break
                i = min(joined)[1]
                last = parts[i], parts[i + 1]
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self.halves[piece] = last
        return self.halves[piece]

    def _may_follow(self, left: str, right: str) -> bool:
        """Whether merging the joined text of two pieces gives both back.

        The merges that built the pieces are undone from the last to the first. Before each
        was done, the parts at the border lay side by side; if they form a piece that was
        due earlier, they would have been merged across the border.
        """
        due, on_right = float("inf"), False
        while True:
            across = self.pieces.get(left + right)
            if across and (across[1] < due or (across[1] == due and on_right)):
                return False
            of_left, of_right = self._halves(left), self._halves(right)
            if (len(left) > 1 and not of_left) or (len(right) > 1 and not of_right):
                return False
            if of_left and (not of_right or self.pieces[left][1] > self.pieces[right][1]):
                due, on_right, left = self.pieces[left][1], False, of_left[1]
            elif of_right:
                due, on_right, right = self.pieces[right][1], True, of_right[0]
            else:
                return True

    def _arcs(self, text: str, start: int) -> list[str]:
        """The character at ``start`` and the pieces that begin there, shortest first."""
        arcs = [text[start]]
        branch = self.beginnings.get(text[start])
        if branch:
            for char in text[start + 1 : start + self.longest]:
                branch = branch.get(char)
                if branch is None:
                    break
                if "" in branch:
                    arcs.append(branch[""])
        return arcs

    def _only_path(self, text: str) -> list[str]:
        """The one path of a byte-pair model, searched depth first with the longest arcs first.

        Only one path leads to each place, so a place that can't be left is never tried again.
        """
        may_follow, size = self.may_follow, len(text)
        path, left, closed = [""], [self._arcs(text, 0)], set()
        at, last = 0, ""
        while at < size:
            arcs = left[-1]
            while arcs:
                arc = arcs.pop()
                after = at + len(arc)
                if after not in closed and (not at or may_follow(last, arc)):
                    path.append(arc)
                    at, last = after, arc
                    if at < size:
                        left.append(self._arcs(text, at))
                    break
            else:
                closed.add(at)
                left.pop()
                at -= len(path.pop())
                last = path[-1]
        return path[1:]

    def _cheapest_path(self, text: str) -> list[str]:
        """The path with the least total cost; a character in no piece costs nothing."""
        # For each place: cost of the best path to it, and where its last arc began.
        best: list[tuple[float, int] | None] = [(0.0, 0)] + [None] * len(text)
        for i in range(len(text)):
            if best[i] is None:
                continue
            for arc in self._arcs(text, i):
                if arc not in self.pieces or best[i + len(arc)] is None or best[i][0] + self.pieces[arc][1] < best[i + len(arc)][0]:
                    best[i + len(arc)] = (best[i][0] + self.pieces.get(arc, (0, 0.0))[1], i)
        path, end = [], len(text)
        while end:
            path.append(text[best[end][1] : end])
            end = best[end][1]
        return path[::-1]

    def _path(self, text: str) -> bytes:
        """The ids along the best path through the lattice of ``text``, as 32-bit numbers."""
        arcs = self._only_path(text) if self.merges else self._cheapest_path(text)
        return b"".join([self.codes.get(arc) or self._fallback(arc) for arc in arcs])

    def _fallback(self, char: str) -> bytes:
        """The ids of a character in no piece."""
        return array("i", [self.bytes.get(b, self.unknown) for b in char.encode()] if self.bytes else [self.unknown]).tobytes()

    def encode(self, text: str) -> list[int]:
        return self.encode_compact(text).tolist()

    def encode_compact(self, text: str) -> array:
        """The ids of ``text`` as 32-bit numbers."""
        path = self.path
        parts = self.parts.findall(self.normalise(text))
        return array("i", b"".join([path(part) if len(part) <= 64 else self._path(part) for part in parts]))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``: the transducer read backwards."""
        text = b"".join([self.texts[i] for i in ids]).decode("utf-8", "replace")
        text = text.replace(SPACE, " ")
        return text[1:] if self.prefixed and text.startswith(" ") else text


@lru_cache(maxsize=2)
def compiled(model: bytes) -> Transducer:
    """The model's transducer, compiled once per process."""
    return Transducer(model)


def _model(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``docs`` with ``ids``, the pieces of ``text``; a NULL text has NULL ids, an empty one none.

    The model file is read where the job is started and travels to the executors with the
    function. ``model_path`` defaults to the model in the folder TOKENIZER_DIR names.
    """
    model = docs.sparkSession.sparkContext.broadcast(_model(model_path))

    def encoder() -> Callable[[str], np.ndarray]:
        fst = compiled(model.value)
        return lambda text: np.array(fst.encode_compact(text), np.int32)

    return map_column(replace_columns(docs, ["ids"]), "text", "ids", ArrayType(IntegerType()), encoder)


def decode_ids(rows: DataFrame, model_path: str | None = None) -> DataFrame:
    """``rows`` with ``decoded``, the text of ``ids``; NULL ids give a NULL text."""
    model = rows.sparkSession.sparkContext.broadcast(_model(model_path))
    return map_column(replace_columns(rows, ["decoded"]), "ids", "decoded", StringType(), lambda: compiled(model.value).decode)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The piece ids of every document, and whether decoding them gives the text back."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return decode_ids(encode_texts(docs)).select(
        "doc_id", F.size("ids").alias("n_ids"), "ids", F.col("decoded").eqNullSafe(F.col("text")).alias("restored")
    )
