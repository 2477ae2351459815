"""SentencePiece encoding and decoding of whole texts.

The models handled here rank their pieces by merge order. Each word starts as
single characters, and the adjacent pair that forms the piece with the best
score is joined until no pair is a piece; the result equals the library's own.
Texts are encoded one by one in Arrow-batched tasks. Words repeat, so their ids
are kept in a cache of bounded size.
"""

from __future__ import annotations

import heapq
import re
from array import array
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.llm.common import append_columns

SPACE = "▁"
#: No piece goes on after a word's end or over a line break, so these parts can be encoded alone.
PART = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+")
CACHE_LIMIT = 300_000


@dataclass
class PieceTable:
    """The pieces of a model: text to (score, id) for ordinary ones, bytes by id for decoding."""

    scores: dict[str, tuple[float, int]]
    byte_ids: list[int]
    written: list[bytes]
    cache: dict[str, tuple[int, ...]] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"cache": {}}

    def encode(self, text: str | None) -> array:
        """Piece ids of a text; null and empty texts have none."""
        ids = array("i")
        if not text:
            return ids
        cache = self.cache
        for part in PART.findall(SPACE + text.replace(" ", SPACE)):
            found = cache.get(part)
            if found is None:
                if len(cache) >= CACHE_LIMIT:
                    cache.clear()
                found = self._segment(part)
                if len(part) < 64:
                    cache[part] = found
            ids.extend(found)
        return ids

    def decode(self, ids: array) -> str:
        """The text of piece ids; a word mark reads back as a space."""
        data = b"".join(map(self.written.__getitem__, ids))
        return data.decode("utf-8", "replace").replace(SPACE, " ")[1:]

    def _segment(self, part: str) -> tuple[int, ...]:
        pieces = self._join_far(part) if len(part) > 100 else self._join_near(list(part))
        ids: list[int] = []
        for piece in pieces:
            known = self.scores.get(piece)
            ids.extend([known[1]] if known else [self.byte_ids[b] for b in piece.encode("utf-8", "replace")])
        return tuple(ids)

    def _join_near(self, parts: list[str]) -> list[str]:
        worst = (float("inf"), 0)
        rank = lambda a, b: (-known[0], 0) if (known := self.scores.get(a + b)) else worst
        ranks = [rank(a, b) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) != worst:
            k = ranks.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            del ranks[k]
            if k:
                ranks[k - 1] = rank(parts[k - 1], parts[k])
            if k < len(ranks):
                ranks[k] = rank(parts[k], parts[k + 1])
        return parts

    def _join_far(self, part: str) -> list[str]:
        """The same joins for very long words, with the open pairs in a heap."""
        parts: list[str | None] = list(part)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[float, int, int, str]] = []

        def offer(a: int, b: int) -> None:
            if a >= 0 and b < len(parts) and (known := self.scores.get(parts[a] + parts[b])):
                heapq.heappush(heap, (-known[0], a, b, parts[a] + parts[b]))

        for k in range(len(parts) - 1):
            offer(k, k + 1)
        while heap:
            _, a, b, joined = heapq.heappop(heap)
            if parts[a] is None or parts[b] is None or after[a] != b or parts[a] + parts[b] != joined:
                continue
            parts[a], parts[b] = joined, None
            after[a] = after[b]
            if after[a] < len(parts):
                before[after[a]] = a
            offer(before[a], a)
            offer(a, after[a])
        return [p for p in parts if p is not None]


def load_pieces(model_path: str) -> PieceTable:
    """Read the piece table (some ten thousand rows) of a SentencePiece merge model."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    scores, byte_ids, written = {}, [0] * 256, []
    for k in range(model.get_piece_size()):
        piece = model.id_to_piece(k)
        if model.is_byte(k):
            byte_ids[int(piece[3:5], 16)] = k
            written.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(k) or model.is_unknown(k):
            written.append(b"")
        else:
            if "\n" in piece or SPACE in piece.lstrip(SPACE):
                raise ValueError(f"piece {piece!r} goes over a word's end; this model needs whole-text encoding")
            scores[piece] = (model.get_score(k), k)
            written.append(piece.encode())
    return PieceTable(scores, byte_ids, written)


def encode_texts(docs: DataFrame, table: PieceTable, text: str = "text") -> DataFrame:
    """Append ``piece_ids``, their number ``n_pieces``, and ``reads_back``: whether they decode to the text.

    A null or empty text has no pieces and reads back as empty. Texts that hold
    the word mark itself read back with a space in its place.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)  # bounded by the model's vocabulary

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        pieces, ids, ends, same = shared.value, array("i"), [0], []
        for value in batch.column(batch.schema.get_field_index(text)).to_pylist():
            own = pieces.encode(value)
            same.append(pieces.decode(own) == (value or ""))
            ids.extend(own)
            ends.append(len(ids))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32) if ids else [], pa.int32()))
        return [lists, pa.array(np.diff(ends), pa.int64()), pa.array(same, pa.bool_())]

    return append_columns(docs, [T.StructField("piece_ids", T.ArrayType(T.IntegerType())), T.StructField("n_pieces", T.LongType()),
                                 T.StructField("reads_back", T.BooleanType())], compute)
