"""Byte-level BPE through sentencepiece, with a model written straight from a rank file.

A rank file lists byte sequences in the order their merges were learned. The same merges are a
sentencepiece BPE model once every byte is mapped to one printable character, every piece
scores minus its rank, and normalisation leaves texts as they are. Piece ids are the ranks.
Texts are cut by the vocabulary's split pattern, each cut piece is encoded on its own, and
decoding maps ids back to their bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from fragledger.llm.runtime import bounded_batches, ship

ship(__name__)

# Split pattern of the 50k byte-level vocabularies.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Cut pieces whose ids a task remembers before it starts afresh; longer ones are not kept.
REMEMBERED, LONGEST_REMEMBERED = 200_000, 64
# One character per byte, none of them a space or a character that sentencepiece treats apart.
BYTE_CHARS = [chr(0x100 + b) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """The byte sequences of a ``.tiktoken`` file, by rank."""
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    ranks = {int(rank): base64.b64decode(token) for token, rank in pairs}
    return [ranks[i] for i in range(len(ranks))]


def mapped(token: bytes) -> str:
    return "".join(map(BYTE_CHARS.__getitem__, token))


def build_model(vocabulary: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the vocabulary's ranks."""
    model = sentencepiece_model_pb2.ModelProto()
    for rank, token in enumerate(vocabulary):
        model.pieces.add(piece=mapped(token), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=model.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model.trainer_spec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(vocabulary)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class Encoder:
    """Encodes texts piece by piece, remembering the ids of frequent pieces."""

    def __init__(self, model: bytes, split: str = SPLIT):
        self.encode = SentencePieceProcessor(model_proto=model).encode
        self.cut = regex.compile(split).findall
        self.known: dict[str, list[int]] = {}

    def ids(self, text: str) -> list[int]:
        cut = self.cut(text)
        fresh = [piece for piece in set(cut) if piece not in self.known]
        if len(self.known) + len(fresh) > REMEMBERED:
            self.known, fresh = {}, list(set(cut))
        found = self.encode([mapped(piece.encode()) for piece in fresh], num_threads=1)
        known = self.known
        known.update(zip(fresh, found))
        out = list(chain.from_iterable(map(known.__getitem__, cut)))
        for piece in fresh:
            if len(piece) > LONGEST_REMEMBERED:
                del known[piece]
        return out


def encode(documents: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
           split: str = SPLIT) -> DataFrame:
    """(key, ids) per row of ``documents``: the token ids of the whole text, in order.

    ``vocabulary`` is the path of a rank file that the driver can read; the model built from it
    travels with the tasks. A null or empty text has no ids. Other columns are ignored.
    """
    bounded_batches(documents.sparkSession)
    model = documents.sparkSession.sparkContext.broadcast(build_model(read_ranks(vocabulary)))

    @F.arrow_udf("array<int>")
    def encoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(model.value, split)
        for column in columns:
            ids = [np.array(encoder.ids(text or ""), np.int32) for text in column.to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))

    return documents.select(F.col(key), encoded(F.coalesce(F.col(text), F.lit(""))).alias("ids"))


def decode(encoded: DataFrame, vocabulary: str, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """``encoded`` with a binary column ``to``: the bytes that the token ids stand for. Null
    ids decode to no bytes; an id outside the vocabulary fails the job."""
    bounded_batches(encoded.sparkSession)
    tokens = encoded.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    @F.arrow_udf("binary")
    def decoded(column: pa.Array) -> pa.Array:
        values, table = column.flatten().to_numpy(zero_copy_only=False), tokens.value
        lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        ends, out, low = np.cumsum(lengths), [], 0
        for high in ends.tolist():
            out.append(b"".join(map(table.__getitem__, values[low:high].tolist())))
            low = high
        return pa.array(out, pa.binary())

    return encoded.withColumn(to, decoded(F.col(ids)))
