"""Pack tokenised documents into training sequences of limited length.

A sequence has three limits: tokens, segments (pieces of documents) and tokens that bear
loss. Full-length pieces of long documents fill sequences by themselves. The rest waits
in a pool, from which the open sequence takes the piece that fits and has the largest dot
product with what is left of its three limits, each as a share of the whole limit.

Every task packs its own documents, so nothing is shuffled; at most one sequence a task
stays short.
"""

from __future__ import annotations

import base64
import json
import os
import re
import struct
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import slices

SEQUENCE = 1024
#: Pieces that wait for a sequence.
POOL = 1024
#: Bytes of tokenised chunks that a worker remembers, not counting what Python adds to each.
CACHE = 4 << 20
#: How the byte-level tokenizer splits text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder(dict):
    """Token IDs of texts as little-endian 32-bit numbers, for a byte-level BPE of the tokenizers library.

    That splits text before each space that a visible character follows, so the parts
    between single spaces are encoded by themselves and remembered. Where a text spells out
    a special token, it has that token's ID, as in that library.
    """

    # a space within white space belongs to a longer run that mustn't be split
    _inner_space = re.compile(r"\s (?=\s)")

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        byte = {c: b for b, c in _byte_characters().items()}
        special = {t["content"] for t in model["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.special = {t["content"]: struct.pack("<I", t["id"]) for t in model["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.marks = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if special else None
        self.size = 1 + max([*ranks.values(), *(t["id"] for t in model["added_tokens"])])
        self.kept = 0

    def _whole(self, text: str) -> bytes:
        ids = self.encoding.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, part: str) -> bytes:
        made = self._whole(" " + part)
        self.kept += len(part) + len(made)
        if self.kept > CACHE:
            self.clear()
            self.kept = 0
        self[part] = made
        return made

    def encode(self, text: str) -> bytes:
        if self.marks and len(parts := self.marks.split(text)) > 1:
            return b"".join(self.special.get(p) or self._ordinary(p) for p in parts if p)
        return self._ordinary(text)

    def _ordinary(self, text: str) -> bytes:
        if self._inner_space.search(text):
            return self._whole(text)
        first, *rest = text.split(" ")
        return self._whole(first) + b"".join(map(self.__getitem__, rest))


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte in the vocabulary: itself if printable, else one from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


@cache
def encoder(path: str) -> Encoder:
    """One encoder for each worker process."""
    return Encoder(path)


class Packer:
    """Fills sequences from a pool of pieces.

    Pieces are cut where that fills a sequence; the loss-bearing tokens of a piece are
    its last ones. At the end, what is left fills sequences of powers of two, which
    need no padding. Without ``cut``, only pieces over a limit are cut.
    """

    def __init__(self, limits: tuple[int, int, int], cut: bool = True):
        self.limits, self.cut = np.array(limits), cut
        self.most = min(limits[0], limits[2])  # tokens in a piece, all of which may bear loss
        self.sizes = np.zeros((0, 3), np.int64)  # of the pieces in the pool, in the limits' order
        self.pool: list[tuple[object, int]] = []
        self.new: list[tuple[object, int, int, int]] = []
        self.sequence = 0

    def add(self, document, tokens: int, loss: int):
        """Yield (document, start, length, sequence, offset) for all that finds its place now."""
        start = 0
        while tokens - start > self.most:
            if self.most == self.limits[0]:
                yield document, start, self.most, self.sequence, 0
                self.sequence += 1
            else:
                self.new.append((document, start, self.most, self._loss(tokens - start, loss, self.most)))
            start += self.most
        self.new.append((document, start, tokens - start, min(loss, tokens - start)))
        if len(self.new) >= POOL:
            yield from self.fill(POOL)

    @staticmethod
    def _loss(tokens: int, loss: int, head: int) -> int:
        return max(0, head - (tokens - min(loss, tokens)))

    def fill(self, keep: int = 0):
        """Fill sequences until ``keep`` pieces at most are left in the pool."""
        self.pool += [(document, start) for document, start, _, _ in self.new]
        self.sizes = np.concatenate([self.sizes, np.array([(n, 1, loss) for *_, n, loss in self.new]).reshape(-1, 3)])
        self.new = []
        while len(self.pool) > keep:
            left = self.limits.copy()
            if not keep and self.cut:
                left[0] = min(left[0], 1 << (int(self.sizes[:, 0].sum()).bit_length() - 1))
            offset = 0
            while left[0] and left[1] and self.pool:
                match = (self.sizes / self.limits) @ (left / self.limits)
                fits = (self.sizes <= left).all(1)
                whole = bool(fits.any())
                if not whole and not self.cut:
                    break
                i = int(np.argmax(np.where(fits, match, -1) if whole else match))
                (document, start), (tokens, _, loss) = self.pool[i], self.sizes[i].tolist()
                length = tokens if whole else int(min(left[0], tokens, tokens - loss + left[2]))
                if not length:
                    break
                used = loss if whole else self._loss(tokens, loss, length)
                yield document, start, length, self.sequence, offset
                left -= (length, 1, used)
                offset += length
                if length < tokens:
                    self.pool[i] = (document, start + length)
                    self.sizes[i] = (tokens - length, 1, loss - used)
                else:
                    self.pool[i] = self.pool[-1]
                    self.sizes[i] = self.sizes[-1]
                    self.pool.pop()
                    self.sizes = self.sizes[:-1]
            self.sequence += 1


def pack(
    documents: DataFrame,
    tokenizer: str,
    key: str = "doc_id",
    text: str = "text",
    loss: str | None = None,
    end: int = 0,
    limits: tuple[int, int, int] = (SEQUENCE, 128, SEQUENCE),
    cut: bool = True,
) -> DataFrame:
    """Pieces of all documents, each with its place in a training sequence.

    ``tokenizer``: path of a tokenizer file, on every executor. The ID ``end`` closes
    every document, so a null or empty text has one token. ``loss`` names a column with
    the number of last tokens that bear loss; without it or where it is null, all do.
    ``limits``: tokens, segments and loss-bearing tokens of a sequence.

    Columns: key; start and length of the piece in its document's tokens; ids, as
    little-endian unsigned 32-bit numbers; doc_tokens; sequence_id and offset there.
    A repeated row is packed as often as it comes.
    """
    bearing = F.col(loss).cast("long") if loss else F.lit(None).cast("long")
    columns = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), bearing.alias("loss"))
    kind = documents.select(key).schema[0].dataType.simpleString()
    schema = f"`{key}` {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    names = [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    closing = end.to_bytes(4, "little")

    def run(batches):
        encode, packer = encoder(tokenizer).encode, Packer(limits, cut)
        first = TaskContext.get().partitionId() << 40
        key_type = None

        def rows(placed):
            made = [
                (k, start, n, ids[4 * start : 4 * (start + n)], len(ids) // 4, first + sequence, offset)
                for (k, ids), start, n, sequence, offset in placed
            ]
            kinds = [key_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = list(zip(*made)) or [()] * 7
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)

        for batch in (part for whole in batches for part in slices(whole)):
            key_type = batch.schema.field(0).type
            placed = []
            for k, t, n in zip(*(batch.column(i).to_pylist() for i in range(3))):
                ids = (encode(t) if t else b"") + closing
                tokens = len(ids) // 4
                placed += packer.add((k, ids), tokens, tokens if n is None else max(0, n))
            yield rows(placed)
        if key_type is not None:
            yield rows(packer.fill())

    return columns.mapInArrow(run, schema)


def packed_pieces(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Place of every piece, with a checksum of its IDs."""
    return pack(documents, tokenizer).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
