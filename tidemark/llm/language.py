"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A trigram's vector is the product of its
letters' vectors, rotated by their place in it; a document's is the sum over its trigrams;
a language's prototype is the sum over its documents, each scaled to length one. A text
gets the language whose prototype has the largest cosine with its vector.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import crc_share, map_batches

DIMENSIONS = 1024
#: Each prototype is learnt from about so many of its language's documents, or from all if there are fewer.
TRAINING_DOCUMENTS = 20_000
#: Other letters than the first 255 of Unicode share symbols with those.
SYMBOLS = 256
#: Trigrams whose vectors are made at a time.
_SLICE = 4096


@cache
def _symbols() -> np.ndarray:
    """Symbol of each code point: 0 for all but letters, the same for both cases."""
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    for point in range(sys.maxunicode + 1):
        if (c := chr(point)).isalpha():
            table[point] = ord(c.lower()[0]) % (SYMBOLS - 1) + 1
    return table


@cache
def _letters() -> np.ndarray:
    """The letters' vectors for each of the three places in a trigram."""
    base = np.random.default_rng(7).integers(0, 2, (SYMBOLS, DIMENSIONS), np.int8) * 2 - 1
    return np.stack([np.roll(base, place, axis=1) for place in range(3)])


def profile(text: str | None) -> np.ndarray | None:
    """The text's vector, scaled to length one; None without a letter."""
    points = np.frombuffer((text or "").encode("utf-32-le"), np.uint32)
    found = _symbols()[points]
    if not found.any():
        return None
    found = np.r_[np.uint8(0), found, np.uint8(0)].astype(np.int32)
    found = found[np.r_[True, (found[1:] > 0) | (found[:-1] > 0)]]  # one gap between words
    grams, counts = np.unique(found[:-2] << 16 | found[1:-1] << 8 | found[2:], return_counts=True)
    letters, total = _letters(), np.zeros(DIMENSIONS, np.float32)
    for i in range(0, len(grams), _SLICE):
        g = grams[i : i + _SLICE]
        bound = letters[0][g >> 16] * letters[1][g >> 8 & 255] * letters[2][g & 255]
        total += counts[i : i + _SLICE].astype(np.float32) @ bound.astype(np.float32)
    length = np.linalg.norm(total)
    return total / length if length else total


def learn(documents: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> dict[str, np.ndarray]:
    """Prototype of each language of ``documents``; rows without a language or letters teach nothing.

    Of a language with more than TRAINING_DOCUMENTS, a share is chosen by a hash of key
    and text, so that neither copies of a text nor rows that share a key go together.
    """
    labelled = documents.where(F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.hash(key, text).alias("draw"))
    frequent = labelled.groupBy("lang").count().where(F.col("count") > TRAINING_DOCUMENTS)
    chosen = F.col("draw") + (1 << 31) < F.lit(TRAINING_DOCUMENTS) / F.col("count") * (1 << 32)
    labelled = labelled.join(F.broadcast(frequent), "lang", "left").where(F.col("count").isNull() | chosen).select("text", "lang")

    def sums(batches):
        import pyarrow as pa

        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for t, name in zip(*(batch.column(i).to_pylist() for i in range(2))):
                if (vector := profile(t)) is not None:
                    total[name] = total.get(name, 0) + vector
        names = [n for n in total for _ in range(DIMENSIONS)]
        places = np.tile(np.arange(DIMENSIONS), len(total))
        values = np.concatenate(list(total.values()) or [np.zeros(0)]).astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(names, "string"), pa.array(places), pa.array(values)], names=["lang", "place", "value"])

    added = labelled.mapInArrow(sums, "lang string, place long, value double").groupBy("lang", "place").agg(F.sum("value").alias("value"))
    prototypes: dict[str, np.ndarray] = {}
    for row in added.collect():  # languages times dimensions
        prototypes.setdefault(row["lang"], np.zeros(DIMENSIONS, np.float32))[row["place"]] = row["value"]
    return {name: v / (np.linalg.norm(v) or 1) for name, v in prototypes.items()}


def identify(documents: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Add lang_pred and score, the cosine with that language's prototype (0 at least).

    A text that is null or has no letter, and any text where no language was learnt, is
    ``und`` with score 0. Of equal cosines the first language by name wins. Columns of
    these names are replaced.
    """
    names = sorted(prototypes)
    table = np.stack([prototypes[n] for n in names]) if names else None

    def start():
        def compute(batch):
            langs, scores = [], []
            for t in batch.column(text).to_pylist():
                vector = profile(t) if names else None
                if vector is None:
                    langs.append("und")
                    scores.append(0.0)
                    continue
                cosines = table @ vector
                best = int(np.argmax(cosines))
                langs.append(names[best])
                scores.append(float(np.clip(cosines[best], 0, 1)))
            return langs, scores

        return compute

    return map_batches(documents, {"lang_pred": "string", "score": "double"}, start)


def predicted_languages(documents: DataFrame) -> DataFrame:
    """Language of every document, learnt from three quarters of them; held_out marks the rest."""
    held_out = crc_share(F.col("doc_id"), 4) == 2
    prototypes = learn(documents.where(~held_out))
    found = identify(documents.select("doc_id", "text"), prototypes)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
