"""Find benchmark passages in documents by Wu-Manber search over words.

A passage is a window of 13 consecutive words of a benchmark item, or the whole item if
it has fewer. Windows of one length are searched together: a hash of the last three words
under the search position tells how far it may move without passing an occurrence (mostly
eleven words), windows that end in that hash are selected, and comparing their whole text
confirms an occurrence.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import map_batches, store, words

WINDOW = 13
#: Benchmark text that is searched at a time. A worker's tables take about eight times as much.
BLOCK_BYTES = 32 << 20


class WindowSearch:
    """Wu-Manber tables for all windows of ``length`` words in ``items`` (ID to lists of words).

    Equal windows are kept once, as a place in the items' joined text, so that the tables
    grow by some 40 bytes for each word.
    """

    def __init__(self, length: int, items: list[tuple[str, list[bytes]]]):
        self.length, self.block = length, min(3, length)
        self.names = [name for name, _ in items]
        self.text = b" ".join(b" ".join(found) for _, found in items)
        hashes, sizes = array("I"), array("I")
        for _, found in items:
            hashes.extend(map(crc32, found))
            sizes.extend(map(len, found))
        counts = np.array([len(found) for _, found in items])
        hashes = np.frombuffer(hashes, np.uint32)
        after = np.cumsum(np.frombuffer(sizes, np.uint32).astype(np.int64) + 1)  # where the next word begins
        place = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
        self.mask = (1 << (2 * len(hashes)).bit_length()) - 1

        slots = self._rolling(hashes, self.block) & np.uint64(self.mask)
        shifts = np.full(self.mask + 1, length - self.block + 1, np.uint8)
        whole = place >= self.block - 1
        np.minimum.at(shifts, slots[whole], np.maximum(length - 1 - place[whole], 0).astype(np.uint8))
        self.shifts = shifts.tobytes()

        last = np.flatnonzero(place >= length - 1)  # the last word of each window
        alike = self._rolling(hashes, length)[last]
        order = np.lexsort((alike, slots[last]))
        last, alike = last[order], alike[order]
        begin, end = after[last - length + 1] - np.frombuffer(sizes, np.uint32)[last - length + 1] - 1, after[last] - 1
        new = np.ones(len(last), bool)
        new[1:] = (alike[1:] != alike[:-1]) | (slots[last][1:] != slots[last][:-1])
        for i in np.flatnonzero(~new):
            new[i] = self.text[begin[i] : end[i]] != self.text[begin[i - 1] : end[i - 1]]
        self.begin, self.end = begin[new].astype(np.uint32), end[new].astype(np.uint32)
        self.owners = np.repeat(np.arange(len(items), dtype=np.uint32), counts)[last]
        self.owned = np.append(np.flatnonzero(new), len(last)).astype(np.uint32)
        sizes_of_slots = np.bincount(slots[last][new].astype(np.int64), minlength=self.mask + 1)
        self.buckets = np.append(0, np.cumsum(sizes_of_slots)).astype(np.uint32)

    @staticmethod
    def _rolling(hashes: np.ndarray, n: int) -> np.ndarray:
        """For each word, a hash of the ``n`` words that end there (of fewer at the start)."""
        out = np.zeros(len(hashes), np.uint64)
        for back in range(n - 1, -1, -1):
            out *= np.uint64(31)
            out[back:] += hashes[: len(hashes) - back]
        return out

    def find(self, text: list[bytes]):
        """Start of each occurrence of each window, with the window's number."""
        n, b, shifts, mask, buckets = self.length, self.block, self.shifts, self.mask, self.buckets
        end = n
        while end <= len(text):
            slot = 0
            for word in text[end - b : end]:
                slot = slot * 31 + crc32(word)
            slot &= mask
            if shifts[slot]:
                end += shifts[slot]
                continue
            candidates = range(buckets[slot], buckets[slot + 1])
            here = b" ".join(text[end - n : end]) if candidates else b""
            for window in candidates:
                if self.text[self.begin[window] : self.end[window]] == here:
                    yield end - n, window
            end += 1

    def items(self, windows: set[int]) -> set[str]:
        """IDs of the items that have any of these windows."""
        return {self.names[i] for w in windows for i in self.owners[self.owned[w] : self.owned[w + 1]]}


def searches(items: list[tuple[str, str | None]], window: int = WINDOW) -> list[WindowSearch]:
    """One search for each length of windows that ``items`` (ID and text) have."""
    by_length: dict[int, list] = defaultdict(list)
    for item, text in items:
        found = words(text)
        if found:
            by_length[min(window, len(found))].append((item, found))
    return [WindowSearch(n, found) for n, found in by_length.items()]


def _blocks(benchmark: DataFrame, item_id: str, text: str, block_bytes: int):
    """The benchmark in parts of about ``block_bytes``, so that no part outgrows the driver or a worker."""
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), F.col(text)).toDF("item", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // block_bytes + 1
    for i in range(count):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == i).collect()]


def find_benchmark(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add what each document shares with the benchmark.

    n_words: the document's words; n_hit: those inside an occurrence of a window;
    hits: their spans, as [first, end) pairs of word numbers; items: sorted IDs of the
    items with occurring windows. A null or empty text has no words, an item without
    words no windows, and an item with a null ID counts under the empty string.
    Columns of these names in ``documents`` are replaced; repeated rows are searched and kept
    each. A benchmark of more than ``block_bytes`` is searched in parts, with the documents
    stored in between, so that a worker never holds the tables of two parts.
    """
    found = documents.withColumn("hits", F.expr("cast(array() as array<array<int>>)"))
    found = found.withColumn("items", F.expr("cast(array() as array<string>)"))
    columns = {"n_words": "long", "n_hit": "long", "hits": "array<array<int>>", "items": "array<string>"}
    for i, block in enumerate(_blocks(benchmark, item_id, item_text, block_bytes)):
        if i:
            found = store(found, "benchmark-search")
        # Built once here; each worker loads them once, however many tasks it runs.
        shared = documents.sparkSession.sparkContext.broadcast(searches(block))

        def start(shared=shared):
            tables = shared.value

            def search(batch):
                rows = []
                known = zip(*(batch.column(c).to_pylist() for c in (text, "hits", "items")))
                for document, spans, items in known:
                    document, items = words(document), set(items)
                    for table in tables:
                        windows = set()
                        for at, window in table.find(document):
                            spans.append([at, at + table.length])
                            windows.add(window)
                        items |= table.items(windows)
                    spans = merged(spans)
                    rows.append((len(document), sum(b - a for a, b in spans), spans, sorted(items)))
                return list(zip(*rows)) or [()] * 4

            return search

        found = map_batches(found, columns, start)
    return found


def merged(spans: list[list[int]]) -> list[list[int]]:
    """The union of the spans, in order."""
    out: list[list[int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(b, out[-1][1])
        else:
            out.append([a, b])
    return out


def contaminated() -> Column:
    """Whether a twentieth or more of a document's words are benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def decontaminate(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that are contaminated."""
    return find_benchmark(documents, benchmark).where(~contaminated()).select(
        *[F.col(f"`{c}`") for c in documents.columns]
    )


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Contamination of each document, with a digest of the item IDs that it shares."""
    found = find_benchmark(documents.select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
        "hits",
    )
