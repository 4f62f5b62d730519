"""The best documents for each query text, ranked by the words they share.

Documents are split into blocks. In a block, each word of the queries has a
posting list of the documents that hold it, with the word's impact on their
score, and range-maximum tables over these lists. The largest impact of each
word within a range of documents is then known at once, and the sum of them
bounds every score in the range. A search takes the range with the highest
bound, scores the document where the most important word peaks, and goes on
with the ranges on both sides of it. It ends when no range can beat the
documents already found. Short ranges are scored whole.

Words are maximal runs of letters, digits and non-ASCII characters; only A-Z
are lower-cased. They are compared by 64-bit hashes.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from concord.llm.components import stored
from concord.llm.words import ALPHANUMERIC, row_chunks, text_bytes, word_hashes

BEST = 50
#: Query words searched at once. More queries are searched in several passes over the documents.
PASS_WORDS = 500_000
#: A block of documents ends at either number.
BLOCK_DOCUMENTS = 8192
BLOCK_POSTINGS = 1_000_000
#: Ranges up to this many documents are scored whole.
SHORT = 256


def item_words(items: DataFrame, item_id: str = "item_id") -> DataFrame:
    """The distinct word hashes of each item: item_id, words. Texts under one id are one item."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, at = word_hashes(*text_bytes(batch["text"]), ALPHANUMERIC)
            words = pa.ListArray.from_arrays(at.astype(np.int32), hashes.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["item_id"], words], ["item_id", "words"])

    kind = items.schema[item_id].dataType.simpleString()
    one = items.select(F.col(item_id).alias("item_id"), "text").mapInArrow(hashed, f"item_id {kind}, words array<long>")
    return one.select("item_id", F.explode(F.array_distinct("words")).alias("word")).distinct().groupBy("item_id").agg(F.collect_list("word").alias("words"))


def document_words(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Documents with at least one word: doc_id, length (all words), words (places in the sorted vocabulary), times."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for row, stop in row_chunks(offsets, 1 << 24):
                part = offsets[row : stop + 1]
                hashes, at = word_hashes(data[part[0] : part[-1]], part - part[0], ALPHANUMERIC)
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[place] == hashes)
                owner = np.searchsorted(at, known, "right") - 1
                pairs, times = np.unique(owner * len(vocabulary) + place[known], return_counts=True)
                lists = np.searchsorted(pairs // len(vocabulary), np.arange(stop - row + 1)).astype(np.int32)
                columns = [
                    batch["doc_id"].slice(row, stop - row),
                    pa.array(np.diff(at)),
                    pa.ListArray.from_arrays(lists, (pairs % len(vocabulary)).astype(np.int32)),
                    pa.ListArray.from_arrays(lists, times.astype(np.int32)),
                ]
                made = pa.RecordBatch.from_arrays(columns, ["doc_id", "length", "words", "times"])
                yield made.filter(pa.array(np.diff(at) > 0))

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(counted, f"doc_id {kind}, length long, words array<int>, times array<int>")


@dataclass
class Corpus:
    """What scores depend on besides a document: sizes of the corpus and a weight for each word."""

    documents: int
    words: int
    weights: np.ndarray

    def impacts(self, word: np.ndarray, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What `times` occurrences of a word add to the score of a document of that length."""
        whole, rest = divmod(50 * self.documents, self.words)
        norm = 50 + length * whole + length * rest // self.words
        return self.weights[word] * ((1_000_000_000 * times) // (1000 * times + 20 * norm))


class Block:
    """Posting lists of some documents, with tables of their maxima over 1, 2, 4, ... postings."""

    def __init__(self, word: np.ndarray, document: np.ndarray, impact: np.ndarray, documents: int):
        order = np.argsort(word * documents + document)
        self.documents = documents
        self.keys = (word * documents + document)[order]  # word by word, each list by document
        self.at = document[order]
        longest = int(np.bincount(word).max(initial=1))
        self.maxima = [impact[order]]
        while 2 ** len(self.maxima) <= longest:
            half, last = 2 ** (len(self.maxima) - 1), self.maxima[-1]
            self.maxima.append(np.maximum(last[: len(last) - half], last[half:]))

    def places(self, words: np.ndarray, document: int) -> np.ndarray:
        """Where each word's postings from this document on begin."""
        return np.searchsorted(self.keys, words * self.documents + document)

    def peaks(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The largest impact in each range of postings; 0 in empty ones."""
        found = np.zeros(len(start), np.int64)
        size = stop - start
        for level in np.unique(np.frexp(size[size > 0])[1] - 1):
            here = np.flatnonzero((size >= 2**level) & (size < 2 ** (level + 1)))
            table = self.maxima[level]
            found[here] = np.maximum(table[start[here]], table[stop[here] - 2**level])
        return found

    def search(self, words: np.ndarray, floor: int, best: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the `best`, given that `best` documents with a score of `floor` are known (0: none)."""
        found, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        top: list[int] = []  # the best scores so far, smallest first
        ranges: list[tuple[int, int, int, int, np.ndarray, np.ndarray, np.ndarray]] = []
        made = 0

        def add(low: int, high: int, start: np.ndarray, stop: np.ndarray) -> None:
            nonlocal made
            peaks = self.peaks(start, stop)
            bound = int(peaks.sum())
            if bound >= max(floor, 1):
                made += 1
                heapq.heappush(ranges, (-bound, made, low, high, start, stop, peaks))

        def keep(documents: np.ndarray, values: np.ndarray) -> None:
            nonlocal floor
            good = np.flatnonzero(values >= max(floor, 1))
            found.append(documents[good])
            scores.append(values[good])
            for value in values[good].tolist():
                if len(top) < best:
                    heapq.heappush(top, value)
                elif value > top[0]:
                    heapq.heapreplace(top, value)
            if len(top) == best:
                floor = max(floor, top[0])

        add(0, self.documents, self.places(words, 0), self.places(words, self.documents))
        while ranges and -ranges[0][0] >= floor:
            _, _, low, high, start, stop, peaks = heapq.heappop(ranges)
            if high - low <= SHORT:
                values = np.zeros(high - low, np.int64)
                for a, b in zip(start.tolist(), stop.tolist()):
                    values[self.at[a:b] - low] += self.maxima[0][a:b]
                keep(np.arange(low, high), values)
                continue
            k = int(peaks.argmax())
            middle = int(self.at[start[k] + self.maxima[0][start[k] : stop[k]].argmax()])
            left = self.places(words, middle)
            held = (left < stop) & (self.at[np.minimum(left, len(self.at) - 1)] == middle)
            keep(np.array([middle]), self.maxima[0][left[held]].sum(keepdims=True))
            add(low, middle, start, left)
            add(middle + 1, high, left + held, stop)
        return np.concatenate(found), np.concatenate(scores)


@dataclass
class Leaders:
    """The best documents of one item in a task."""

    doc_ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def floor(self, best: int) -> int:
        return int(self.scores[-1]) if len(self.scores) == best else 0

    def merge(self, doc_ids: np.ndarray, scores: np.ndarray, best: int) -> None:
        doc_ids, scores = np.concatenate([self.doc_ids, doc_ids]), np.concatenate([self.scores, scores])
        order = np.lexsort([doc_ids, -scores])[:best]
        self.doc_ids, self.scores = doc_ids[order], scores[order]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole documents, ended by number of documents or postings."""
    held: list[pa.RecordBatch] = []
    rows = postings = 0
    for batch in batches:
        ends = np.cumsum(batch["words"].value_lengths().to_numpy(zero_copy_only=False))
        done = 0
        while done < len(batch):
            before = int(ends[done - 1]) if done else 0
            fits = int(np.searchsorted(ends, before + BLOCK_POSTINGS - postings, "right"))
            stop = min(max(fits, done + (not held)), done + BLOCK_DOCUMENTS - rows, len(batch))
            if stop > done:
                held.append(batch.slice(done, stop - done))
                rows, postings, done = rows + stop - done, postings + int(ends[stop - 1]) - before, stop
            if done < len(batch):
                yield pa.Table.from_batches(held)
                held, rows, postings = [], 0, 0
    if held:
        yield pa.Table.from_batches(held)


def _search_pass(documents: DataFrame, items: DataFrame, best: int) -> DataFrame:
    """The best documents for the items of one pass: item (its number), doc_id, score; and their ids by number."""
    queries = items.collect()  # at most about PASS_WORDS words
    vocabulary = np.unique(np.array([w for q in queries for w in q.words], np.int64).view(np.uint64))
    wanted = [np.searchsorted(vocabulary, np.sort(np.array(q.words, np.int64).view(np.uint64))) for q in queries]
    counts = stored(document_words(documents, vocabulary), "document-words")
    size = counts.agg(F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("length"), F.lit(0)).alias("words")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for word, holders in counts.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        weights[word] = math.floor(1000 * math.log((2 * size.documents + 2) / (2 * holders + 1)))
    corpus = Corpus(size.documents, size.words, weights)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaders = [Leaders() for _ in wanted]
        for table in _blocks(batches):
            table = table.combine_chunks()
            # An arbitrary order keeps peaks from piling up at one end, where splitting there would gain little.
            order = np.random.default_rng(7).permutation(len(table))
            row = np.repeat(order, table["words"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False))
            word, times = (table[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("words", "times"))
            length, doc_ids = np.empty(len(table), np.int64), np.empty(len(table), np.int64)
            length[order], doc_ids[order] = table["length"].to_numpy(), table["doc_id"].to_numpy()
            block = Block(word, row, corpus.impacts(word, times, length[row]), len(table))
            for words, leading in zip(wanted, leaders):
                at, scores = block.search(words, leading.floor(best), best)
                leading.merge(doc_ids[at], scores, best)
        item = np.repeat(np.arange(len(leaders)), [len(x.scores) for x in leaders])
        if len(item):
            columns = [item, np.concatenate([x.doc_ids for x in leaders]), np.concatenate([x.scores for x in leaders])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "doc_id", "score"])

    found = counts.mapInArrow(search, "item long, doc_id long, score long")
    names = documents.sparkSession.createDataFrame([(k, q.item_id) for k, q in enumerate(queries)], f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
    return found.join(F.broadcast(names), "item")


def ranked_documents(documents: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The `best` documents for each item: item_id, rank (from 1), doc_id, score.

    Only documents with a score above 0 count; equal scores rank by doc_id. Items
    and documents that are null, empty or without words have no rows. Each row of
    `documents` is one document, repeated ones too, but rows without a doc_id are
    left out; item texts under one item_id are one item. Scores depend on all
    documents, and no document or word is left out for its size.

    The words of up to PASS_WORDS at a time go to every task. Each task returns
    its own best documents, so what is shuffled doesn't grow with the documents.
    """
    documents = documents.where(F.col("doc_id").isNotNull())
    words = stored(item_words(items), "item-words")
    total = words.agg(F.sum(F.size("words"))).first()[0] or 0
    passes = total // PASS_WORDS + 1
    if not total:
        none = f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long"
        return documents.sparkSession.createDataFrame([], none)
    found = None
    for k in range(passes):
        part = words.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k)
        if not part.isEmpty():
            one = _search_pass(documents, part, best)
            found = one if found is None else found.unionByName(one)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("item_id", "rank", "doc_id", "score")
