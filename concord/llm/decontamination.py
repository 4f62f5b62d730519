"""Finding benchmark items inside training documents: MinHash containment search by size class.

An item is a small set of word shingles and a document a large one, so plain
MinHash similarity between them says little. The search therefore

1. reduces each document to those of its shingles that occur in any item,
   which changes no overlap (a filter of fixed size, broadcast, decides that);
2. sorts the reduced documents into classes of similar size. Within a class a
   wanted containment means at least a known Jaccard similarity, and the rows
   and bands of the MinHash index are chosen for it, per class and item. Where
   no choice finds enough, all shingles of the item serve as keys instead;
3. confirms each candidate by the exact containment of the item's shingles.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.llm.components import stored
from concord.llm.words import ALPHANUMERIC, distinct, mix, row_chunks, shingle_hashes, text_bytes, word_hashes

SHINGLE_WORDS = 5
PERCENT = 80
COORDINATES = 48
ROW_CHOICES = (4, 2, 1)
MISSED = 1e-6
FILTER_BITS = 1 << 24
CHUNK_BYTES = 1 << 20


def plan(item_size: int, largest: int, percent: int = PERCENT) -> tuple[int, int]:
    """Rows and bands that find an item in a document of up to `largest` shingles; (0, 0): none do.

    If a share t of an item's q shingles lies in a set of u, their Jaccard
    similarity is at least t*q / (u + q - t*q).
    """
    common = item_size * percent / 100
    similar = min(1.0, common / max(common, largest + item_size - common))
    for rows in ROW_CHOICES:
        hit = similar**rows
        bands = 1 if hit >= 1 else math.ceil(math.log(MISSED) / math.log1p(-hit))
        if rows * bands <= COORDINATES:
            return rows, bands
    return 0, 0


def _band_keys(own: np.ndarray) -> dict[int, np.ndarray]:
    """For each choice of rows, the keys of all bands of one set's MinHash signature."""
    minima = np.array([mix(own + np.uint64(k * 0x9E3779B97F4A7C15 % 2**64)).min() for k in range(COORDINATES)], np.uint64)
    keys = {}
    for rows in ROW_CHOICES:
        key = np.zeros(COORDINATES // rows, np.uint64)
        for part in minima[: COORDINATES // rows * rows].reshape(-1, rows).T:
            key = mix(key ^ part)
        keys[rows] = mix(key + np.arange(len(key), dtype=np.uint64) + np.uint64(rows << 32))
    return keys


def _size_class(size: int) -> int:
    return max(0, size - 1).bit_length()


def _sets(texts: pa.Array, size: int):
    """Row number and shingle hashes of each text; repeats stay."""
    data, offsets = text_bytes(texts)
    for a, b in row_chunks(offsets, CHUNK_BYTES):
        words, at = word_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], ALPHANUMERIC)
        yield a, *shingle_hashes(words, at, size)


def _places(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent bit positions of each shingle in the filter."""
    return (shingles % np.uint64(FILTER_BITS)).astype(np.int64), (shingles >> np.uint64(40)).astype(np.int64) % FILTER_BITS


def _items(batches, size: int):
    for batch in batches:
        sets = []
        for _, shingles, at in _sets(batch.column(1), size):
            sets += [distinct(shingles[a:b]).view(np.int64) for a, b in zip(at[:-1], at[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["item_id", "item_shingles"])


def _positions(batches):
    for batch in batches:
        shingles = batch.column(0).flatten().to_numpy().view(np.uint64)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(_places(shingles)))], names=["position"])


def _item_keys(batches, classes: list[int], percent: int):
    """The keys under which each item is looked up in each size class that documents have."""
    for batch in batches:
        out = []
        for item, shingles in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            own = shingles.values.to_numpy().view(np.uint64)
            if not len(own):
                continue
            keys = _band_keys(own)
            for size_class in classes:
                rows, bands = plan(len(own), 1 << size_class, percent)
                used = keys[rows][:bands] if rows else own
                out += [(item, size_class, k) for k in used.view(np.int64).tolist()]
        columns = list(zip(*out, strict=True)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], batch.column(0).type), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int64())],
            names=["item_id", "class", "key"],
        )


def _reduced(batches, size: int, known: np.ndarray):
    """Documents that hold a shingle of any item, with those shingles only."""
    for batch in batches:
        ids, sets, kinds = [], [], []
        for first, shingles, at in _sets(batch.column(1), size):
            one, two = _places(shingles)
            hit = np.flatnonzero((known[one >> 3] >> (one & 7).astype(np.uint8) & 1).astype(bool))
            hit = hit[(known[two[hit] >> 3] >> (two[hit] & 7).astype(np.uint8) & 1).astype(bool)]
            bounds = np.searchsorted(hit, at)
            for row in np.flatnonzero(np.diff(bounds)):
                own = distinct(shingles[hit[bounds[row] : bounds[row + 1]]])
                ids.append(first + row)
                sets.append(own.view(np.int64))
                kinds.append(_size_class(len(own)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(ids, pa.int64())), pa.array(kinds, pa.int32()), pa.array(sets, pa.list_(pa.int64()))],
            names=["doc_id", "class", "shingles"],
        )


def _document_keys(batches, choices: dict[int, list[int]]):
    """doc_id, class and each key that an item may be looked up by in that class."""
    for batch in batches:
        ids, keys = [], []
        for row, (kind, shingles) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2), strict=True)):
            own = shingles.values.to_numpy().view(np.uint64)
            bands = _band_keys(own)
            used = np.concatenate([bands[rows] if rows else own for rows in choices[kind]] or [own[:0]])
            ids.append(np.full(len(used), row))
            keys.append(used.view(np.int64))
        rows = pa.array(np.concatenate(ids or [np.zeros(0, np.int64)]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(np.concatenate(keys or [np.zeros(0, np.int64)]))],
            names=["doc_id", "class", "key"],
        )


def contaminated_documents(docs: DataFrame, items: DataFrame, percent: int = PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """Documents that hold at least `percent` of a benchmark item: (doc_id, item_id, item_size, common, containment).

    `docs` needs doc_id and text, `items` item_id and text; other columns are
    ignored. Words are runs of ASCII letters, digits and non-ASCII characters,
    compared after lower-casing A-Z, so punctuation and layout make no
    difference. The sets are distinct shingles of `size` words; an item or
    document with fewer words has one, its whole sequence, so a very short item
    is found only where it is the whole text. Null and empty texts match
    nothing, rows with a null id are left out, and repeated rows count once
    (an id with several texts matches if any one of them does).
    """
    spark = docs.sparkSession
    wanted = items.select("item_id", F.col("text").cast("string").alias("text")).where("item_id is not null")
    kind = wanted.schema["item_id"].dataType.simpleString()
    wanted = stored(wanted.mapInArrow(lambda b: _items(b, size), f"item_id {kind}, item_shingles array<long>").distinct(), "items")

    bits = wanted.select("item_shingles").mapInArrow(_positions, "position long")
    bits = bits.groupBy(F.expr("position div 32768").alias("part")).agg(F.expr("bitmap_construct_agg(position % 32768)").alias("bits"))
    known = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)  # 2 MB, however many items there are
    for row in bits.collect():
        known[row.part] = np.frombuffer(row.bits, np.uint8)
    shared = spark.sparkContext.broadcast(known.ravel())

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    reduced = stored(texts.mapInArrow(lambda b: _reduced(b, size, shared.value), "doc_id long, class int, shingles array<long>"), "reduced")

    classes = [r[0] for r in reduced.select("class").distinct().collect()]
    low, high = wanted.where("size(item_shingles) > 0").agg(F.min(F.size("item_shingles")), F.max(F.size("item_shingles"))).first()
    # More shingles in an item mean a higher similarity, so the choices for all items lie between those for the ends.
    between = lambda c: [r for r in (0, *ROW_CHOICES) if plan(low, 1 << c, percent)[0] <= r <= plan(high, 1 << c, percent)[0]]
    choices = {c: between(c) for c in classes}

    item_keys = wanted.mapInArrow(lambda b: _item_keys(b, classes, percent), f"item_id {kind}, class int, key long")
    document_keys = reduced.mapInArrow(lambda b: _document_keys(b, choices), "doc_id long, class int, key long")
    candidates = document_keys.join(item_keys, ["class", "key"]).select("doc_id", "item_id").distinct()
    checked = candidates.join(reduced.select("doc_id", "shingles"), "doc_id").join(wanted, "item_id")
    return (
        checked.select(
            "doc_id",
            "item_id",
            F.size("item_shingles").cast("long").alias("item_size"),
            F.size(F.array_intersect("shingles", "item_shingles")).cast("long").alias("common"),
        )
        .where(F.col("common") * 100 >= F.col("item_size") * percent)
        .groupBy("doc_id", "item_id")
        .agg(F.max_by("item_size", F.col("common") / F.col("item_size")).alias("item_size"), F.max_by("common", F.col("common") / F.col("item_size")).alias("common"))
        .withColumn("containment", F.col("common") / F.col("item_size"))
    )
