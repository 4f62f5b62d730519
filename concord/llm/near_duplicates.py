"""Groups of near-duplicate documents: circulant MinHash, banding and exact Jaccard similarity.

Two documents are linked when their sets of word shingles overlap by the
threshold; a group is everything reachable over links. The plan keeps the
work in proportion to the documents, also when one text has copies by the
thousand:

1. Each text is read once and becomes a set size, a fingerprint of its set and
   a MinHash signature. Equal sets collapse to one representative.
2. Representatives that agree in a whole band of their signature meet in a
   bucket. A bucket is read as a stream against a few pivots, and each member
   is tied to the pivots near it, so no bucket produces all its pairs.
3. Ties make families. Only texts in families of two or more are read again,
   and their full sets decide the links. A family too large for one task is
   split into blocks, and each pair of blocks is compared in a task of its own.

Signatures are circulant: one permutation scatters the shingles, and a second
one, shifted by one more place for each coordinate, gives all minima.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.llm.components import connected, stored
from concord.llm.words import SPACED, distinct, mix, row_chunks, shingle_hashes, text_bytes, word_hashes

SHINGLE_WORDS = 5
ROWS, BANDS = 5, 20
BLOCK = 2048
CHUNK_BYTES = 1 << 20


def signatures(shingles: np.ndarray, offsets: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash signatures of rows that each have a shingle: one uint32 row of `coordinates` minima per text.

    The first permutation is `words.mix`. The second one, a bijection of the
    32-bit circle, is read at places shifted by 0, 1, 2, ...
    """
    placed = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(offsets) - 1, coordinates), np.uint32)
    moved = np.empty_like(placed)
    shifted = np.empty_like(placed)
    for k in range(coordinates):
        np.add(placed, np.uint32(k), out=moved)
        moved *= np.uint32(0x85EBCA6B)
        np.right_shift(moved, np.uint32(15), out=shifted)
        moved ^= shifted
        moved *= np.uint32(0xC2B2AE35)
        np.right_shift(moved, np.uint32(13), out=shifted)
        moved ^= shifted
        moved *= np.uint32(0x27D4EB2F)
        out[:, k] = np.minimum.reduceat(moved, offsets[:-1])
    return out


def _shingle_chunks(texts: pa.Array, size: int):
    """Per chunk of rows: first row, shingle hashes, their row offsets."""
    data, offsets = text_bytes(texts)
    for a, b in row_chunks(offsets, CHUNK_BYTES):
        start = offsets[a]
        words, at = word_hashes(data[start : offsets[b]], offsets[a : b + 1] - start, SPACED)
        yield a, *shingle_hashes(words, at, size)


def _describe(batches, size: int, rows: int, bands: int):
    """doc_id, n_shingles, fingerprint of the set, signature, and one key per band."""
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        n = len(ids)
        count, prints = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64)
        signed = np.zeros((n, rows * bands), np.uint32)
        for first, shingles, at in _shingle_chunks(texts, size):
            full = np.flatnonzero(np.diff(at))
            if not len(full):
                continue
            signed[first + full] = signatures(shingles, np.append(at[full], at[-1]), rows * bands)
            for row in full:
                own = distinct(shingles[at[row] : at[row + 1]])
                count[first + row] = len(own)
                prints[first + row] = own.sum(dtype=np.uint64), mix(own).sum(dtype=np.uint64)
        keys = np.zeros((n, bands), np.uint64)
        for k in range(rows):
            keys = mix(keys ^ signed.reshape(n, bands, rows)[:, :, k])
        keys = mix(keys + np.arange(1, bands + 1, dtype=np.uint64))
        yield pa.RecordBatch.from_arrays(
            [
                ids,
                pa.array(count),
                pa.array([p.tobytes() for p in prints], pa.binary()),
                pa.array([s.tobytes() for s in signed.astype(np.uint16)], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(0, n * bands + 1, bands, dtype=np.int32)), pa.array(keys.view(np.int64).ravel())),
            ],
            names=["doc_id", "n_shingles", "print", "signature", "keys"],
        )


def _ties(batches, near: float, far: float):
    """Tie the members of each bucket to pivots; rows come sorted by bucket.

    A member without a pivot at similarity `near` becomes one, and every member
    counts as near all pivots at similarity `far`. Jaccard distance obeys the
    triangle inequality, so two members as close as `near - far` always share a
    pivot. Pivots that a member joins form one cluster from then on, and a member
    gets one tie to each cluster it is near, so ties stay in proportion to
    members. Memory holds the pivots of one bucket.
    """
    bucket, used = None, 0
    for batch in batches:
        left, right = [], []
        for key, doc, signature in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
            own = np.frombuffer(signature, np.uint16)
            if key != bucket:
                bucket, used = key, 0
                pivots, clusters = np.zeros((4, len(own)), np.uint16), np.zeros(4, np.int64)
            alike = (pivots[:used] == own).mean(axis=1)
            joined = np.unique(clusters[:used][alike >= far])
            left += [doc] * len(joined)
            right += joined.tolist()
            if len(joined) > 1:
                clusters[np.isin(clusters, joined)] = joined[0]
            if not (alike >= near).any():
                if used == len(clusters):
                    pivots, clusters = np.concatenate([pivots, np.zeros_like(pivots)]), np.concatenate([clusters, np.zeros_like(clusters)])
                pivots[used], clusters[used], used = own, joined[0] if len(joined) else doc, used + 1
        yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], names=["a", "b"])


def _sets(batches, size: int):
    """doc_id and other columns as they are, the text as the bytes of its sorted set of shingle hashes."""
    for batch in batches:
        sets = []
        for _, shingles, at in _shingle_chunks(batch.column(batch.num_columns - 1), size):
            sets += [distinct(shingles[a:b]).tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sets, pa.binary())], names=[*batch.schema.names[:-1], "shingles"])


def group_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest index it reaches over links of `percent` Jaccard similarity.

    The set with the most widely shared shingles is compared with all others
    first, which settles most of a family of copies. Sets that stay apart are
    then compared with every set. Only shingles that two sets share can add to
    an overlap, and these are counted with matrix products.
    """
    n = len(sets)
    size = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(n), size)
    _, code, seen = np.unique(values, return_inverse=True, return_counts=True)
    shared = seen > 1
    width = int(shared.sum())
    column = (np.cumsum(shared) - 1)[code]
    keep = shared[code]
    owner, column, weight = owner[keep], column[keep], seen[code][keep]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    group = np.arange(n)

    def link(rows: np.ndarray) -> None:
        common = np.zeros((len(rows), n), np.float32)
        place = np.full(n, -1)
        place[rows] = np.arange(len(rows))
        step = max(1, (1 << 23) // n)
        for a in range(0, width, step):
            lo, hi = np.searchsorted(column, [a, a + step])
            part = np.zeros((min(step, width - a), n), np.float32)
            part[column[lo:hi] - a, owner[lo:hi]] = 1
            common += part[:, rows].T @ part
        union = size[rows][:, None] + size[None, :] - common
        near = (common > 0) & (100 * common.astype(np.float64) >= percent * union.astype(np.float64))
        for r, row in enumerate(rows):
            joined = np.unique(group[np.append(np.flatnonzero(near[r]), row)])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]

    if n > 2 and width:
        hub = int(np.argmax(np.bincount(owner, weights=weight[order], minlength=n) / np.maximum(size, 1)))
        link(np.array([hub]))
        rest = np.flatnonzero(group != group[hub])
    else:
        rest = np.arange(n)
    for a in range(0, len(rest), 512):
        link(rest[a : a + 512])
    return group


def near_duplicates(
    docs: DataFrame,
    percent: int = 85,
    size: int = SHINGLE_WORDS,
    rows: int = ROWS,
    bands: int = BANDS,
    block: int = BLOCK,
) -> DataFrame:
    """Group documents whose shingle sets overlap by at least `percent`: (doc_id, n_shingles, component_id, kept).

    `docs` needs doc_id and text; other columns are ignored. Words are runs of
    anything but ASCII white space, compared after lower-casing A-Z. A text of
    fewer than `size` words has one shingle, the whole sequence. Texts without
    words (null and empty ones too) have none and are linked with nothing.
    component_id is the smallest doc_id reachable over links; the row that has
    it is kept. Rows with a null doc_id are returned with a null component_id
    and kept, since nothing can name them; rows that repeat a doc_id are all returned.

    With the standard 5 rows in 20 bands, a pair at 85 % meets in a bucket with
    probability 0.99999, and one at 80 % with 0.9996.
    """
    described = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
            lambda batches: _describe(batches, size, rows, bands),
            "doc_id long, n_shingles long, print binary, signature binary, keys array<long>",
        ),
        "signatures",
    )
    full = described.where("n_shingles > 0 and doc_id is not null")
    leaders = stored(full.groupBy("print").agg(F.min("doc_id").alias("leader"), F.count("*").alias("copies")), "leaders")
    chosen = described.join(leaders.select(F.col("leader").alias("doc_id"), F.col("print").alias("own")), "doc_id").where("print = own")

    keys = chosen.select("doc_id", F.explode("keys").alias("bucket"))
    met = keys.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1").select("bucket")
    members = stored(keys.join(met, "bucket"), "members")
    width = rows * bands
    noise = 4.5 * (percent / 100 * (1 - percent / 100) / width) ** 0.5
    near = 0.75
    ties = (
        members.join(chosen.select("doc_id", "signature"), "doc_id")
        .select("bucket", "doc_id", "signature")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "doc_id")
        .mapInArrow(lambda batches: _ties(batches, near, near - (1 - percent / 100) - noise), "a long, b long")
    )
    families = connected(ties).withColumnRenamed("component", "family")

    sizes = families.groupBy("family").agg(F.count("*").alias("members"))
    placed = families.join(sizes, "family").select(
        F.col("id").alias("doc_id"),
        "family",
        F.ceil(F.col("members") / block).cast("int").alias("blocks"),
    )
    placed = stored(placed.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")), "families")
    sets = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .join(placed, "doc_id")
        .select("doc_id", "family", "block", "blocks", "text")
        .mapInArrow(lambda batches: _sets(batches, size), "doc_id long, family long, block int, blocks int, shingles binary")
    )
    # A block meets every other block of its family; a family of one block meets itself.
    other = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: k != F.col("block"))
    )
    pairs = sets.withColumn("other", F.explode(other)).select(
        "family",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        "doc_id",
        "shingles",
    )

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates("doc_id").sort_values("doc_id")
        ids = frame["doc_id"].to_numpy()
        group = group_links([np.frombuffer(s, np.uint64) for s in frame["shingles"]], percent)
        return pd.DataFrame({"a": ids, "b": ids[group]})[group != np.arange(len(ids))]

    links = pairs.groupBy("family", "low", "high").applyInPandas(link, "a long, b long")
    groups = connected(links)
    owners = leaders.join(groups, leaders.leader == groups.id, "left").select("print", F.coalesce("component", "leader").alias("component"))
    owners = owners.join(leaders.where("copies > 1").select("print").union(leaders.join(groups, leaders.leader == groups.id, "left_semi").select("print")).distinct(), "print", "left_semi")
    return (
        described.join(owners, "print", "left")
        .withColumn("component_id", F.coalesce(F.when(F.col("n_shingles") > 0, F.col("component")), "doc_id"))
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
            F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
        )
    )
