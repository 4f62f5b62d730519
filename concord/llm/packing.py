"""Packing tokenized documents into sequences of a fixed length.

Documents are dealt into random groups of bounded size, and each group is
packed in a task of its own: first-fit decreasing, with a tournament tree over
the room left in each sequence to find the first one that fits. What stays
half empty at the end is cut up to fill the gaps of the others.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH = 4096
END_ID = 2
GROUP_CHARS = 4_000_000
#: A task forgets the words it has met when they take this many bytes.
BYTES_KEPT = 50_000_000
#: Room in a sequence that is left as padding rather than filled with a piece cut from another document.
SMALL_GAP = 16
#: Marks that the tokenizer never joins with a letter or digit before them.
MARKS = bytes(c for c in range(0x21, 0x7F) if not chr(c).isalnum())
#: Words of lower-case Latin letters (a-z, and from U+00DF to U+00FF), which the tokenizer neither changes nor splits.
PLAIN = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")
#: Byte-level vocabularies write a byte as its Latin-1 character, and those without a visible one as U+0100 onwards.
HIDDEN_BYTES = {b: 0x100 + n for n, b in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, `offset` long"
)


class WordTokenizer:
    """Token ids of whole texts for a tokenizer that drops white space and lower-cases.

    Such a tokenizer never joins what white space separates, so each distinct
    word is tokenized once and remembered, as the bytes of its 32-bit ids. It
    also parts a letter or digit from the marks that end the word, so "word,"
    takes the ids of "word" and ",". Words that may hold a special token, which
    is only one as it is written, stay whole and in their own case. Plain words go straight to the tokenizer's byte-level model, which
    takes a third of the time that normalizing and splitting them first does.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._known: dict[bytes, bytes] = {}
        self._size = 0

    def ids(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text, as encoding it whole without special tokens gives them."""
        split = [[w if b"<|" in w else w.lower() for w in t.split()] if b"<|" in t else t.lower().split() for t in [(t or "").encode() for t in texts]]
        if self._size > BYTES_KEPT:
            self._known.clear()
            self._size = 0
        new = {w for words in split for w in words if w not in self._known}
        self._size += sum(map(len, new)) + 100 * len(new)
        marked = [(w, core) for w in new if (core := w.rstrip(MARKS)) != w and core[-1:].isalnum() and b"<|" not in w]
        new.difference_update(w for w, _ in marked)
        new.update(part for w, core in marked for part in (core, w[len(core) :]) if part not in self._known)
        self._tokenize(list(new))
        self._known.update((w, self._known[core] + self._known[w[len(core) :]]) for w, core in marked)
        return [np.frombuffer(b"".join(map(self._known.__getitem__, words)), "<u4") for words in split]

    def _tokenize(self, words: list[bytes]) -> None:
        model, others = self._tokenizer.model, []
        for w in words:
            if w.isalpha() or PLAIN.fullmatch(w):  # bytes count as letters from A to Z only, and those stand for themselves
                letters = w.decode("latin-1")
                if not w.isascii():
                    letters = letters.translate(HIDDEN_BYTES)
                self._known[w] = array("I", [t.id for t in model.tokenize(letters)]).tobytes()
            else:
                others.append(w)
        for a in range(0, len(others), 10_000):
            part = others[a : a + 10_000]
            coded = self._tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            self._known.update((w, array("I", c.ids).tobytes()) for w, c in zip(part, coded, strict=True))


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


class Tournament:
    """The room left in each sequence, with the largest of each subtree at its root."""

    def __init__(self, bins: int, room: int) -> None:
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.most = [room] * (2 * self.leaves)

    def take(self, size: int) -> int:
        """Put `size` into the first sequence with room for it; returns the sequence."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < size:
                node += 1
        found = node - self.leaves
        most[node] -= size
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return found


def pack(sizes: list[int], length: int = LENGTH, small_gap: int = SMALL_GAP) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (document, start, length) that hold every token of every document once.

    Documents longer than a sequence are cut into full ones and a rest. Whole
    documents and rests are placed by first-fit decreasing. The emptiest
    sequences are then taken apart to fill gaps of more than `small_gap`
    elsewhere, and the last one is cut into lengths that are powers of two.
    """
    full, rest = [], []
    for doc, size in enumerate(sizes):
        whole = size - size % length
        full += [[(doc, a, length)] for a in range(0, whole, length)]
        if size > whole:
            rest.append((size - whole, doc, whole))
    rest.sort(key=lambda r: (-r[0], r[1]))
    tree = Tournament(len(rest), length)
    sequences: list[list[tuple[int, int, int]]] = []
    for size, doc, start in rest:
        at = tree.take(size)
        if at == len(sequences):
            sequences.append([])
        sequences[at].append((doc, start, size))

    room = lambda sequence: length - sum(p[2] for p in sequence)
    sequences.sort(key=room)
    low, loose = 0, []
    while low < len(sequences):
        gap = room(sequences[low])
        if gap <= small_gap:
            low += 1
            continue
        if not loose:
            if low == len(sequences) - 1:
                break
            loose = sequences.pop()
        doc, start, size = loose.pop()
        part = min(gap, size)
        sequences[low].append((doc, start, part))
        if part < size:
            loose.append((doc, start + part, size - part))
    last = loose + (sequences.pop() if low < len(sequences) else [])
    while last:  # the largest power of two that the remaining tokens fill, down to the small gap
        left = sum(p[2] for p in last)
        target = left if left <= small_gap else 1 << (left.bit_length() - 1)
        own = []
        while target:
            doc, start, size = last.pop()
            part = min(size, target)
            own.append((doc, start, part))
            target -= part
            if part < size:
                last.append((doc, start + part, size - part))
        sequences.append(own)
    return full + sequences


def packed_sequences(docs: DataFrame, tokenizer_file: str, length: int = LENGTH, end_id: int = END_ID, group_chars: int = GROUP_CHARS) -> DataFrame:
    """Pack all documents: one row per piece, with the columns of PIECES.

    `docs` needs doc_id and text; a null text is empty. A document is the ids of
    its text followed by `end_id`, so every row of `docs`, repeated ones too,
    has at least one piece. start counts the document's ids before the piece,
    and offset those before it in its sequence. ids_crc32 is over the piece's
    ids as little-endian 32-bit numbers. The tokenizer must drop white space.

    Groups hold about `group_chars` characters, so their number follows the
    size of the table; a sequence never crosses groups.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = spark.sparkContext.broadcast(source.read())
    # Null ids travel as a mark of their own: beside a missing value, pandas would round large ids.
    doc_id = F.col("doc_id").cast("long")
    docs = docs.select(F.coalesce(doc_id, F.lit(0)).alias("doc_id"), doc_id.isNotNull().alias("has_id"), F.col("text").cast("string").alias("text"))
    chars = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, round(chars / group_chars))
    spread = F.pmod(F.xxhash64("doc_id", F.when(~F.col("has_id"), F.col("text"))), F.lit(groups))

    def pack_group(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["has_id", "doc_id", "text"], na_position="first")
        texts, ids = [t if isinstance(t, str) else "" for t in frame["text"]], []
        tokenizer = _tokenizer(definition.value)
        for a in range(0, len(texts), 256):
            ids += [np.append(i, np.uint32(end_id)).astype("<u4") for i in tokenizer.ids(texts[a : a + 256])]
        rows = []
        for number, sequence in enumerate(pack([len(i) for i in ids], length)):
            offset = 0
            for doc, start, size in sequence:
                crc = zlib.crc32(ids[doc][start : start + size].tobytes())
                rows.append((doc, start, size, crc, len(ids[doc]), (key[0] << 32) + number, offset))
                offset += size
        out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
        out["doc_id"] = frame["doc_id"].astype("Int64").where(frame["has_id"]).to_numpy(dtype=object, na_value=None)[out["doc_id"]]
        return out

    return docs.withColumn("pack_group", spread).groupBy("pack_group").applyInPandas(pack_group, PIECES)
