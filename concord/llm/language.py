"""Language identification: multinomial naive Bayes over hashed character n-grams.

Spark counts the n-grams of labelled texts by language; the resulting matrix of
log probabilities has a fixed number of rows and is broadcast. Texts are scored
a batch at a time in numpy: an n-gram looks up its row of the matrix, and the
rows of a text are summed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.llm.words import row_chunks, text_bytes

BUCKETS = 1 << 15
SIZES = (1, 2, 3)
TRAINING_ROWS = 20_000
CHUNK_BYTES = 1 << 18
UNKNOWN = "und"
NGRAM_COUNTS = "lang string, bucket int, n long"
_SPACE = 0x20


@cache
def _letters() -> np.ndarray:
    """For each code point itself if it is a letter, else a space."""
    return np.array([c if chr(c).isalpha() else _SPACE for c in range(0x110000)], np.uint32)


def ngrams(texts: pa.Array):
    """Per chunk of rows: first row, hashed n-grams, their row offsets, letters per row.

    Texts are lower-cased, and everything but letters counts as a space. A space
    surrounds each text, so word starts and ends are part of the n-grams.
    """
    data, offsets = text_bytes(texts)
    for a, b in row_chunks(offsets, CHUNK_BYTES):
        raw = data[offsets[a] : offsets[b]].tobytes()
        cuts = offsets[a : b + 1] - offsets[a]
        rows = [raw[p:q].decode().lower() for p, q in zip(cuts[:-1], cuts[1:], strict=True)]
        at = np.concatenate([[0], np.cumsum([len(r) + 2 for r in rows])])
        codes = _letters()[np.frombuffer(f" {'  '.join(rows)} ".encode("utf-32-le"), np.uint32)]
        letter = codes != _SPACE
        start = letter.copy()  # n-grams start at a letter or at the space before one
        start[:-1] |= letter[1:]
        place = np.flatnonzero(start)
        padded = np.concatenate([codes, np.full(max(SIZES), _SPACE, np.uint32)])
        hashed, grams = np.zeros(len(place), np.uint32), []
        for k in range(max(SIZES)):
            hashed = (hashed ^ padded[place + k]) * np.uint32(0x9E3779B1)
            hashed ^= hashed >> np.uint32(15)
            if k + 1 in SIZES:
                grams.append(hashed % np.uint32(BUCKETS))
        bounds = np.searchsorted(place, at)
        total = np.concatenate([[0], np.cumsum(letter)])
        yield a, np.stack(grams, axis=1).ravel(), bounds * len(grams), np.diff(total[at])


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the log probability of each n-gram bucket (rows) in each of them (columns), and of each language."""

    languages: list[str]
    log_probability: np.ndarray
    prior: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each text the index of its language (-1: none) and the probability of that language."""
        best, score = np.full(len(texts), -1), np.zeros(len(texts))
        for first, grams, at, letters in ngrams(texts):
            rows = np.flatnonzero(letters)
            if not len(rows) or not self.languages:
                continue
            sums = np.add.reduceat(self.log_probability.take(grams, axis=0), at[rows], axis=0, dtype=np.float64) + self.prior
            likely = np.exp(sums - sums.max(axis=1, keepdims=True))
            best[first + rows] = likely.argmax(axis=1)
            score[first + rows] = likely.max(axis=1) / likely.sum(axis=1)
        return best, score


def ngram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts (NGRAM_COUNTS) of the n-grams of each batch by language; its first columns are language and text."""
    for batch in batches:
        language = batch.column(0).dictionary_encode()
        code, names = language.indices.to_numpy(), language.dictionary.to_pylist()
        counts = np.zeros((len(names), BUCKETS), np.int64)
        for first, grams, at, _ in ngrams(batch.column(1)):
            own = np.repeat(code[first : first + len(at) - 1], np.diff(at))
            counts += np.bincount(own * BUCKETS + grams, minlength=counts.size).reshape(counts.shape)
        who, bucket = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([names[w] for w in who], pa.string()), pa.array(bucket.astype(np.int32)), pa.array(counts[who, bucket])],
            names=["lang", "bucket", "n"],
        )


def train_language_model(labelled: DataFrame, rows: int | None = TRAINING_ROWS) -> LanguageModel:
    """Learn from the text and lang of `labelled`; rows without either are ignored.

    The model is fitted on a sample of about `rows` rows, picked by a hash of
    the text, or on all of them if `rows` is None. What reaches the driver are counts per language and bucket.
    """
    known = labelled.where("text is not null and lang is not null").select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    amounts = language_sizes(known)
    share = 1.0 if rows is None else min(1.0, rows / max(1, sum(amounts.values())))
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    return language_model(amounts, known.mapInArrow(ngram_counts, NGRAM_COUNTS))


def language_sizes(known: DataFrame) -> dict[str, int]:
    """The number of rows of each lang."""
    return {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}


def language_model(amounts: dict[str, int], counts: DataFrame) -> LanguageModel:
    """The model for languages with so many texts each and these NGRAM_COUNTS, of which a bucket may have several."""
    languages = sorted(amounts)
    counts = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    table = np.ones((BUCKETS, len(languages)))
    column = {name: k for k, name in enumerate(languages)}
    table[counts["bucket"].to_numpy(), [column[v] for v in counts["lang"].to_pylist()]] += counts["n"].to_numpy()
    prior = np.array([amounts[name] for name in languages], float)
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32), np.log(prior / max(1.0, prior.sum())))


def language_column(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A struct column (lang_pred, score) for the text column of `docs`.

    The whole text counts. A text that is null or has no letter, and every text
    when nothing was learned, gets `und` and 0. Equal scores go to the language first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        learned = shared.value
        names = np.array([*learned.languages, UNKNOWN], object)
        for texts in batches:
            best, score = learned.predict(texts)
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], names=["lang_pred", "score"])

    return identify(F.col(text).cast("string"))
