"""Toxicity scores from a convolutional text classifier.

Words and their beginnings are hashed, and those that several training texts
share get an embedding; a word is the sum of its own and those of its
beginnings, so unseen forms of a known stem are recognised. Filters of several widths slide over the whole text, the largest
response of each filter is kept, and a linear layer turns these into a score.
Each language gets a threshold of its own, calibrated on texts that the
training left out; scores are bent so that every threshold comes to lie at the
same value. The language is that of the text as `language` predicts it.

All labelled texts train the network. They are dealt into groups; in each round
every group goes over its texts once, starting from the same network, and the
mean of the results is the network of the next round.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.llm.language import NGRAM_COUNTS, LanguageModel, language_model, language_sizes, ngram_counts
from concord.llm.words import ALPHANUMERIC, distinct, row_chunks, start_hashes, text_bytes, word_hashes

HASH_BITS = 22
SIZE = 16  # of an embedding
STARTS = (4, 5, 6, 7, 8)  # bytes of a word's beginnings
WIDTHS = (1, 2, 3)  # ascending
FILTERS = 12  # of each width
LEAST_SHARE = 3 / 4000  # of the training texts must hold a word for it to get an embedding, so the network's size doesn't follow theirs
GROUP_ROWS = 5_000
GROUP_BYTES = 50_000_000
SCORE_STEPS = 10_000  # thresholds are found from counts of scores, rounded to one of so many steps
EPOCHS = 5
ID_BITS = 26  # of a hashed id that texts are filtered by before the join with labels
THRESHOLD = 0.3
CHUNK_BYTES = 1 << 19
HAS_WORD = r"[0-9A-Za-z]|[^\x00-\x7F]"


def word_codes(texts: pa.Array):
    """Per chunk of rows: first row, the hashes of each word and its beginnings (a row for each word), row offsets."""
    data, offsets = text_bytes(texts)
    for a, b in row_chunks(offsets, CHUNK_BYTES):
        part = data[offsets[a] : offsets[b]]
        words, at, starts, ends = word_hashes(part, offsets[a : b + 1] - offsets[a], ALPHANUMERIC, spans=True)
        hashes = np.stack([words, *start_hashes(part, starts, ends, STARTS)], axis=1)
        yield a, (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int32), at


@dataclass
class TextFilters:
    """The network: `row` maps a hashed word to its embedding (0, all zeros: unknown)."""

    row: np.ndarray
    embedding: np.ndarray
    filters: list[np.ndarray]  # for each width (width, SIZE, FILTERS)
    bias: np.ndarray
    weight: np.ndarray
    offset: np.ndarray

    @classmethod
    def untrained(cls, known: np.ndarray, seed: int = 7) -> TextFilters:
        """The hashed words in `known`, in ascending order, get an embedding."""
        rng = np.random.default_rng(seed)
        row = np.zeros(1 << HASH_BITS, np.int32)
        row[known] = np.arange(1, len(known) + 1)
        embedding = rng.normal(0, 0.01, (len(known) + 1, SIZE)).astype(np.float32)
        embedding[0] = 0
        filters = [rng.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        count = FILTERS * len(WIDTHS)
        return cls(row, embedding, filters, np.zeros(count, np.float32), rng.uniform(0.1, 0.5, count).astype(np.float32), np.full(1, -2, np.float32))

    def params(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, self.bias, self.weight, self.offset]

    def with_params(self, params: list[np.ndarray]) -> TextFilters:
        embedding, *filters, bias, weight, offset = params
        return replace(self, embedding=embedding, filters=filters, bias=bias, weight=weight, offset=offset)

    def responses(self, codes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All filters' responses at all words of a chunk of texts, and the embedding rows with padding behind them.

        A filter that reaches past the end of its text sees zeros there.
        """
        wide = max(WIDTHS) - 1
        rows = np.zeros((len(codes) + wide, 1 + len(STARTS)), np.int32)
        rows[: len(codes)] = self.row.take(codes)
        vectors = self.embedding.take(rows[:, 0], axis=0)
        for k in range(1, rows.shape[1]):
            vectors += self.embedding.take(rows[:, k], axis=0)
        ends = at[1:][np.diff(at) > 0]
        out = vectors[: len(codes)] @ np.concatenate([f[0] for f in self.filters], axis=1)
        for k in range(1, max(WIDTHS)):
            part = vectors[k : k + len(codes)] @ np.concatenate([f[k] for f in self.filters if len(f) > k], axis=1)
            for back in range(1, k + 1):
                part[np.maximum(ends - back, 0)] = 0
            out[:, -part.shape[1] :] += part
        return out, rows

    def raw(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The score of each text before the threshold is applied, 0 to 1; a text without words has no response."""
        best = np.zeros((len(at) - 1, len(self.bias)), np.float32)
        full = np.flatnonzero(np.diff(at))
        if len(full):
            responses = self.responses(codes, at)[0]
            best[full] = np.maximum(np.stack([responses[at[k] : at[k + 1]].max(axis=0) for k in full]) + self.bias, 0)
        return 1 / (1 + np.exp(-np.clip(best.astype(np.float64) @ self.weight + self.offset, -30, 30)))

    def fit(self, history: list[np.ndarray], texts: pa.Array, labels: np.ndarray, epoch: int, rate: float = 0.05, seed: int = 11) -> None:
        """Go over the texts once to minimise log loss with Adagrad, whose sums of squares are `history`.

        Only the place of a filter's largest response gets a gradient. Each epoch has an order of its own.
        Words are hashed a step at a time: the codes of all texts would take several times the memory of the texts.
        """
        rng = np.random.default_rng(seed)
        params = self.params()
        usable = np.flatnonzero(pc.match_substring_regex(texts, HAS_WORD)).tolist()
        balance = min(8.0, (len(labels) - labels.sum()) / max(1, labels.sum()))
        for _ in range(epoch + 1):
            rng.shuffle(usable)
        for a in range(0, len(usable), 32):
            chosen = usable[a : a + 32]
            codes = list(_codes(texts.take(pa.array(chosen))))
            at = np.concatenate([[0], np.cumsum([len(c) for c in codes])])
            responses, rows = self.responses(np.concatenate(codes), at)
            place = np.stack([p + responses[p:q].argmax(axis=0) for p, q in zip(at[:-1], at[1:], strict=True)])
            best = np.take_along_axis(responses, place, 0) + self.bias
            active = np.maximum(best, 0)
            score = 1 / (1 + np.exp(-np.clip(active @ self.weight + self.offset, -30, 30)))
            truth = labels[chosen]
            error = ((score - truth) * np.where(truth == 1, balance, 1) / len(chosen)).astype(np.float32)
            back = error[:, None] * self.weight * (best > 0)
            grads = [np.zeros_like(p) for p in params[1:]]
            touched, moves = [], []
            for w, kernel in enumerate(self.filters):
                own = slice(w * FILTERS, (w + 1) * FILTERS)
                for k in range(len(kernel)):
                    inside = place[:, own] + k < at[1:, None]
                    word = np.where(inside[:, :, None], rows[np.minimum(place[:, own] + k, len(rows) - 1)], 0)
                    flow = back[:, own] * inside
                    grads[w][k] = np.einsum("df,dfs->sf", flow, self.embedding.take(word, axis=0).sum(axis=2))
                    step = (flow[:, :, None] * kernel[k].T[None]).reshape(-1, SIZE)
                    touched.append(word.reshape(-1, word.shape[-1]).T.ravel())
                    moves.append(np.tile(step, (word.shape[-1], 1)))
            grads[-3:] = [back.sum(axis=0), active.T @ error, error.sum(keepdims=True)]
            for p, g, h in zip(params[1:], grads, history[1:], strict=True):
                h += g * g
                p -= rate * g / np.sqrt(h)
            np.maximum(self.weight, 0, out=self.weight)  # a response only ever raises the score, so no text scores below an empty one
            words, place_of = np.unique(np.concatenate(touched), return_inverse=True)
            change = np.zeros((len(words), SIZE), np.float32)
            np.add.at(change.reshape(-1), (place_of[:, None] * SIZE + np.arange(SIZE)).ravel(), np.concatenate(moves).ravel())
            change[words == 0] = 0
            history[0][words] += change * change
            self.embedding[words] -= rate * change / np.sqrt(history[0][words])


def best_threshold(scores: np.ndarray, labels: np.ndarray, counts: np.ndarray | None = None) -> float:
    """The middle of the gap between scores where cutting gives the best F1; 0.5 without examples of both labels.

    With `counts`, each score and label stands for so many texts.
    """
    counts = np.ones(len(scores), np.int64) if counts is None else counts
    positive = int((labels * counts).sum())
    if not 0 < positive < counts.sum():
        return 0.5
    order = np.argsort(-scores, kind="stable")
    scores, hits = scores[order], np.cumsum((labels * counts)[order])
    quality = 2 * hits / (np.cumsum(counts[order]) + positive)
    quality[:-1][scores[:-1] == scores[1:]] = -1
    k = int(quality.argmax())
    return float(np.clip((scores[k] + (scores[k + 1] if k + 1 < len(scores) else 0)) / 2, 0.01, 0.99))


@dataclass
class ToxicityModel:
    network: TextFilters
    languages: LanguageModel
    thresholds: np.ndarray  # by language; the last holds for texts without one

    def score(self, texts: pa.Array) -> np.ndarray:
        raw = np.concatenate([self.network.raw(codes, at) for _, codes, at in word_codes(texts)] or [np.zeros(0)])
        cut = self.thresholds[self.languages.predict(texts)[0]]
        return np.where(raw < cut, raw / cut * THRESHOLD, THRESHOLD + (raw - cut) / (1 - cut) * (1 - THRESHOLD))


def _packed(texts: pa.Array) -> pa.Array:
    """Compressed texts: they are shuffled and kept on disk while the network learns."""
    codec = pa.Codec("zstd")
    return pa.array([codec.compress(t.as_buffer(), asbytes=True) for t in texts], pa.binary())


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches with the texts that `_packed` compressed; column size has their bytes."""
    codec = pa.Codec("zstd")
    for batch in batches:
        pairs = zip(batch["text"], batch["size"].to_pylist(), strict=True)
        texts = pa.array([codec.decompress(t.as_buffer(), size, asbytes=True) if size else b"" for t, size in pairs], pa.binary())
        yield batch.set_column(batch.schema.get_field_index("text"), "text", texts.view(pa.string()))


def _examples(group: pa.Table, calibrating: bool) -> tuple[pa.Array, np.ndarray]:
    """Texts and labels of a group: every fifth row calibrates thresholds, the others train the network."""
    group = group.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    group = group.filter(pa.array((np.arange(len(group)) % 5 == 4) == calibrating))
    return group["text"].combine_chunks(), group["toxic"].to_numpy().astype(np.int64)


def _codes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The hashes of each text's words, a text at a time."""
    return (c[a:b] for _, c, at in word_codes(texts) for a, b in zip(at[:-1], at[1:], strict=True))


def _table(params: list[np.ndarray]) -> np.ndarray:
    """All parameters as rows of SIZE numbers, the embedding first."""
    rest = np.concatenate([p.ravel() for p in params[1:]])
    return np.concatenate([params[0], np.pad(rest, (0, -len(rest) % SIZE)).reshape(-1, SIZE)])


def _untable(table: np.ndarray, like: list[np.ndarray]) -> list[np.ndarray]:
    rest, out = table[len(like[0]) :].ravel(), [table[: len(like[0])].copy()]
    for p in like[1:]:
        out.append(rest[: p.size].reshape(p.shape).copy())
        rest = rest[p.size :]
    return out


def _by_group(groups: DataFrame, work, kinds: str) -> DataFrame:
    """The tables that `work` makes of each group: up to GROUP_ROWS rows or GROUP_BYTES of a partition, and the batch that reaches them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in _unpacked(batches):
            held.append(batch)
            if sum(len(b) for b in held) >= GROUP_ROWS or sum(b.nbytes for b in held) >= GROUP_BYTES:
                yield from work(pa.Table.from_batches(held)).to_batches()
                held = []
        if held:
            yield from work(pa.Table.from_batches(held)).to_batches()

    return groups.mapInArrow(run, kinds)


def _shared_words(groups: DataFrame, texts: int) -> np.ndarray:
    """Hashed words that at least three texts and LEAST_SHARE of them have in common (one, if there are few texts).

    Such a word reaches that share in at least one group, so only those that do are counted in all groups.
    """

    def counter(wanted: Broadcast | None):
        def count(group: pa.Table) -> pa.Table:
            seen = np.zeros(1 << HASH_BITS, np.int32)
            own = _examples(group, False)[0]
            for codes in _codes(own):
                seen[distinct(codes.ravel())] += 1
            seen[0] = 0  # stands for beginnings that a short word lacks
            found = np.flatnonzero(seen >= max(1, len(own) * LEAST_SHARE)) if wanted is None else wanted.value[seen[wanted.value] > 0]
            return pa.table({"word": found.astype(np.int32), "n": seen[found]})

        return count

    likely = _by_group(groups, counter(None), "word int, n int").select("word").distinct().toArrow()["word"].to_numpy()
    wanted = groups.sparkSession.sparkContext.broadcast(likely)
    least = max(3, int(np.ceil(texts * LEAST_SHARE))) if texts > 50 else 1
    totals = _by_group(groups, counter(wanted), "word int, n int").groupBy("word").agg(F.sum("n").alias("n"))
    return np.sort(totals.where(F.col("n") >= least).select("word").toArrow()["word"].to_numpy())


def _learning(start: Broadcast, epoch: int):
    """What one group makes of the network and the sums of squares in `start`: the rows that it changed."""

    def learn(group: pa.Table) -> pa.Table:
        before, sums = start.value
        own, squares = before.with_params([p.copy() for p in before.params()]), [h.copy() for h in sums]
        texts, labels = _examples(group, False)
        own.fit(squares, texts, labels, epoch)
        after = _table(squares)
        changed = np.flatnonzero((after != _table(sums)).any(axis=1) | (np.arange(len(after)) >= len(own.embedding)))
        values = np.concatenate([_table(own.params()), after], axis=1)[changed]
        return pa.table({"row": changed.astype(np.int32), "texts": np.full(len(changed), len(texts)), "numbers": _lists(values)})

    return learn


def _lists(values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())


def _means(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The mean of each row over the groups that changed it, weighted by their texts; all changes of a row are in one partition."""
    total, weight = np.zeros((rows, 2 * SIZE)), np.zeros(rows)
    for batch in batches:
        row, texts = batch["row"].to_numpy(), batch["texts"].to_numpy()
        np.add.at(total, row, batch["numbers"].flatten().to_numpy().reshape(-1, 2 * SIZE) * texts[:, None].astype(float))
        np.add.at(weight, row, texts)
    found = np.flatnonzero(weight)
    yield pa.RecordBatch.from_pydict({"row": found.astype(np.int32), "numbers": _lists(total[found] / weight[found, None])})


def _trained(groups: DataFrame, network: TextFilters) -> TextFilters:
    """The network after EPOCHS rounds over all groups. A word's embedding is the mean over the groups that changed it."""
    context = groups.sparkSession.sparkContext
    history = [np.full(p.shape, 1e-6, np.float32) for p in network.params()]
    for epoch in range(EPOCHS):
        start = context.broadcast((network, history))
        table = np.concatenate([_table(network.params()), _table(history)], axis=1)
        learned = _by_group(groups, _learning(start, epoch), "row int, texts long, numbers array<float>").repartition("row")
        means = learned.mapInArrow(partial(_means, rows=len(table)), "row int, numbers array<double>").toArrow()
        table[means["row"].to_numpy()] = means["numbers"].combine_chunks().flatten().to_numpy().reshape(-1, 2 * SIZE)
        history = _untable(table[:, SIZE:], history)
        network = network.with_params(_untable(table[:, :SIZE], network.params()))
        start.destroy()
    return network


def _languages(groups: DataFrame) -> LanguageModel:
    """The languages of all texts. One Python process unpacks and counts them; a step for each would hold two for every task."""
    known = groups.where("lang is not null").select("lang", "text", "size")
    return language_model(language_sizes(known), known.mapInArrow(lambda batches: ngram_counts(_unpacked(batches)), NGRAM_COUNTS))


def _thresholds(groups: DataFrame, network: TextFilters, languages: LanguageModel) -> np.ndarray:
    """The best threshold of each language on the texts that the network didn't learn from, and last the best one of all."""
    shared = groups.sparkSession.sparkContext.broadcast((network, languages))

    def score(group: pa.Table) -> pa.Table:
        own, spoken = shared.value
        texts, labels = _examples(group, True)
        raw = np.concatenate([own.raw(codes, at) for _, codes, at in word_codes(texts)] or [np.zeros(0)])
        return pa.table({"spoken": spoken.predict(texts)[0].astype(np.int32), "step": np.rint(raw * SCORE_STEPS).astype(np.int32), "toxic": labels.astype(np.int32)})

    counts = _by_group(groups, score, "spoken int, step int, toxic int").groupBy("spoken", "step", "toxic").count().toArrow()
    spoken, step, labels, n = (counts[c].to_numpy().astype(np.int64) for c in ("spoken", "step", "toxic", "count"))
    thresholds = np.full(len(languages.languages) + 1, best_threshold(step / SCORE_STEPS, labels, n))
    for k in range(len(languages.languages)):
        own = spoken == k
        if (labels * n)[own].sum() >= 5:  # with fewer examples the common threshold is the better estimate
            thresholds[k] = best_threshold(step[own] / SCORE_STEPS, labels[own], n[own])
    return thresholds


def likely_labelled(texts: DataFrame, labelled: DataFrame) -> DataFrame:
    """The texts without most of those that have no label, so they needn't be shuffled; a later join drops the rest.

    A bitmap tells which hashed ids have a label. It takes 8 MB at most, however
    many labels there are; the more there are, the fewer texts it rules out.
    """
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << ID_BITS))
    part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    seen = labelled.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("seen"))
    byte = F.conv(F.hex(F.substring("seen", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return texts.join(F.broadcast(seen), part == F.col("part")).where(F.getbit(byte, (bit % 8).cast("int")) == 1).drop("part", "seen")


def train_toxicity(labelled: DataFrame, docs: DataFrame, group_rows: int = GROUP_ROWS) -> ToxicityModel:
    """Learn from all rows of `labelled` (doc_id, toxic) and the texts and languages of `docs`.

    Four fifths of the rows train the network, in groups of about `group_rows`,
    and a fifth calibrates thresholds. Counts and the network's parameters, whose
    number doesn't follow that of the texts, are all that reaches the driver.
    Rows without a text or label are ignored.
    """
    labelled = labelled.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    texts = texts.where("text is not null").withColumn("size", F.octet_length("text"))
    sizes = texts.select("doc_id", "size").join(labelled, "doc_id")
    packed = likely_labelled(texts, labelled).withColumn("text", F.arrow_udf(_packed, "binary")("text"))
    known = packed.join(labelled.hint("merge"), "doc_id")  # labels grow with the texts, so they are never broadcast
    rows, size = sizes.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    groups = known.coalesce(max(1, -(-rows // group_rows), -(-size // GROUP_BYTES))).persist(StorageLevel.DISK_ONLY)
    try:
        languages = _languages(groups)
        network = _trained(groups, TextFilters.untrained(_shared_words(groups, rows - rows // 5)))
        return ToxicityModel(network, languages, _thresholds(groups, network, languages))
    finally:
        groups.unpersist()


def toxicity_column(docs: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """The toxicity of the whole text, 0 to 1; from THRESHOLD on a text counts as toxic. Null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(shared.value.score(texts), pa.float64())

    return score(F.col(text).cast("string"))
