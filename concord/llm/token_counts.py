"""Token counts under a unigram vocabulary, with work shared between words that begin alike.

The best segmentation of a word is found by dynamic programming over its
prefixes: the best score of a prefix is the best score of a shorter one plus
that of the piece between them. The distinct words of a batch form a trie, so
each shared prefix is scored once. Visiting the words in sorted order walks the
trie depth first, and only the path to the current word is in memory. A word's
end stores its token count, which then serves every text that holds the word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS_KEPT = 500_000
BATCH_BYTES = 1 << 22
START = "▁"  # begins every word in the vocabulary


def piece_scores(model_file: str) -> dict[str, float]:
    """Log probabilities for the pieces of a SentencePiece vocabulary, by Zipf's law over their order in it."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / (rank + 2.7) for rank in range(len(pieces))))
    return {model.id_to_piece(i): -math.log(rank + 2.7) - total for rank, i in enumerate(pieces)}


class PrefixScorer:
    """Counts the tokens of words; a character without a piece costs one token per UTF-8 byte."""

    def __init__(self, scores: dict[str, float]) -> None:
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.missing = min(scores.values(), default=0.0) - 10
        self.known: dict[bytes, int] = {}

    def learn(self, words: list[bytes]) -> None:
        """Store the counts of new words. Of equally good segmentations the one with the shorter last piece counts."""
        scores, longest, known = self.scores.get, self.longest, self.known
        before, best, count = "", [0.0], [0]
        for raw in sorted(words):
            word = START + raw.decode()
            shared = 0
            for a, b in zip(word, before, strict=False):
                if a != b:
                    break
                shared += 1
            del best[shared + 1 :], count[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                size = len(word[end - 1].encode())
                top, tokens = best[end - 1] + size * self.missing, count[end - 1] + size
                for start in range(end - 1, max(-1, end - longest - 1), -1):
                    score = scores(word[start:end])
                    if score is not None and best[start] + score > top:
                        top, tokens = best[start] + score, count[start] + 1
                best.append(top)
                count.append(tokens)
            before = word
            known[raw] = count[-1]

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; words end at ASCII white space."""
        split = [(t or "").encode().split() for t in texts]
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        self.learn(list({w for words in split for w in words if w not in self.known}))
        return [sum(map(self.known.__getitem__, words)) for words in split]


def token_count_column(docs: DataFrame, scores: dict[str, float], text: str = "text") -> Column:
    """The number of tokens of the whole text under a vocabulary with log probabilities. Null and empty texts have 0."""
    shared = docs.sparkSession.sparkContext.broadcast(scores)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = PrefixScorer(shared.value)
        for texts in batches:
            step = max(1, len(texts) * BATCH_BYTES // max(1, texts.nbytes))
            yield pa.array([n for a in range(0, len(texts), step) for n in scorer.count(texts[a : a + step].to_pylist())], pa.int64())

    return count(F.col(text).cast("string"))
