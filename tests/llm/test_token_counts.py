import os

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from concord.llm.token_counts import START, PrefixScorer, piece_scores, token_count_column

PIECES = {START: -2.0, START + "a": -2.5, "a": -3.1, "b": -3.3, "ab": -4.2, "ba": -4.9, "aba": -5.3, "bab": -7.7, "é": -6.1}


def brute_force(word):
    """The best total over all segmentations, and the token counts that reach it."""
    found = {"": {0: 0.0}}
    for end in range(1, len(word) + 1):
        ways = {}
        for start in range(end):
            piece, size = word[start:end], len(word[start:end].encode())
            options = [(PIECES[piece], 1)] if piece in PIECES else []
            if end - start == 1:
                options.append((size * (min(PIECES.values()) - 10), size))
            for score, tokens in options:
                for n, total in found[word[:start]].items():
                    ways[n + tokens] = max(ways.get(n + tokens, -1e9), total + score)
        found[word[:end]] = ways
    ways = found[word]
    return {n for n, total in ways.items() if total > max(ways.values()) - 1e-9}


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text("abéx", min_size=1, max_size=9), max_size=12))
def test_equal_to_all_segmentations(words):
    counts = [PrefixScorer(PIECES).count([w])[0] for w in words]
    assert all(n in brute_force(START + w) for n, w in zip(counts, words, strict=True))
    assert PrefixScorer(PIECES).count([" ".join(words)]) == [sum(counts)]


def test_equal_to_a_unigram_tokenizer(spark, data_dir):
    scores = piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    plain = Tokenizer(models.Unigram([("<unk>", 0.0), *scores.items()], 0, False))
    texts = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    words = sorted({w for t in texts for w in t.split() if all(c in scores for c in w)})
    assert len(words) > 3000
    same = sum(PrefixScorer(scores).count([w])[0] == len(plain.encode(START + w).ids) for w in words[::7])
    assert same / len(words[::7]) > 0.995  # ties may fall either way


def test_odd_texts(spark):
    texts = [None, "", " \n", "a", "ab " * 50000, "x" * 20000, "a a"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, count long")
    got = [r[0] for r in docs.orderBy("doc_id").select(token_count_column(docs, PIECES)).collect()]
    assert got == [0, 0, 0, 1, 100_000, 20_001, 2]
    assert docs.limit(0).select(token_count_column(docs, PIECES)).collect() == []
