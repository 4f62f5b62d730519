import os
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from concord.llm import packing
from concord.llm.packing import WordTokenizer, pack, packed_sequences

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [
    None, "", "  \n", "It's the dog's; don't!", "CAFÉ café é Å", "<|endoftext|> a<|startoftext|>b", "x" * 3000,
    "a b c", "İstanbul. Σας", "1234,5.6 \U0001f600‍!", "中文 text", "tab\tnew\x0bline\x0c\x1c\x85end", "w " * 30000,
    "<|ENDOFTEXT|> x<|EndOfText|>y Z<|endoftext|>W <|startOFtext|> A<|B|>C <|", "I<|endoftext|>'LL",
    "don't'. a<|endoftext|>, b|> 'll' we'll' é, é,! a'‘, b…, c_ _d_ --e-- ½, straße× ÿ÷ über- naïve?! ½a",
]


def test_word_by_word_equals_whole_texts(spark, data_dir):
    texts = ODD + [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    with open(TOKENIZER, encoding="utf-8") as f:
        got = WordTokenizer(f.read()).ids(texts)
    plain = Tokenizer.from_file(TOKENIZER)
    for text, ids in zip(texts, got, strict=True):
        assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids, text


@settings(deadline=None, max_examples=150)
@given(st.lists(st.integers(1, 300), max_size=60))
def test_every_token_lies_in_one_piece(sizes):
    sequences = pack(sizes, length=64, small_gap=2)
    pieces = sorted(p for s in sequences for p in s)
    place = defaultdict(int)
    for doc, start, size in pieces:
        assert start == place[doc] and size > 0
        place[doc] += size
    assert [place[k] for k in range(len(sizes))] == sizes
    used = [sum(p[2] for p in s) for s in sequences]
    assert all(0 < u <= 64 for u in used)
    assert all(u >= 62 or u & (u - 1) == 0 for u in used if u > 2)


def test_round_trip(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(10_000 + i, t) for i, t in enumerate(ODD)], docs.schema))
    got = packed_sequences(docs, TOKENIZER, group_chars=200_000).toPandas()
    plain = Tokenizer.from_file(TOKENIZER)
    for row in docs.collect():
        ids = np.array([*plain.encode(row.text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = got[got.doc_id == row.doc_id].sort_values("start")
        assert (pieces.doc_tokens == len(ids)).all() and pieces.length.sum() == len(ids)
        assert pieces.start.tolist() == [0, *pieces.length.cumsum()[:-1]]
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
    padded = 0
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        used = int(sequence.length.sum())
        assert used <= 4096
        padded += 0 if used & (used - 1) == 0 else 4096 - used
    assert padded < 0.1 * got.length.sum()


def test_null_ids_and_repeated_rows(spark):
    large = 2**53 + 1  # not a whole number as a double
    rows = [(None, "a b", 1), (None, "a b", 1), (3, "c", 1), (3, "c", 1), (None, None, 1), (large, "c", 1)]
    got = packed_sequences(spark.createDataFrame(rows, "doc_id long, text string, start long"), TOKENIZER).collect()
    want = [("3", 2), ("3", 2), (str(large), 2), ("None", 1), ("None", 3), ("None", 3)]
    assert sorted((str(r.doc_id), r.doc_tokens) for r in got) == want


def test_words_met_are_forgotten_by_size(monkeypatch):
    monkeypatch.setattr(packing, "BYTES_KEPT", 1000)
    with open(TOKENIZER, encoding="utf-8") as f:
        tokenizer = WordTokenizer(f.read())
    for k in range(30):
        tokenizer.ids([f"word{k} " + "x" * 500 + str(k)])
        assert sum(map(len, tokenizer._known)) < 3000


def test_empty_table(spark):
    assert packed_sequences(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).collect() == []
