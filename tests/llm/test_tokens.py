import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import piece_encoder, token_counts, token_records
from tidemark.llm.pieces import tokenizer_file

TEXTS = [
    "a\xa0  b <|endoftext|> x\n\n y  \t z\x1c!\x1c a",
    "  ", " ", "", " a   b", "don't stop   ", "É́ é ́x  １２ 漢字　漢字", "tab\t\tend\t", "x" * 3000 + "   y",
    "end. End, e.g. U.S., a.b,c.. x., é. ., 1. 1,000.5 a.<|endoftext|>. don't.",
]


def texts():
    letters = ["a", "B", ".", "'", "s", "é", " ", "\n", "\t", ",", "1", "　", "\xa0", "漢", "\u0301", "|", ">", "<|endoftext|>", "😀"]
    rng = random.Random(3)
    return TEXTS + ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(400)]


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_tokenizer(vocabulary, monkeypatch):
    encoder = piece_encoder.PieceEncoder(tokenizer_file(vocabulary), limit=300)
    expected = [e.ids for e in Tokenizer.from_file(tokenizer_file(vocabulary)).encode_batch(texts(), add_special_tokens=False)]
    for segment in (1, 50, 1 << 22):
        monkeypatch.setattr(piece_encoder, "SEGMENT", segment)
        ids, counts = encoder.encode(pa.array(texts()))
        found = np.split(ids, np.cumsum(counts)[:-1])
        for text, own, wanted in zip(texts(), found, expected):
            assert own.tolist() == wanted, text
        if segment < 100:
            assert len(encoder.ids) < 600  # the table starts anew


def test_count_tokens_of_odd_rows(spark, odd_docs):
    rows = token_counts.count_tokens(odd_docs, tokenizer_file("byte_bpe_50k.json")).collect()
    assert len(rows) == 7
    assert {(r["n_bytes"], r["n_tokens"]) for r in rows if r["doc_id"] in (2, 3)} == {(0, 0)}
    assert token_counts.count_tokens(odd_docs.limit(0), tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_records_round_trip(spark, scratch_dir):
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    data = [(i * 7 % 1000, t) for i, t in enumerate(texts())] + [(2000, None)]
    docs = spark.createDataFrame(data, "doc_id long, text string").repartition(5)
    index = token_records.write_records(docs, scratch_dir, path, end_id=1)
    rows = {r["doc_id"]: r for r in token_records.record_digests(index, scratch_dir).collect()}
    start = 0
    for doc_id, text in sorted(data, key=lambda d: d[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        assert tuple(rows[doc_id])[1:] == expected, text
        start += len(ids)
    shuffled = token_records.read_records(index.filter("doc_id % 3 = 0").orderBy(F.rand(1)), scratch_dir)
    assert shuffled.count() == sum(d % 3 == 0 for d, _ in data)


def test_records_of_odd_rows(spark, scratch_dir, odd_docs):
    path = tokenizer_file("word_bpe_49k.json")
    index = token_records.write_records(odd_docs, scratch_dir, path, end_id=1)
    assert token_records.record_digests(index, scratch_dir).count() == 7
    empty = token_records.write_records(odd_docs.limit(0), f"{scratch_dir}/empty", path, end_id=1)
    assert token_records.record_digests(empty, f"{scratch_dir}/empty").count() == 0


def test_damaged_records_are_noticed():
    import io

    record = token_records.frame(b"\x01\x00\x02\x00")
    assert token_records.read_frame(io.BytesIO(record)) == b"\x01\x00\x02\x00"
    for at in range(len(record)):
        damaged = record[:at] + bytes([record[at] ^ 1]) + record[at + 1 :]
        with pytest.raises(ValueError):
            token_records.read_frame(io.BytesIO(damaged))
