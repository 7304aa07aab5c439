"""Token files against direct encoding, read back whole and by sequence."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from catchgrid.llm import queries
from catchgrid.llm.token_files import TokenFile, WordEncoder, read_documents, token_files, write_token_files

END = 2


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def plain(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_encoding_equals_encoding_whole_texts(path, name):
    path = os.path.join(os.path.dirname(path), name)
    tokenizer, pick = Tokenizer.from_file(path), random.Random(5)
    tokenizer.encode_special_tokens = True
    encoder = WordEncoder(open(path, encoding="utf-8").read(), END)
    signs = [*"ab1'.,é世 \n\t  \x1c\x85s", "  ", " \n", "'s", "<|endoftext|>"]
    for _ in range(60):
        texts = ["".join(pick.choices(signs, k=pick.randint(0, 30))) for _ in range(20)] + [None]
        ids, counts = encoder.encode(pa.array(texts, pa.string()))
        want = [[*tokenizer.encode(x or "", add_special_tokens=False).ids, END] for x in texts]
        assert counts.tolist() == [len(x) for x in want] and ids.tolist() == sum(want, [])


def test_documents_and_sequences_round_trip(spark, documents, path, plain, tmp_path):
    """Nulls, empty texts, one text longer than several sequences, equal ids and columns with clashing names."""
    texts = ["one two", None, "", "word " * 5000, "# 2 # 2", "same id", "same id too"]
    ids = [3, None, -5, 0, 9, 12, 12]
    docs = documents(texts, ids).withColumns({"ids": F.lit(1), "Mask": F.lit(2), "part": F.lit(3)})
    files = write_token_files(docs.repartition(3), path, str(tmp_path), length=64)
    rows = read_documents(files).orderBy("start").collect()
    assert [r.id for r in rows] == sorted(ids, key=lambda x: (x is not None, x))
    given = sorted((i is not None, i or 0, plain(t)) for i, t in zip(ids, texts))
    assert sorted((r.id is not None, r.id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == given
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows[:-1])]).tolist()

    stream = []
    for row in token_files(spark, str(tmp_path)).orderBy("part").collect():
        file, left = TokenFile(row.path), row.n_tokens
        for number in range(-(-left // 64)):
            values, mask = file.sequence(number)
            assert len(values) == len(mask) == 64 and not values.flags.owndata
            assert mask.tolist() == [1] * min(64, left) + [0] * (64 - min(64, left))
            stream += values[mask].tolist()
            left -= 64
    assert stream == np.frombuffer(b"".join(r.ids for r in rows), "<u4").tolist()


def test_an_empty_table_gives_no_files(documents, path, tmp_path):
    files = write_token_files(documents([]), path, str(tmp_path))
    assert files.count() == 0 and read_documents(files).count() == 0


def test_query_over_all_documents(spark, small_root, plain):
    found = queries.token_files(spark, small_root)
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    start = 0
    texts = spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    for row, (doc_id, text) in zip(found.orderBy("doc_id").collect(), texts, strict=True):
        ids = plain(text)
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
