"""Token ids in files come back as the tokenizer gave them."""

import os
import zlib

import numpy as np
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

from farspark.llm import token_files
from farspark.operators.common import stored
from farspark.session import job_dir

# Made up for the test: odd spaces, combining marks, control strings, letters of several alphabets.
TEXTS = ["The cat's  hat,\tsat.\nAnd\r\n...", None, "", " ", "é É ́x  y z", "<|endoftext|> a<|endoftext|>b",
         "ΟΔΟΣ ΟΔΟΣ. İstanbul straße", "\x1ca\x1d b\x00c", "x" * 20_000, "w1 w2 " * 5_000, "The cat's  hat,\tsat.\nAnd\r\n..."]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)


def read_back(spark, rows, tokenizer, schema="doc_id long, text string, Key string, ids int"):
    tokens = stored(token_files.tokenize(spark.createDataFrame(rows, schema), tokenizer, 2), "tokens")
    written = token_files.write_token_files(tokens, f"file://{job_dir(spark, 'token-test')}")
    return written, sorted(token_files.read_token_files(written).collect(), key=lambda r: r.start)


def test_ids_come_back_in_order(spark, tokenizer):
    rows = [(100 - i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(None, "null key", "x", 1), (95, "same key", None, None)]
    _, got = read_back(spark, rows, tokenizer)
    whole = Tokenizer.from_file(tokenizer)
    expected = sorted((r[0] is not None, r[0] or 0, [*whole.encode(r[1] or "", add_special_tokens=False).ids, 2]) for r in rows)
    found = [(r.key is not None, r.key or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in got]
    assert [x[:2] for x in found] == [x[:2] for x in expected] and sorted(found) == expected
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()


def test_documents_report_place_and_checksum(spark, tokenizer, scratch):
    docs = spark.createDataFrame([(3, "b a"), (1, None), (2, "a")], "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = sorted(tuple(r) for r in token_files.document_tokens(spark, scratch).collect())
    ids = {i: [*Tokenizer.from_file(tokenizer).encode(t, add_special_tokens=False).ids, 2] for i, t in ((1, ""), (2, "a"), (3, "b a"))}
    crc = {i: zlib.crc32(np.array(x, "<u4").tobytes()) for i, x in ids.items()}
    assert got == [(1, 0, 1, crc[1]), (2, 1, 2, crc[2]), (3, 3, 3, crc[3])]


def test_empty_table_makes_no_files(spark, tokenizer):
    written, got = read_back(spark, [], tokenizer)
    assert written.files.count() == 0 and got == []


def test_numbers_of_every_length_survive_packing():
    rng = np.random.default_rng(3)
    for counts in ([0], [1], [3, 4, 0, 1001], [8, 8]):
        count = sum(counts)
        numbers = (rng.integers(0, 2**32, count, dtype=np.uint64) >> rng.integers(0, 32, count, dtype=np.uint64)).astype("<u4")
        control, data, control_ends, data_ends = token_files.pack(numbers, np.array(counts))
        assert len(data) == sum(max(1, -(-int(x).bit_length() // 8)) for x in numbers) + sum(-c % 4 for c in counts)
        assert (control_ends[-1], data_ends[-1]) == (len(control), len(data))
        assert (token_files.unpack(control, data, np.array(counts)) == numbers).all()


def test_long_texts_and_many_words_are_encoded_piece_by_piece(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 3)
    encoder = token_files.WordEncoder(tokenizer, 2)
    for text in ("one two three four", "four five", "one five six"):
        ids, counts = encoder.encode([text.encode()])
        assert ids.tolist() == [*Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids, 2]
        assert counts.tolist() == [len(ids)]


def test_words_are_learned_once_in_any_case_and_beside_any_sign(tokenizer):
    encoder = token_files.WordEncoder(tokenizer, 2)
    encoder.encode([b"the cat , 1"])
    known = len(encoder.numbers)
    encoder.encode([b"The CAT,the cat 11,1 cat1"])
    assert len(encoder.numbers) == known


def test_parted_words_have_the_ids_of_whole_texts(tokenizer):
    # Made up for the test: signs, contractions, loose accents and control strings in any order.
    parts = [*"aBstREvmLd'.,|<>012 \t\n\x1c_éÉßÿ÷İΣς中🙂", "\u0331", "\u0301", "\u20e3", "\u3000", "H\u0331", "'s", "'RE", "<|endoftext|>", "<|ENDOFTEXT|>"]
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(parts, size)) for size in rng.integers(0, 40, 3000)]
    ids, counts = token_files.WordEncoder(tokenizer, 2).encode([t.encode() for t in texts])
    whole = Tokenizer.from_file(tokenizer)
    expected = [[*whole.encode(t, add_special_tokens=False).ids, 2] for t in texts]
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == expected


def test_a_cut_file_is_reported(spark, tokenizer):
    written, _ = read_back(spark, [(1, "some words here", None, None)], tokenizer)
    path = written.files.first().path
    with fs.LocalFileSystem().open_input_stream(path) as stream:
        whole = stream.read()
    with fs.LocalFileSystem().open_output_stream(path) as out:
        out.write(whole[:-2])
    with fs.LocalFileSystem().open_input_stream(path) as stream, pytest.raises(ValueError, match="cut off"):
        list(token_files.read_blocks(stream, np.arange(10, dtype="<u4")))
