"""Token ids of a corpus in compact files, and back.

Ids are numbered by how often the corpus has them, so that the common ones are small.  Each
number is kept in as many whole bytes as it needs, one to four.  The lengths stand apart
from the numbers: a control byte holds those of four numbers, two bits each.  A reader looks
up each control byte in a table of the sixteen bytes that four numbers could fill, and puts
the data bytes where the table says, for a whole block at once.

A folder holds ``vocabulary`` (the ids from the most frequent on, as little-endian unsigned
32-bit numbers) and files of blocks.  A block has the number of its documents, of control
bytes and of data bytes (64 bits each), then for each document its key (64 bits), whether the key
is null (a byte) and its number of ids (64 bits), then control bytes and data bytes.  Each
document begins with a control byte of its own; zeros fill its last four numbers.

Documents lie in ascending order of their keys, null first; rows with equal keys stand side
by side in any order.  Null and empty texts have the end id only.  An empty table makes no
files.  Very long texts are encoded in one piece; other texts share blocks of about a
million ids.
"""

from __future__ import annotations

import os
import re
import string
import struct
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farspark.llm.shingles import chunks
from farspark.operators.common import stored
from farspark.session import job_dir

TOKENIZER = "word_bpe_49k.json"
BLOCK_IDS = 1 << 20
FILE_BYTES = 64 << 20
KNOWN_WORDS = 200_000
_HEAD = "<QQQ"
_FILES = "part int, number int, path string, documents long, ids long"

#: For each control byte, which of the sixteen bytes of four numbers are kept.
KEPT_BYTES = (np.arange(4) <= (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)[:, :, None]).reshape(256, 16)

#: Small letters that tokenizers write one by one: a to z and those of western Europe.
LETTERS = string.ascii_lowercase + "".join(c for c in map(chr, range(0xDF, 0x100)) if c.isalpha())
_LETTER, _DIGIT, _SIGN, _APOSTROPHE = 1, 2, 4, 8
#: The kind of each byte, and from which kinds before it a byte is parted.
_KIND, _PARTED_FROM = bytearray(256), bytearray(256)
for _letters, _kind, _from in ((string.punctuation, _SIGN, _LETTER | _DIGIT), ("'", _APOSTROPHE, _LETTER | _DIGIT),
                               (string.ascii_lowercase, _LETTER, _DIGIT | _SIGN),
                               (string.digits, _DIGIT, _LETTER | _DIGIT | _SIGN | _APOSTROPHE)):
    for _byte in _letters.encode():
        _KIND[_byte], _PARTED_FROM[_byte] = _kind, _from


def pack(numbers: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Control bytes and data bytes of documents with so many numbers each, and where those of each document end."""
    quads = -(-counts // 4)
    full = np.zeros(4 * quads.sum(), "<u4")
    full[_used(counts)] = numbers
    more = (full > 0xFF).astype(np.uint8) + (full > 0xFFFF) + (full > 0xFFFFFF)
    control = np.bitwise_or.reduce(more.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8), axis=1).astype(np.uint8)
    size = np.cumsum(np.concatenate([[0], KEPT_BYTES.sum(axis=1)[control]]))
    return control, full.view(np.uint8).reshape(-1, 16)[KEPT_BYTES[control]], np.cumsum(quads), size[np.cumsum(quads)]


def unpack(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers that ``pack`` was given."""
    full = np.zeros((len(control), 16), np.uint8)
    full[KEPT_BYTES[control]] = data
    return full.reshape(-1).view("<u4")[_used(counts)]


def _used(counts: np.ndarray) -> np.ndarray:
    """Where numbers stand when those of each document are filled up to a multiple of four."""
    filled = -(-counts // 4) * 4
    return np.arange(counts.sum()) + np.repeat(np.cumsum(filled - counts) - (filled - counts), counts)


class WordEncoder:
    """Token ids of texts, for tokenizers that drop white space.

    With those, a text has the ids of its words, one after the other, so each distinct word
    is encoded once and looked up afterwards.  Where the tokenizer ignores case and parts words
    from digits and punctuation, they are parted before, which leaves far fewer distinct ones.
    """

    def __init__(self, tokenizer: str, end_id: int):
        self.tokenizer = Tokenizer.from_file(tokenizer)
        self.model = self.tokenizer.model
        self.added = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        sample = "".join(f"Ab{c}c1{c}23" for c in string.punctuation)
        self.parts_words = self._pieces(sample) == [p for w in _parted(sample.lower().encode()).split() for p in self._pieces(w.decode())]
        # Words of these letters alone go to the model as they are, each letter written its way.
        letters = {c: "".join(self._pieces(c)) for c in LETTERS}
        usual = self._pieces(LETTERS) == ["".join(letters.values())] and not any(t.decode().isalpha() for t in self.added)
        self.letters, self.plain = str.maketrans(letters), re.compile(f"[{LETTERS}]+" if usual else "(?!)")
        # The end of a text counts as a word.
        self.numbers: dict[bytes | None, int] = {None: 0}
        self.ids, self.ends, self.sizes, self.used = np.array([end_id], np.int32), np.array([1]), np.array([1]), np.array([0])

    def _pieces(self, text: str) -> list[str]:
        """What the tokenizer gives to its model, one piece at a time."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def words(self, text: bytes) -> list[bytes]:
        text = text.replace(b"\n", b" ")
        if self.parts_words:
            lower = text.lower()
            # Some accents (U+0300 to U+033F) join a capital but not a small letter, or the other way round.
            if b"\xcc" not in text and not any(t in lower for t in self.added):
                text = _parted(lower)
        return text.split(b" ")

    def forget(self) -> None:
        """Keep the half of the words that was used most since the last time."""
        self.used[0] = self.used.max() + 1
        kept = np.argsort(-self.used, kind="stable")[:1 + KNOWN_WORDS // 2]
        words = list(self.numbers)
        self.numbers = {words[i]: number for number, i in enumerate(kept.tolist())}
        self.ids, self.sizes = self.ids[_stretches(self.ends[kept], self.sizes[kept])], self.sizes[kept]
        self.ends, self.used = np.cumsum(self.sizes), np.zeros(len(kept), np.int64)

    def learn(self, words: list[bytes]) -> None:
        """Encode new words, if not plain then a hundred at a time; offsets tell which ids belong to which word."""
        plain, others = {}, {}
        for word in words:
            text = word.decode()
            (plain if self.plain.fullmatch(text) else others)[word] = text
        counts, found = [], []
        for text in plain.values():
            tokens = self.model.tokenize(text.translate(self.letters))
            counts.append(len(tokens))
            found += [token.id for token in tokens]
        sizes, ids = [self.sizes, np.array(counts, np.int64)], [self.ids, np.array(found, np.int32)]
        texts = list(others.values())
        for run in (" ".join(texts[i:i + 100]) for i in range(0, len(texts), 100)):
            encoded = self.tokenizer.encode(run, add_special_tokens=False)
            gaps = np.flatnonzero(np.frombuffer(run.encode("utf-32-le"), "<u4") == 32)
            owner = np.searchsorted(gaps, [begin for begin, _ in encoded.offsets])
            sizes.append(np.bincount(owner, minlength=len(gaps) + 1))
            ids.append(np.array(encoded.ids, np.int32))
        self.numbers |= zip(chain(plain, others), range(len(self.sizes), len(self.sizes) + len(words)), strict=True)
        self.sizes, self.ids = np.concatenate(sizes), np.concatenate(ids)
        self.ends, self.used = np.cumsum(self.sizes), np.append(self.used, np.zeros(len(words), np.int64))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by the end id, and the number of ids of each text."""
        if len(self.numbers) > KNOWN_WORDS:
            self.forget()
        words, ends = [], []
        for text in texts:
            words += self.words(text)
            words.append(None)
            ends.append(len(words))
        at = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(at < 0).tolist()
        if new:
            self.learn(list(dict.fromkeys(map(words.__getitem__, new))))
            at[new] = [self.numbers[words[i]] for i in new]
        self.used += np.bincount(at, minlength=len(self.used))
        sizes = self.sizes[at]
        total = np.cumsum(sizes)
        return self.ids[_stretches(self.ends[at], sizes)], np.diff(total[np.array(ends) - 1], prepend=0)


def _stretches(ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of stretches with these ends and sizes, one stretch after the other."""
    total = np.cumsum(sizes)
    return np.arange(total[-1]) + np.repeat(ends - total, sizes)


def _parted(text: bytes) -> bytes:
    """Put spaces between small letters, digits and punctuation, and between digits.

    An apostrophe stays with what follows, as in ``'s``.
    """
    kind, parted_from = (np.frombuffer(text.translate(table), np.uint8) for table in (_KIND, _PARTED_FROM))
    return np.insert(np.frombuffer(text, np.uint8), np.flatnonzero(kind[:-1] & parted_from[1:]) + 1, 32).tobytes()


@lru_cache(maxsize=1)
def word_encoder(tokenizer: str, end_id: int) -> WordEncoder:
    """The encoder of this process, whose words serve all tasks that it runs."""
    return WordEncoder(tokenizer, end_id)


def tokenize(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids) for each row of ``docs``; ``tokenizer`` is the path of a file that all executors can read."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer, end_id)
        for batch in batches:
            for first, texts in chunks(batch["text"].to_pylist()):
                ids, counts = encoder.encode(texts)
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), ids)
                yield pa.RecordBatch.from_arrays([batch["key"].slice(first, len(texts)), lists], ["key", "ids"])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(encode, "key long, ids array<int>")


@dataclass
class TokenFiles:
    folder: str
    files: DataFrame   # part, number, path, documents, ids; in the order of part and number


def write_token_files(tokens: DataFrame, folder: str) -> TokenFiles:
    """Write ``tokens`` (key, ids), read more than once, to files below ``folder``.

    Each attempt of a task writes files of its own; only those of attempts that ended well are listed.
    """
    spark = tokens.sparkSession
    seen = tokens.select(F.explode("ids").alias("id")).groupBy("id").count()
    # One row for each id of the vocabulary, however large the corpus is.
    vocabulary = np.array([r[0] for r in seen.orderBy(F.desc("count"), "id").select("id").collect()], np.int32).view("<u4")
    number_of = np.zeros(int(vocabulary.max(initial=0)) + 1, "<u4")
    number_of[vocabulary] = np.arange(len(vocabulary))
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(f"{root}/vocabulary", compression=None) as out:
        out.write(vocabulary.tobytes())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches, lambda b: b["ids"].value_lengths()):
            counts = batch["ids"].value_lengths().to_numpy()
            packed = pack(number_of[batch["ids"].flatten().to_numpy()], counts.astype(np.int64))
            control, data = (pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)),
                                                                             pa.py_buffer(np.ascontiguousarray(content))])
                             for content, ends in zip(packed[:2], packed[2:], strict=True))
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(counts.astype(np.int64)), control, data],
                                             ["key", "count", "control", "data"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, base = fs.FileSystem.from_uri(folder)
        part, number, out, made = TaskContext.get().partitionId(), 0, None, None
        for block in _blocks(batches, lambda b: b["count"]):
            if out is None:
                made = {"part": part, "number": number, "path": f"{base}/{uuid.uuid4().hex}.ids", "documents": 0, "ids": 0}
                out = target.open_output_stream(made["path"], compression=None)
            keys, counts = block["key"], block["count"].to_numpy()
            control, data = (b"".join(block[c].to_pylist()) for c in ("control", "data"))
            for piece in (struct.pack(_HEAD, len(keys), len(control), len(data)), keys.fill_null(0).to_numpy().tobytes(),
                          keys.is_null().to_numpy(zero_copy_only=False).tobytes(), counts.tobytes(), control, data):
                out.write(piece)
            made |= {"documents": made["documents"] + len(keys), "ids": made["ids"] + int(counts.sum())}
            if out.tell() >= FILE_BYTES:
                out.close()
                yield _listed(made)
                number, out = number + 1, None
        if out is not None:
            out.close()
            yield _listed(made)

    # The row number keeps a key that many rows share from filling one part.
    packed = tokens.mapInArrow(encode, "key long, count long, control binary, data binary")
    placed = packed.withColumn("row", F.monotonically_increasing_id())
    ordered = placed.repartitionByRange("key", "row").sortWithinPartitions("key", "row").drop("row")
    return TokenFiles(folder, stored(ordered.mapInArrow(write, _FILES), "token-files"))


def _listed(made: dict) -> pa.RecordBatch:
    kinds = {"part": pa.int32(), "number": pa.int32(), "path": pa.string(), "documents": pa.int64(), "ids": pa.int64()}
    return pa.RecordBatch.from_pylist([made], schema=pa.schema(kinds))


def _blocks(batches: Iterator[pa.RecordBatch], counts: Callable[[pa.RecordBatch], pa.Array]) -> Iterator[pa.RecordBatch]:
    """Whole documents with about ``BLOCK_IDS`` ids at a time; ``counts`` tells how many each one has."""
    for batch in batches:
        ends = np.cumsum(np.append(0, counts(batch).to_numpy()))
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + BLOCK_IDS, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def read_blocks(stream, vocabulary: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Keys, numbers of ids and ids of the blocks of an open file."""
    while head := stream.read(struct.calcsize(_HEAD)):
        documents, quads, size = struct.unpack(_HEAD, head)
        body = np.frombuffer(stream.read(17 * documents + quads + size), np.uint8)
        if len(body) < 17 * documents + quads + size:
            raise ValueError("a block is cut off")
        keys, null, counts, control, data = np.split(body, np.cumsum([8 * documents, documents, 8 * documents, quads]))
        counts = np.frombuffer(counts.tobytes(), "<i8")
        yield pa.array(keys.view("<i8"), mask=null.view(bool)), counts, vocabulary[unpack(control, data, counts)]


def read_token_files(source: TokenFiles) -> DataFrame:
    """(key, start, n_tokens, ids) of every document.

    ``start`` counts the ids of all documents before it.  ``ids`` holds its own as
    little-endian unsigned 32-bit numbers, for ``numpy.frombuffer``.
    """
    folder, files = source.folder, source.files

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        with store.open_input_stream(f"{root}/vocabulary", compression=None) as stream:
            vocabulary = np.frombuffer(stream.read(), "<u4")
        for batch in batches:
            for row in batch.to_pylist():
                before = row["before"]
                with store.open_input_stream(row["path"], compression=None) as stream:
                    for keys, counts, ids in read_blocks(stream, vocabulary):
                        ends = np.cumsum(counts)
                        whole = ids.tobytes()
                        own = pa.array([whole[4 * (e - c):4 * e] for e, c in zip(ends.tolist(), counts.tolist(), strict=True)],
                                       pa.binary())
                        yield pa.RecordBatch.from_arrays([keys, pa.array(before + ends - counts), pa.array(counts), own],
                                                         ["key", "start", "n_tokens", "ids"])
                        before += len(ids)

    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    spread = max(files.sparkSession.sparkContext.defaultParallelism, files.count())
    return placed.repartition(spread).mapInArrow(read, "key long, start long, n_tokens long, ids binary")


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the files of the whole corpus.

    ``tokenizer`` is by default the 49,408-word vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    target = job_dir(spark, "token-ids")
    target = target if "://" in target or target.startswith("file:") else f"file://{target}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    tokens = stored(tokenize(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), end_id), "tokens")
    return read_token_files(write_token_files(tokens, target)).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
