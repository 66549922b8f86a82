"""Byte-level BPE over a corpus: every distinct word is encoded once, for all documents together.

1. Each task splits its documents into words and writes chunks: the chunk's distinct words, and its texts
   as positions in that word list.
2. The words of all chunks are shuffled by word, packed by a hash of the word; equal words meet, are encoded
   once, and their token ids go back to the chunks that asked for them.
3. Each chunk looks up its positions and reassembles the token ids of its documents in order.

Decoding looks up the bytes of every token id in the vocabulary, which is small and fixed.

Null text counts as empty and has no tokens. Repeated rows and ids all appear in the result. A text
is never cut, so one text must fit in a worker's memory together with its tokens.
"""

from __future__ import annotations

import base64
import pickle
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import xxhash
import zstandard
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from claimlens.session import ship_code_by_value

#: How text is split into words before merging; the vocabulary was built with this pattern.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
ANY_TEXT = regex.compile(SPLIT.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\S", r"\P{White_Space}")
                         .replace(r"\s", r"\p{White_Space}"))
#: The same pattern spelt out for texts of Latin letters and common punctuation, which a faster engine splits.
LETTERS, DIGITS, SPACES = "A-Za-zªµºÀ-ÖØ-öø-ʯ", "0-9²³¹¼-¾", " \t-\r\x85\xa0"
LATIN_TEXT = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[{DIGITS}]+| ?[^{SPACES}{LETTERS}{DIGITS}]+"
                        f"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
BEYOND_LATIN = re.compile("[^\0-ʯ‐-‧‰-⁞€]")
#: Characters of text in a chunk, unless a single text is longer.
CHUNK_CHARS = 12_000_000
#: Packets that a chunk's words are dealt to at least, and documents handed on at once.
LEAST_BUCKETS, BATCH = 256, 500


def split_words(text: str) -> list[str]:
    return (ANY_TEXT if BEYOND_LATIN.search(text) else LATIN_TEXT).findall(text)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: one base64 token and its id a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pack(*values) -> bytes:
    return zstandard.compress(pickle.dumps(values))


def _unpack(content: bytes) -> tuple:
    return pickle.loads(zstandard.decompress(content))


def _planes(numbers: np.ndarray) -> bytes:
    """The numbers' bytes, those of equal weight together: they compress better so."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, words, places, room = [], {}, [], CHUNK_CHARS

    def row():
        every = np.concatenate(places)
        parts = _pack(list(words)), _pack(ids, [len(p) for p in places], _planes(every))
        content = pickle.dumps(parts)
        key = xxhash.xxh64_intdigest(content) - (1 << 63)  # equal chunks get equal keys
        return pa.record_batch([pa.array([key]), pa.array([content], pa.binary())], ["chunk", "content"])

    for batch in batches:
        for own, text in zip(batch.column(0), batch.column(1)):
            text = text.as_py() or ""
            if ids and len(text) > room:
                yield row()
                ids, words, places, room = [], {}, [], CHUNK_CHARS
            number = words.setdefault
            places.append(np.array([number(w, len(words)) for w in split_words(text)], np.uint32))
            ids.append(own.as_py())
            room -= len(text)
    if ids:
        yield row()


def _chunk_words(buckets: int):
    """The distinct words of each chunk, packed by a hash of the word."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, content in zip(batch.column(0), batch.column(1)):
                words = np.array(_unpack(pickle.loads(content.as_py())[0])[0], object)
                bucket = np.array([zlib.crc32(w.encode()) % buckets for w in words], np.int64)
                order = np.argsort(bucket, kind="stable")
                for own in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                    if len(own):
                        yield pa.record_batch([
                            pa.array([int(bucket[own[0]])], pa.int32()), pa.array([chunk.as_py()], pa.int64()),
                            pa.array([_pack(_planes(own), words[own].tolist())], pa.binary())],
                            ["bucket", "chunk", "words"])
    return split


def _encoder(ranks: Broadcast):
    """Encodes the words of a bucket, each distinct one once."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks.value, special_tokens={})
        last, known = None, {}
        for batch in batches:
            for bucket, chunk, content in zip(*(column.to_pylist() for column in batch.columns)):
                if bucket != last:
                    last, known = bucket, {}
                places, words = _unpack(content)
                for word in words:
                    if word not in known:
                        known[word] = encoding.encode_ordinary(word)
                codes = [known[word] for word in words]
                tokens = np.fromiter(chain.from_iterable(codes), np.uint32)
                yield pa.record_batch([pa.array([chunk], pa.int64()), pa.array(
                    [_pack(places, _planes(np.array([len(c) for c in codes])), _planes(tokens))], pa.binary())],
                    ["chunk", "codes"])
    return encode


def _reassembled(schema: pa.Schema, by_id: Broadcast | None):
    def reassemble(chunks: pa.Table, codes: pa.Table) -> pa.Table:
        parts = [[_numbers(planes) for planes in _unpack(content.as_py())] for content in codes["codes"]]
        if not parts:
            parts = [[np.zeros(0, np.uint32)] * 3]
        places, lengths, flat = (np.concatenate(column) for column in zip(*parts))
        size, start = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
        size[places] = lengths
        start[places] = np.cumsum(lengths, dtype=np.int64) - lengths
        batches = []
        for content in chunks["content"]:
            ids, counts, planes = _unpack(pickle.loads(content.as_py())[1])
            every, at = _numbers(planes), 0
            for low in range(0, len(ids), BATCH):
                texts, totals = [], []
                for count in counts[low:low + BATCH]:
                    words = every[at:at + count]
                    sizes = size[words]
                    stops = np.cumsum(sizes)
                    totals.append(int(stops[-1]) if count else 0)
                    texts.append(flat[np.arange(totals[-1]) + np.repeat(start[words] - (stops - sizes), sizes)].tobytes())
                    at += count
                columns = [pa.array(ids[low:low + BATCH], schema.field(0).type), pa.array(totals, pa.int64()),
                           pa.array(texts, pa.binary())]
                if by_id:
                    columns.append(pa.array([token_bytes(t, by_id.value) for t in texts], pa.binary()))
                batches.append(pa.record_batch(columns, schema=schema))
        return pa.Table.from_batches(batches, schema)
    return reassemble


def token_bytes(token_ids: bytes, by_id: dict[int, bytes]) -> bytes:
    """What token ids (little-endian unsigned 32-bit integers) stand for."""
    return b"".join(map(by_id.__getitem__, np.frombuffer(token_ids, "<u4").tolist()))


def read_tokens(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(path).items()}


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                     decode: bool = False) -> DataFrame:
    """One row per document: id, n_tokens and token_ids (little-endian unsigned 32-bit integers).

    With ``decode``, the column ``decoded`` holds the bytes that the ids stand for, looked up where the
    ids are put together.
    """
    ship_code_by_value()
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))
    buckets = max(LEAST_BUCKETS, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    chunks = texts.mapInArrow(_chunks, "chunk long, content binary").repartition("chunk")
    codes = (chunks.mapInArrow(_chunk_words(buckets), "bucket int, chunk long, words binary")
             .repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(_encoder(ranks), "chunk long, codes binary"))
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("n_tokens", T.LongType()),
                           T.StructField("token_ids", T.BinaryType())]
                          + [T.StructField("decoded", T.BinaryType())] * decode)
    by_id = spark.sparkContext.broadcast(read_tokens(ranks_path)) if decode else None
    return (chunks.groupBy("chunk").cogroup(codes.groupBy("chunk"))
            .applyInArrow(_reassembled(to_arrow_schema(schema), by_id), schema))


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with a column ``decoded``: the bytes that each row's token_ids stand for."""
    ship_code_by_value()
    table = encoded.sparkSession.sparkContext.broadcast(read_tokens(ranks_path))

    @F.pandas_udf("binary")
    def decode(token_ids):
        return token_ids.map(lambda ids: token_bytes(ids, table.value))

    return encoded.withColumn("decoded", decode("token_ids"))
