"""Which tokens of one tokenizer cover the same bytes as which tokens of another.

A byte-level BPE (A) and a SentencePiece model with byte fallback (B) cut the same text differently. Both read a
leading space and the text. Neither merges across the place where a space follows a visible character, so texts
are cut there and every distinct stretch of a chunk of documents is aligned once:

1. A's character offsets and B's spans give the ends of tokens that hold whole characters.
2. Tokens that hold parts of a character (several bytes-level tokens, or byte fallback) have no span of their
   own; their ends follow from their decoded bytes.
3. Where tokens of both end together, a group closes. Tokens whose bytes overlap are linked.

How many documents link two ids is counted with Spark over the whole corpus, and the counts go back to the chunks.

Null and empty texts have no tokens, and neither have texts that a tokenizer does not give back byte by byte, such
as those holding the character that B writes for a space. Repeated rows and ids all count and appear. A text is
never cut short; one text must fit in a worker's memory together with its tokens. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
import zstandard
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from claimlens.llm.tables import stored
from claimlens.session import ship_code_by_value

SPACE = "▁"
#: From a space after a visible character up to the next such space.
STRETCH = re.compile(r" [^ ]*(?:(?<=\s) [^ ]*)*")
WHOLE_TEXT = re.compile(r".+", re.DOTALL)
#: Characters of text in a chunk, unless a single text is longer, and stretches aligned at once.
CHUNK_CHARS, BATCH = 10_000_000, 5_000
#: An id pair is one number: A's id, then B's id in the lower bits.
B_BITS = 24


def _byte_alphabet() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write for the 256 bytes."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def _flat(lists: Iterable[Iterable[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), np.int64)


def _spread(sizes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The places starts[k], starts[k] + 1, ... of each run k, one run after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class Tokens(NamedTuple):
    """The tokens of some stretches that lie one after the other: ids, how many per stretch, where they end in bytes."""
    ids: np.ndarray
    sizes: np.ndarray
    ends: np.ndarray


class Aligned(NamedTuple):
    """Per stretch: tokens of A and of B, groups, links, whether its bytes are kept, groups as text; all id pairs."""
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    kept: np.ndarray
    names: np.ndarray
    links: np.ndarray


class Aligner:
    """Both tokenizers, and the alignment of stretches of text."""

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        alphabet, vocabulary = _byte_alphabet(), self.a.get_vocab(with_added_tokens=True)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(alphabet[c] for c in token) if set(token) <= alphabet.keys() else token.encode()
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace(SPACE, " ").encode()
                        for i, name in enumerate(names)]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, table))) for table in (self.a_bytes, self.b_bytes))
        self.lone_space = self.b.piece_to_id(SPACE)
        self.stretches = WHOLE_TEXT if any(re.search(f"[^{SPACE}]{SPACE}", name) for name in names) else STRETCH
        self.written = np.array(list(map(str, range(max(len(self.a_bytes), len(names))))), object)

    def align(self, stretches: list[str]) -> Aligned:
        """Tokenise every stretch by both, and align their tokens."""
        parts = [self._aligned(stretches[low:low + BATCH]) for low in range(0, len(stretches), BATCH)]
        return Aligned(*map(np.concatenate, zip(*parts or [self._aligned([])])))

    def _aligned(self, texts: list[str]) -> Aligned:
        contents = [text.encode() for text in texts]
        ours = self.a.encode_batch(texts, add_special_tokens=False)
        # B puts a space before what it reads, and makes nothing of an empty text.
        theirs = self.b.encode([t[1:] for t in texts], return_type="offset_mapping", num_threads=1)
        a_ids, a_sizes = _flat(e.ids for e in ours), np.array([len(e) for e in ours], np.int64)
        lone = {"ids": [self.lone_space], "offsets": [(0, 0)]}
        theirs = [found if found["ids"] else lone for found in theirs]
        b_ids, b_sizes = _flat(found["ids"] for found in theirs), np.array([len(found["ids"]) for found in theirs], np.int64)
        kept = np.ones(len(texts), bool)
        if not all(b"".join(map(table.__getitem__, ids.tolist())) == b"".join(contents)
                   for table, ids in ((self.a_bytes, a_ids), (self.b_bytes, b_ids))):
            kept = self._kept(contents, a_ids, a_sizes) & (self._kept(contents, b_ids, b_sizes, of_b=True))
            nothing, names = np.zeros(len(texts), np.int64), np.full(len(texts), "", object)
            counts = [nothing.copy() for _ in range(4)]
            found = self._aligned([text for text, good in zip(texts, kept) if good])
            for column, values in zip([*counts, names], [*found[:4], found.names]):
                column[kept] = values
            return Aligned(*counts, kept, names, found.links)
        # Characters of the joined texts, and where each begins in bytes.
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        at = np.append(0, np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)))
        first = np.cumsum([0, *map(len, texts)])[:-1]
        a_spans, b_spans = (
            at[_flat(chain.from_iterable(offsets)).reshape(-1, 2) + np.repeat(start, sizes)[:, None]] for offsets, start, sizes in (
                ((e.offsets for e in ours), first, a_sizes), ((found["offsets"] for found in theirs), first + 1, b_sizes)))
        return self._grouped(Tokens(a_ids, a_sizes, token_ends(a_spans, self.a_sizes[a_ids])),
                             Tokens(b_ids, b_sizes, token_ends(b_spans, self.b_sizes[b_ids])),
                             np.cumsum(list(map(len, contents))), kept)

    def _kept(self, contents: list[bytes], ids: np.ndarray, sizes: np.ndarray, of_b: bool = False) -> np.ndarray:
        """Which stretches a tokenizer gives back byte by byte."""
        table = self.b_bytes if of_b else self.a_bytes
        return np.array([b"".join(map(table.__getitem__, own.tolist())) == content
                         for own, content in zip(np.split(ids, np.cumsum(sizes)[:-1]), contents)])

    def _grouped(self, a: Tokens, b: Tokens, stops: np.ndarray, kept: np.ndarray) -> Aligned:
        """Link tokens whose bytes overlap; where tokens of both end together, a group ends."""
        a_starts, b_starts = np.append(0, a.ends)[:-1], np.append(0, b.ends)[:-1]
        first = np.searchsorted(b.ends, a_starts, "right")
        linked = np.searchsorted(b_starts, a.ends, "left") - first
        links = np.repeat(a.ids, linked) << B_BITS | b.ids[_spread(linked, first)]
        both = np.intersect1d(a.ends, b.ends, assume_unique=True)
        # A's ids of a group, then B's: a comma within each, "|" between them and ";" after the group.
        a_group, b_group = np.searchsorted(both, a.ends), np.searchsorted(both, b.ends)
        order = np.argsort(np.concatenate([a_group * 2, b_group * 2 + 1]), kind="stable")
        signs = np.concatenate([np.where(np.isin(a.ends, both), "|", ","), np.where(np.isin(b.ends, both), ";", ",")])
        written = (self.written[np.concatenate([a.ids, b.ids])] + signs.astype(object))[order].tolist()
        ends = np.cumsum(a.sizes + b.sizes).tolist()
        names = np.array(["".join(written[start:end]) for start, end in zip([0, *ends], ends)], object)
        n_links = np.diff(np.append(0, np.cumsum(linked))[np.append(0, np.cumsum(a.sizes))])
        n_groups = np.diff(np.searchsorted(both, stops, "right"), prepend=0)
        return Aligned(a.sizes, b.sizes, n_groups, n_links, kept, names, links)


def token_ends(spans: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where tokens end in bytes: at the end of their span, or, within a character, after their decoded bytes.

    ``spans`` holds where each token starts and ends by whole characters, ``sizes`` how many bytes it decodes to.
    """
    start, end = spans[:, 0], spans[:, 1]
    shared = start == end
    shared[:-1] |= start[1:] < end[:-1]
    shared[1:] |= start[1:] < end[:-1]
    decoded = np.cumsum(sizes)
    # The last token before that holds whole characters, if any.
    clear = np.maximum.accumulate(np.where(shared, -1, np.arange(len(end))))
    known = np.where(clear < 0, 0, end[clear] - decoded[clear]) if len(end) else end
    return np.where(shared, known + decoded, end)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums over runs of the given sizes, which may be empty."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[np.append(0, np.cumsum(sizes, dtype=np.int64))])


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for many small integers sorting is faster than the hashing of ``np.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


def _document_counts(links: np.ndarray, sizes: np.ndarray, doc: np.ndarray, stretch: np.ndarray) -> tuple:
    """The distinct id pairs of a chunk, and how many of its documents hold each."""
    pairs, number = np.unique(links, return_inverse=True)
    doc, stretch = np.divmod(_distinct(doc * max(1, len(sizes)) + stretch), max(1, len(sizes)))
    size = sizes[stretch]
    every = number[_spread(size, (np.cumsum(sizes) - sizes)[stretch])]
    once = _distinct(np.repeat(doc, size) * max(1, len(pairs)) + every) % max(1, len(pairs))
    return pairs, np.bincount(once, minlength=len(pairs))


def _chunks(files: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Aligned chunks: their documents as rows of stretches, and their id pairs with document counts."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker process keeps its broadcast values, so it builds the tokenizers once for all its tasks.
        aligner = files.value.get("aligner") or files.value.setdefault("aligner", Aligner(*files.value["files"]))

        def row(ids: list, texts: list[str]) -> pa.RecordBatch:
            numbers, places = {}, []
            for text in texts:
                cut = aligner.stretches.findall(" " + text) if text else []
                places.append(np.array([numbers.setdefault(s, len(numbers)) for s in cut], np.int64))
            found = aligner.align(list(numbers))
            for k, own in enumerate(places):
                if not found.kept[own].all():
                    places[k] = own[:0]
            sizes = np.array(list(map(len, places)))
            stretch = np.concatenate(places)
            digests = [hashlib.sha256("".join(found.names[own])[:-1].encode()).hexdigest() if len(own) else "" for own in places]
            totals = [_sums(values[stretch], sizes) for values in found[:4]]
            pairs, held = _document_counts(found.links, found.n_links, np.repeat(np.arange(len(ids)), sizes), stretch)
            content = zstandard.compress(pickle.dumps(
                (ids, [*totals, digests], np.searchsorted(pairs, found.links).astype(np.uint32), found.n_links.astype(np.uint32),
                 stretch.astype(np.uint32), sizes)))
            key = xxhash.xxh64_intdigest(content) - (1 << 63)  # equal chunks get equal keys
            return pa.record_batch([pa.array([key]), pa.array([content], pa.binary()),
                                    pa.array([pairs], pa.list_(pa.int64())), pa.array([held], pa.list_(pa.int64()))],
                                   ["chunk", "content", "pair", "docs"])

        ids, texts, room = [], [], CHUNK_CHARS
        for batch in batches:
            for own, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py() or ""
                if ids and len(text) > room:
                    yield row(ids, texts)
                    ids, texts, room = [], [], CHUNK_CHARS
                ids.append(own.as_py())
                texts.append(text)
                room -= len(text)
        if ids:
            yield row(ids, texts)
    return align


def _with_counts(schema: pa.Schema) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Documents of a chunk with the corpus-wide counts of their links."""
    def finish(chunks: pa.Table, counts: pa.Table) -> pa.Table:
        order = np.argsort(counts["pair"].to_numpy(), kind="stable")
        count, best = counts["n"].to_numpy()[order], counts["best"].to_numpy()[order].astype(np.int64)
        batches = []
        for content in chunks["content"]:
            ids, columns, number, n_links, stretch, sizes = pickle.loads(zstandard.decompress(content.as_py()))
            sums = [_sums(_sums(values[number], n_links)[stretch], sizes) for values in (best, count)]
            batches.append(pa.record_batch([pa.array(c, f.type) for c, f in zip([ids, *columns, *sums], schema)], schema=schema))
        return pa.Table.from_batches(batches, schema)
    return finish


def align_documents(docs: DataFrame, byte_level_path: str, pieces_path: str, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: id, n_a, n_b, n_groups, n_links, groups_sha256, n_best and count_sum.

    ``byte_level_path`` names a byte-level BPE of the tokenizers library, ``pieces_path`` a SentencePiece model.
    ``count_sum`` adds, over the links of a document, how many documents hold the same id pair linked; ``n_best``
    counts the links whose pair is the most widespread one of its A token.
    """
    ship_code_by_value()
    with open(byte_level_path, encoding="utf-8") as byte_level, open(pieces_path, "rb") as pieces:
        files = docs.sparkSession.sparkContext.broadcast({"files": (byte_level.read(), pieces.read())})
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    chunks = stored(texts.mapInArrow(_chunks(files), "chunk long, content binary, pair array<long>, docs array<long>"),
                    "aligned-chunks")
    held = chunks.select(F.col("chunk").alias("holder"), F.inline(F.arrays_zip("pair", "docs")))
    counts = held.groupBy("pair").agg(F.sum("docs").alias("n")).withColumn("a", F.shiftright("pair", B_BITS))
    # One row per id of A's vocabulary, whatever the size of the corpus.
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))
    ranked = counts.join(F.broadcast(highest), "a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    answers = held.select("holder", "pair").distinct().join(ranked, "pair")
    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType), *(T.StructField(c, T.LongType()) for c in (
            "n_a", "n_b", "n_groups", "n_links")), T.StructField("groups_sha256", T.StringType()),
        T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
    return (chunks.select("chunk", "content").groupBy("chunk").cogroup(answers.groupBy("holder"))
            .applyInArrow(_with_counts(to_arrow_schema(schema)), schema))
