"""Log-probabilities of texts under an n-gram model of the corpus, as a weighted automaton with failure arcs.

The model smooths every order with the one below (a Dirichlet prior): a word w after a context h has probability
(count(hw) + m p(w | shorter h)) / (count(h) + m), and words alone (count + 1) / (all + distinct + 1). As an automaton,
each context seen in training is a state. A seen n-gram is an arc with its log-probability; any other word first
takes the state's failure arc, which costs log(m / (count(h) + m)), to the state of the shorter context.

The model grows with the corpus, so no task holds all of it. Documents are read in chunks. A chunk asks for the counts
of its own n-grams, which are added up over the corpus by buckets of n-grams, and builds the part of the
automaton that its texts can reach. Each text then runs through it once, from left to right.

Words are maximal runs of characters other than ASCII white space, with A-Z lower-cased; every text ends with one
end token. Words and n-grams are told apart by 64-bit hashes. Null texts count as empty and hold the end token alone.
Repeated rows and ids all count and appear. A text is never cut short; one text must fit in a worker's memory together
with its n-grams. Without training texts every word costs the same; an empty table gives an empty result.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from claimlens.llm.tables import stored
from claimlens.session import ship_code_by_value

#: Weight of the shorter context in each order above the first; one weight makes a model of word pairs.
PRIOR = (16.0,)
#: Characters of text in a chunk, unless a single text is longer.
CHUNK_CHARS = 4_000_000
#: Numbers of the start and end tokens in every chunk's word list.
START, END = 0, 1


def _pack(*values) -> bytes:
    return zstandard.compress(pickle.dumps(values))


def _unpack(content: bytes) -> tuple:
    return pickle.loads(zstandard.decompress(content))


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted numbers as steps, with bytes of equal weight together: they compress better so."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked_keys(planes: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.uint64).ravel())


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of documents as rows of word numbers."""
    def row(ids: list, trains: list[bool], texts: list[bytes]) -> pa.RecordBatch:
        numbers = {b"": START, b" ": END}  # no word looks like these
        rows = []
        for text in texts:
            words = text.split()
            rows.append(np.array([START, *[numbers.setdefault(w, len(numbers)) for w in words], END], np.uint32))
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in numbers], np.uint64)
        content = _pack(ids, np.array(trains), np.array([len(r) for r in rows]), np.concatenate(rows), hashes)
        key = xxhash.xxh64_intdigest(content) - (1 << 63)  # equal chunks get equal keys
        return pa.record_batch([pa.array([key]), pa.array([content], pa.binary())], ["chunk", "content"])

    ids, trains, texts, room = [], [], [], CHUNK_CHARS
    for batch in batches:
        for own, text, train in zip(*batch.columns):
            text = (text.as_py() or "").encode().lower()  # bytes: A-Z only
            if ids and len(text) > room:
                yield row(ids, trains, texts)
                ids, trains, texts, room = [], [], [], CHUNK_CHARS
            ids.append(own.as_py())
            trains.append(bool(train.as_py()))
            texts.append(text)
            room -= len(text)
    if ids:
        yield row(ids, trains, texts)


def _longer(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of n-grams from those of their contexts and last words."""
    mixed = context * np.uint64(0x9E3779B97F4A7C15) + word
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def _ngrams(flat: np.ndarray, hashes: np.ndarray, order: int) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """The distinct n-grams of a chunk (hashes, sorted); per order, where they end and which n-gram it is there."""
    ends, keys = [np.arange(len(flat))], [hashes[flat]]
    for _ in range(1, order):
        # An n-gram may begin with the start token, but not reach over it into the text before.
        goes_on = np.append(flat[1:] != START, False)[ends[-1]]
        ends.append(ends[-1][goes_on] + 1)
        keys.append(_longer(keys[-1][goes_on], hashes[flat[ends[-1]]]))
    distinct, number = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, ends, np.split(number, np.cumsum([len(k) for k in keys])[:-1])


def _requests(order: int, buckets: int) -> Callable:
    """For every chunk and bucket: the chunk's n-grams with their counts in its training texts.

    Buckets are ranges of hashes, so the sorted n-grams of a chunk fall into them in order.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, content in zip(*batch.columns):
                _, train, lengths, flat, hashes = _unpack(content.as_py())
                keys, ends, numbers = _ngrams(flat, hashes, order)
                learned = np.repeat(train, lengths)
                counts = sum(np.bincount(n, learned[e], len(keys)) for e, n in zip(ends, numbers)).astype(np.uint32)
                is_word = np.zeros(len(keys), bool)
                is_word[numbers[0][flat != START]] = True
                cuts = np.searchsorted((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1))
                used = np.flatnonzero(np.diff(cuts))
                packets = [_pack(_packed_keys(keys[own]), counts[own], np.packbits(is_word[own]))
                           for own in (slice(cuts[b], cuts[b + 1]) for b in used)]
                yield pa.record_batch([pa.array(used, pa.int32()), pa.array([chunk.as_py()] * len(used), pa.int64()),
                                       pa.array(packets, pa.binary())], ["bucket", "chunk", "packet"])
    return ask


def _totals(requests: pa.Table) -> pa.Table:
    """Add up the counts of a bucket over all chunks, and answer each chunk in the order of its keys.

    The first answer also tells how many training tokens and distinct words the bucket holds.
    """
    parts = []
    for packet in requests["packet"]:
        planes, counts, is_word = _unpack(packet.as_py())
        parts.append((_unpacked_keys(planes), counts, np.unpackbits(is_word, count=len(counts))))
    keys, counts, is_word = (np.concatenate(column) for column in zip(*parts))
    distinct, first, number = np.unique(keys, return_index=True, return_inverse=True)
    total = np.bincount(number, counts).astype(np.int64)
    words = total[is_word[first] == 1]
    answers = np.split(total[number].astype(np.min_scalar_type(total.max())), np.cumsum([len(k) for k, *_ in parts])[:-1])
    rest = [0] * (len(parts) - 1)
    return pa.table([requests["bucket"], requests["chunk"], pa.array(map(_pack, answers), pa.binary()),
                     pa.array([int(words.sum()), *rest]), pa.array([int((words > 0).sum()), *rest])],
                    ["bucket", "chunk", "packet", "tokens", "words"])


class Automaton:
    """States, arcs and failure arcs for the n-grams of one chunk; state ``root`` has no context."""

    def __init__(self, flat: np.ndarray, ends: list[np.ndarray], numbers: list[np.ndarray], counts: np.ndarray,
                 tokens: int, distinct: int, prior: tuple[float, ...]):
        size = self.root = len(counts)
        counts = np.append(counts, 0).astype(float)
        context, shorter, word = (np.full(size + 1, size) for _ in range(3))
        chance = np.zeros(size + 1)
        at_end = None
        orders = []
        for k, (end, number) in enumerate(zip(ends, numbers)):
            word[number] = flat[end]
            if k:
                context[number], shorter[number] = at_end[end - 1], at_end[end]
            own = np.unique(number)
            if k == 0:
                chance[own] = (counts[own] + 1) / (tokens + distinct + 1)
            else:
                own = own[counts[own] > 0]
                weight = prior[k - 1]
                chance[own] = (counts[own] + weight * chance[shorter[own]]) / (counts[context[own]] + weight)
            orders.append(own)
            at_end = np.full(len(flat), size)
            at_end[end] = number
        arcs = np.concatenate(orders)
        self.width = int(flat.max()) + 1
        self.arcs = dict(zip((context[arcs] * self.width + word[arcs]).tolist(), arcs.tolist()))
        self.log_chance = np.log10(np.maximum(chance, 1e-300)).tolist()
        # Unseen words lead to the root, the longest n-grams to the context without their first word.
        following = np.where(counts > 0, np.arange(size + 1), size)
        if len(ends) > 1:
            following[orders[-1]] = shorter[orders[-1]]
        else:
            following[:] = size
        self.following = following.tolist()
        self.failure = shorter.tolist()
        self.failure_cost = np.zeros(size + 1)
        for k, own in enumerate(orders[:-1]):
            self.failure_cost[own] = np.log10(prior[k] / (counts[own] + prior[k]))
        self.failure_cost = self.failure_cost.tolist()

    def score(self, words: list[int], start: int) -> float:
        """Log-probability (base 10) of the words after the state ``start``."""
        total, state = 0.0, self.following[start]
        arcs, width = self.arcs, self.width
        for word in words:
            arc = arcs.get(state * width + word)
            while arc is None:
                total += self.failure_cost[state]
                state = self.failure[state]
                arc = arcs.get(state * width + word)
            total += self.log_chance[arc]
            state = self.following[arc]
        return total


def _scores(schema: pa.Schema, prior: tuple[float, ...], tokens: int, distinct: int) -> Callable:
    def score(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        packets = dict(zip(answers["bucket"].to_pylist(), answers["packet"]))
        batches = []
        for content in chunks["content"]:
            ids, train, lengths, flat, hashes = _unpack(content.as_py())
            _, ends, numbers = _ngrams(flat, hashes, len(prior) + 1)
            counts = np.concatenate([_unpack(packets[b].as_py())[0].astype(np.int64) for b in sorted(packets)])
            automaton = Automaton(flat, ends, numbers, counts, tokens, distinct, prior)
            single, stops = counts[numbers[0]], np.cumsum(lengths)
            base, totals = np.log10((single + 1) / (tokens + distinct + 1)), []
            for stop, length in zip(stops.tolist(), lengths.tolist()):
                own = slice(stop - length + 1, stop)
                totals.append((length - 1, int((single[own] > 0).sum()), float(base[own].sum()),
                               automaton.score(flat[own].tolist(), int(numbers[0][stop - length]))))
            columns = [ids, ~train, *zip(*totals)]
            batches.append(pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema))
        return pa.Table.from_batches(batches, schema)
    return score


def score_documents(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text",
                    prior: tuple[float, ...] = PRIOR) -> DataFrame:
    """One row per document: id, held_out, n_tokens, n_known, base_score, score and train_tokens.

    The model learns from the rows where ``train`` holds (null: not) and scores all rows. ``base_score`` is the
    log-probability by single words alone, ``score`` that of the whole model, both to base 10. With k weights in
    ``prior`` the longest n-grams have k + 1 words.
    """
    ship_code_by_value()
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    chunks = stored(texts.mapInArrow(_chunks, "chunk long, content binary"), "word-chunks")
    # As many buckets as chunks: a bucket then holds about as many n-grams as a chunk does.
    buckets = max(64, chunks.count())
    requests = chunks.mapInArrow(_requests(len(prior) + 1, buckets), "bucket int, chunk long, packet binary")
    answers = stored(requests.groupBy("bucket").applyInArrow(
        _totals, "bucket int, chunk long, packet binary, tokens long, words long"), "ngram-counts")
    tokens, distinct = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType), T.StructField("held_out", T.BooleanType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
        T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType())])
    return (chunks.groupBy("chunk").cogroup(answers.select("bucket", "chunk", "packet").groupBy("chunk"))
            .applyInArrow(_scores(to_arrow_schema(schema), prior, tokens, distinct), schema)
            .withColumn("train_tokens", F.lit(tokens).cast("long")))
