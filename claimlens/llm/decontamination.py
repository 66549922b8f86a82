"""Benchmark decontamination: finding test passages in training documents by shared word windows.

Every benchmark item becomes its set of windows of ``window`` consecutive normalised words (an item of
fewer words is one window). Executors get the items by broadcast and hash their windows; each document is
scanned for the hashes, and a hit is a whole window equal word for word. A broadcast holds one slice of the
benchmark. A larger benchmark takes one scan per slice, with the hits so far stored in between, so the driver and
the executors never hold more than a slice.

Words are runs of ASCII letters and digits (lower-cased) and of all characters beyond ASCII. Null or
empty texts have no words: such documents are clean, and such items are never found. Items that
share an id count as one; a null item id reads as an empty text. An empty benchmark hits nothing, and no documents
give no rows. Repeated documents are each scanned. A text is scanned whole, whatever its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.tables import stored
from claimlens.session import ship_code_by_value

#: Maps separators to spaces and A-Z to a-z; UTF-8 bytes of other characters stay.
PLAIN = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
              for b in range(256))
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Characters of benchmark text whose windows one scan looks for.
SLICE_CHARS = 16_000_000

Items = list[tuple[str, bytes]]


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(PLAIN).split()


def _run_hashes(found: list[bytes], size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words. Only one process can compare them: Python seeds its hashes."""
    return np.fromiter(map(hash, zip(*(islice(found, k, None) for k in range(size)))), np.int64)


class WindowIndex:
    """Where the windows of benchmark items stand, by hash: some 30 bytes a word."""

    def __init__(self, items: Items, window: int):
        known: dict[bytes, bytes] = {}
        texts = [[known.setdefault(w, w) for w in words(text)] for _, text in items]
        self.ids = [item for item, _ in items]
        self.words = [w for text in texts for w in text]
        self.first = np.cumsum([0, *map(len, texts)])
        sizes = np.array([min(window, len(text)) for text in texts], np.int64)
        self.tables = {}
        for size in sorted(set(sizes.tolist()) - {0}):
            own = np.flatnonzero(sizes == size).tolist()
            hashes = np.concatenate([_run_hashes(texts[k], size) for k in own])
            places = np.concatenate([np.arange(self.first[k], self.first[k + 1] - size + 1) for k in own])
            order = np.argsort(hashes, kind="stable")
            self.tables[size] = hashes[order], places[order]

    def matches(self, text: bytes | None) -> tuple[int, list[int], list[str]]:
        """Number of words, the positions of those inside a hit window, and the items hit."""
        found = words(text)
        hits, items = set(), set()
        for size, (hashes, places) in self.tables.items():
            own = _run_hashes(found, size)
            low = np.searchsorted(hashes, own)
            for at in np.flatnonzero(hashes.take(low, mode="clip") == own).tolist():
                run = found[at:at + size]
                same = [p for p in places[low[at]:np.searchsorted(hashes, own[at], "right")].tolist()
                        if self.words[p:p + size] == run]
                if same:
                    hits.update(range(at, at + size))
                    items.update((np.searchsorted(self.first, same, "right") - 1).tolist())
        return len(found), sorted(hits), sorted({self.ids[k] for k in items})


def _slices(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[Items]:
    """The items, in lists of at most SLICE_CHARS bytes (or a single longer item); one empty list if there are none."""
    items = benchmark.select(F.coalesce(benchmark[id_col].cast("string"), F.lit("")).alias("item"),
                             benchmark[text_col].cast("binary").alias("text")).filter("text is not null")
    out, room = [], SLICE_CHARS
    for item, text in items.toLocalIterator():
        if out and len(text) > room:
            yield out
            out, room = [], SLICE_CHARS
        out.append((item, bytes(text)))
        room -= len(text)
    yield out


def _scan(slice_of_items: Broadcast, window: int):
    @F.pandas_udf("n_words long, hits array<int>, items array<string>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        # A worker process keeps its broadcast values, so it builds the index once for all its tasks.
        held = slice_of_items.value
        index = held.get("index") or held.setdefault("index", WindowIndex(held["items"], window))
        return pd.DataFrame([index.matches(t) for t in texts], columns=["n_words", "hits", "items"])
    return scan


def with_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = 10, name: str = "leaks",
               id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``name``: n_words, hits (word positions inside hit windows) and items (ids hit)."""
    ship_code_by_value()
    sent = None
    for items in _slices(benchmark, id_col, item_text_col):
        if sent:
            docs = stored(docs, "benchmark-hits")
            sent.destroy()
        earlier, sent = sent, docs.sparkSession.sparkContext.broadcast({"items": items})
        found = _scan(sent, window)(F.coalesce(docs[text_col], F.lit("")).cast("binary"))
        if earlier:
            both = docs.withColumn("_more", found)
            docs = both.withColumn(name, F.struct(
                F.col("_more.n_words").alias("n_words"),
                *(F.array_union(f"{name}.{part}", f"_more.{part}").alias(part) for part in ("hits", "items")))).drop("_more")
        else:
            docs = docs.withColumn(name, found)
    return docs


def without_contaminated_documents(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                                   window: int = 10) -> DataFrame:
    """``docs`` without the documents that hold any benchmark window, columns unchanged."""
    return with_leaks(docs, benchmark, text_col, window, "_leaks").filter(F.size("_leaks.items") == 0).drop("_leaks")


def cut_words(text: bytes, hits: list[int]) -> bytes:
    """The text without the stretches that reach from the first to the last word of each run of hits."""
    spans = [m.span() for m in WORD.finditer(text)]
    out, at = [], 0
    for k, hit in enumerate(hits):
        if k == 0 or hits[k - 1] != hit - 1:
            out.append(text[at:spans[hit][0]])
        at = spans[hit][1]
    return b"".join([*out, text[at:]])


def without_contaminated_spans(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                               window: int = 10) -> DataFrame:
    """``docs`` with the benchmark passages cut out of the texts; other texts and columns unchanged."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series, hits: pd.Series) -> pd.Series:
        return pd.Series([cut_words(t, sorted(h)).decode() for t, h in zip(texts, hits)], dtype=object)

    found = with_leaks(docs, benchmark, text_col, window, "_leaks")
    return found.withColumn(text_col, F.when(found[text_col].isNull(), None).otherwise(
        cut(F.coalesce(found[text_col], F.lit("")).cast("binary"), F.col("_leaks.hits")))).drop("_leaks")
