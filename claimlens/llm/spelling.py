"""Spelling variants: words of the corpus that differ by one inserted, deleted or replaced character.

1. Words and their numbers of occurrences are counted over all documents, each task adding up its own first.
2. Two words one edit apart share their first half or their last half. Words meet in blocks by length and half; a
   block also takes the words that are one character longer. Blocks of many words are cut into tiles, and every pair of
   tiles is one row, so no task holds a whole block.
3. In a tile pair, a product of the letter-count matrices gives all squared distances at once. One edit moves it by
   two at most, so only pairs within that distance are compared letter by letter.
4. A word's form is its most frequent near word, if that is clearly more frequent; following forms leads to the root.

Null and empty texts have no words. Repeated rows and ids all count. Texts are never cut short, and words may have any length.
Among near words of equal frequency the first in code-point order is taken. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.tables import stored
from claimlens.session import ship_code_by_value

#: Latin letters, with those of Latin-1.
RUN = re.compile("[A-Za-zÀ-ÿ]+")
#: Letters as they are counted: lower-case a-z and the Latin-1 range.
FIRST_ACCENTED, LETTERS = 0xC0, 26 + 64
#: Distinct words a task adds up before it hands them on, and words in a tile.
COUNTED, TILE = 500_000, 1_500


def _counted(change: Callable[[object, str], str] | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Counter()

        def rows() -> pa.RecordBatch:
            return pa.record_batch([pa.array(known.keys(), pa.string()), pa.array(known.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for own, text in zip(*batch.columns):
                runs = RUN.findall((text.as_py() or "").encode().lower().decode())  # bytes: A-Z only
                if change:
                    own = own.as_py()
                    for run, n in Counter(runs).items():
                        known[change(own, run)] += n
                else:
                    known.update(runs)
                if len(known) > COUNTED:
                    yield rows()
                    known = Counter()
        if known:
            yield rows()
    return count


def word_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_letters: int = 5, least_n: int = 3,
                change: Callable[[object, str], str] | None = None) -> DataFrame:
    """Words of at least ``least_letters`` characters that occur ``least_n`` times or more: word, n.

    ``change`` maps a document's id and a word to the word that counts in its place.
    """
    ship_code_by_value()
    texts = docs.select(docs[id_col], docs[text_col])
    return (texts.mapInArrow(_counted(change), "word string, n long").filter(F.length("word") >= least_letters)
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_n))


def _blocks(words: DataFrame, tile: int) -> DataFrame:
    """Rows of words that may be near each other: the words of one tile pair of one block."""
    def halves(length):
        first = F.floor(length / 2).cast("int")
        return [F.struct(length.alias("length"), F.lit(last).alias("last"), part.alias("part")) for last, part in (
            (False, F.substring("word", F.lit(1), first)), (True, F.right("word", length - first)))]

    own = F.length("word")  # a word is also the longer one in the blocks one length below
    rows = words.select("word", "n", F.explode(F.array(*halves(own), *halves(own - 1))).alias("block"))
    tiles = rows.groupBy("block").agg(F.count("*").alias("size")).filter("size > 1").select(
        "block", F.ceil(F.col("size") / tile).cast("int").alias("tiles"))
    dealt = rows.join(tiles, "block").withColumn("tile", F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int"))
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "block", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
        F.struct("word", "n", "tile").alias("member"))
    return (pairs.groupBy("block", "low", "high").agg(F.collect_list("member").alias("members"))
            .filter(F.size("members") > 1).select("block.length", "block.last", "low", "high", "members"))


def letter_counts(words: list[str]) -> np.ndarray:
    """One row per word: how often it holds each letter."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    column = np.where(codes < FIRST_ACCENTED, codes - ord("a"), codes - FIRST_ACCENTED + 26)
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(row * LETTERS + column, minlength=len(words) * LETTERS).reshape(-1, LETTERS).astype(float)


def one_edit_apart(short: str, long: str) -> bool:
    """Whether one character inserted into ``short``, or replaced in it, gives ``long``."""
    at = next((k for k, (a, b) in enumerate(zip(short, long)) if a != b), len(short))
    return short != long and short[at + (len(short) == len(long)):] == long[at + 1:]


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of near words within each row of ``_blocks``."""
    for batch in batches:
        found = []
        for length, last, low, high, members in zip(*(column.to_pylist() for column in batch.columns)):
            words = [m["word"] for m in members]
            counts = letter_counts(words)
            tile = np.array([m["tile"] for m in members])
            short = np.array([len(w) == length for w in words])
            norms = (counts * counts).sum(axis=1)
            left = np.flatnonzero(short)
            distance = norms[left, None] + norms[None, :] - 2 * counts[left] @ counts.T
            wanted = (distance <= 2) & (~short | (np.arange(len(words)) > left[:, None]))
            if low != high:  # pairs within one tile belong to that tile's own row
                wanted &= tile[left, None] != tile[None, :]
            half = length // 2
            for i, j in zip(*np.nonzero(wanted)):
                one, two = members[left[i]], members[j]
                # Pairs that share both halves were found by the first one.
                if one_edit_apart(one["word"], two["word"]) and not (last and one["word"][:half] == two["word"][:half]):
                    found += [(one["word"], two["word"], two["n"]), (two["word"], one["word"], one["n"])]
        columns = list(zip(*found)) or [(), (), ()]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))],
                              ["word", "near", "near_n"])


def near_words(words: DataFrame, tile: int = TILE) -> DataFrame:
    """Every pair of ``words`` (word, n; each word once) one edit apart, in both directions: word, near, near_n."""
    ship_code_by_value()
    return _blocks(words, tile).mapInArrow(_near, "word string, near string, near_n long")


def spelling_groups(words: DataFrame, dominance: float = 2.0) -> DataFrame:
    """Each word with its form and root: word, form, root, n, n_near, form_n.

    The form is the most frequent near word, if it occurs at least ``dominance`` times as often (more than 1, so that
    forms never lead in a circle).
    """
    words = stored(words, "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    joined = words.join(best, "word", "left").withColumn("clear", -F.col("best.rank") >= dominance * F.col("n"))
    table = stored(joined.select(
        "word", F.when(F.col("clear"), F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("clear"), -F.col("best.rank")).alias("form_n")),
        "word-forms")
    return table.join(_roots(table.filter("form is not null").select("word", F.col("form").alias("root"))), "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(steps: DataFrame) -> DataFrame:
    """Follow forms to the last one, doubling the way covered in each pass."""
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = stored(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"),
                       "word-roots")
        steps = ahead.select("word", "root")
        if ahead.filter("next is not null").isEmpty():
            return steps
