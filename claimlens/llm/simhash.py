"""Near-duplicate documents by SimHash: fingerprints joined with themselves through binary tries.

A fingerprint bit is set when it is set in more than half of the hashes of the text's word
shingles. Two documents are linked when their fingerprints differ in at most ``max_bits`` bits.

Distinct fingerprints enter several tries, each reading the 64 bits in another order. The bits are
cut into ``max_bits + 2`` blocks; of two linked fingerprints at least two blocks agree whole, so in the
trie that reads these blocks first their paths part only below them. Tries are therefore dealt to
tasks by their leading two blocks, and below those the join walks pairs of nodes together, adding up
differing bits and leaving a pair as soon as the sum exceeds the budget. A crowded subtree is dealt
out as pairs of its shares, so that no task holds more than two shares at once.

Null or empty text gives fingerprint zero, which links like any other. Repeated rows all appear. A null
id comes after all others. Columns other than the id and the text are neither read nor changed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.components import connected_components
from claimlens.llm.tables import keep_leading_rows, spread_lookup, stored
from claimlens.session import ship_code_by_value

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Shingles hashed and counted at once, so that very long texts need no more memory than others.
BLOCK = 65_536
#: Fingerprints of a subtree that one share may hold.
SHARE = 8_192
#: Node pairs followed at once inside a task.
FRONT = 1 << 18


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a UTF-8 text as an unsigned 64-bit integer."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    if len(words) < shingle:
        words, shingle = [b" ".join(words)], 1
    total, digest, join = len(words) - shingle + 1, xxhash.xxh64_digest, b" ".join
    ones = np.zeros(64, np.int64)
    for at in range(0, total, BLOCK):
        part = words[at:at + BLOCK + shingle - 1]
        hashes = b"".join([digest(join(s), 42) for s in zip(*(part[k:] for k in range(shingle)))])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big")


def _fingerprint_udf(shingle: int):
    @F.pandas_udf("long")
    def simhash(text):
        return text.map(lambda t: fingerprint(t, shingle)).astype("uint64").astype("int64")
    return lambda text: simhash(F.coalesce(text, F.lit("")).cast("binary"))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5) -> DataFrame:
    """One row per document: id and its fingerprint as a signed long."""
    ship_code_by_value()
    return docs.select(docs[id_col].alias("id"), _fingerprint_udf(shingle)(docs[text_col]).alias("print"))


def _orders(max_bits: int) -> tuple[list[list[tuple[int, int]]], list[int]]:
    """For each trie: the blocks (first bit, width) in reading order, and the width of the leading two."""
    blocks = max_bits + 2
    cuts = [round(64 * k / blocks) for k in range(blocks + 1)]
    spans = [(a, b - a) for a, b in zip(cuts, cuts[1:])]
    orders = [[spans[i], spans[j], *(s for k, s in enumerate(spans) if k not in (i, j))]
              for i, j in combinations(range(blocks), 2)]
    return orders, [o[0][1] + o[1][1] for o in orders]


def _reordered(order: list[tuple[int, int]]):
    """The fingerprint column with its blocks in the order given, first block in the highest bits."""
    out, at = F.lit(0).cast("long"), 64
    for first, width in order:
        at -= width
        block = F.shiftrightunsigned("print", 64 - first - width).bitwiseAND(F.lit((1 << width) - 1))
        out = out.bitwiseOR(F.shiftleft(block, at))
    return out


def _walk(prints: np.ndarray, low: np.ndarray, high: np.ndarray, lead: np.ndarray, max_bits: int) -> np.ndarray:
    """Label of each fingerprint: the first of those it is linked to, directly or through others.

    ``prints`` are sorted inside each subtree [low, high), whose members share their leading bits.
    """
    label = np.arange(len(prints))
    stack = [(int(64 - lead.min()) - 1, low, high, low, high, np.zeros(len(low), np.int8))] if len(low) else []
    while stack:
        bit, a0, a1, b0, b1, off = stack.pop()
        if bit < 0:
            left, right = a0, b0
            while len(left):
                x, y = label[left], label[right]
                apart = x != y
                left, right, x, y = left[apart], right[apart], x[apart], y[apart]
                np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
                while not np.array_equal(label, up := label[label]):
                    label = up
            continue
        if len(a0) > FRONT:
            half = len(a0) // 2
            stack += [(bit, *(v[k] for v in (a0, a1, b0, b1, off))) for k in (slice(half), slice(half, None))]
            continue
        ones = np.concatenate(([0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)))
        am, bm, same = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0]), a0 == b0
        moves = [(a0, am, b0, bm, off), (am, a1, bm, b1, off), (a0, am, bm, b1, off + 1), (am, a1, b0, bm, off + 1)]
        live = []
        for k, (w, x, y, z, d) in enumerate(moves):
            on = (w < x) & (y < z) & (d <= max_bits) & ~((w == y) & (x - w == 1))
            live.append([v[on & ~same if k == 3 else on] for v in (w, x, y, z, d)])
        nexts = [np.concatenate(v) for v in zip(*live)]
        if len(nexts[0]):
            stack.append((bit - 1, *nexts))
    return label


def _whole_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Columns of sorted batches, cut only between subtrees."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        cols = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(batch.num_columns)]
        cols = cols if held is None else [np.concatenate(p) for p in zip(held, cols)]
        last = np.logical_or.reduce([c != c[-1] for c in cols[:4]]).nonzero()[0]
        cut = last[-1] + 1 if len(last) else 0
        if cut:
            yield tuple(c[:cut] for c in cols)
        held = [c[cut:] for c in cols]
    if held is not None:
        yield tuple(held)


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (u, v) of distinct fingerprints that connect all those within ``max_bits`` bits.

    ``prints`` holds distinct fingerprints in its column ``print``. Every pair returned is connected by
    fingerprints within the budget; pairs that follow from others are left out.
    """
    orders, leads = _orders(max_bits)
    tries = F.array(*[F.struct(F.lit(k).alias("trie"), _reordered(o).alias("path"),
                               F.shiftrightunsigned(_reordered(o), 64 - w).alias("top"))
                      for k, (o, w) in enumerate(zip(orders, leads))])
    nodes = prints.select("print", F.explode(tries).alias("n")).select("print", "n.*")
    crowded = (nodes.groupBy("trie", "top").count().filter("count > 1")
               .select("trie", "top", F.ceil(F.col("count") / SHARE).cast("int").alias("shares")))
    mine = F.pmod(F.xxhash64("print"), F.col("shares")).cast("int")
    dealt = (nodes.join(crowded, ["trie", "top"]).withColumn("mine", mine)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
             .select("trie", "top", F.least("mine", "other").alias("one"), F.greatest("mine", "other").alias("two"),
                     (F.col("path").bitwiseXOR(F.lit(-(1 << 63)))).alias("path"), "print"))
    keys = ["trie", "top", "one", "two"]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trie, top, one, two, path, own in _whole_subtrees(batches):
            cuts = (np.diff(trie) != 0) | (np.diff(top) != 0) | (np.diff(one) != 0) | (np.diff(two) != 0)
            low = np.concatenate(([0], cuts.nonzero()[0] + 1))
            high = np.append(low[1:], len(path))
            many = high - low > 1
            bits = path.view(np.uint64) ^ np.uint64(1 << 63)
            label = _walk(bits, low[many], high[many], np.array(leads)[trie[low[many]]], max_bits)
            linked = (label != np.arange(len(label))).nonzero()[0]
            yield pa.record_batch([pa.array(own[linked]), pa.array(own[label[linked]])], ["u", "v"])

    ship_code_by_value()
    return dealt.repartition(*keys).sortWithinPartitions(*keys, "path").mapInArrow(walk, "u long, v long").distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                          max_bits: int = 3) -> DataFrame:
    """One row per document: id, print, group (a label per component) and component_id, its smallest id."""
    rows = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    firsts = rows.groupBy("print").agg(F.min("id").alias("first_id"))
    labels = connected_components(stored(fingerprint_links(firsts.select("print"), max_bits), "print-links"))
    roots = firsts.join(labels, firsts["print"] == labels["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("group"))
    smallest = roots.groupBy("group").agg(F.min("first_id").alias("component_id"))
    groups = spread_lookup(roots.select("print", "group"), smallest, "group", "print")
    return spread_lookup(rows.withColumn("spread", F.monotonically_increasing_id()), groups, "print",
                         "spread").drop("spread")


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                        max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates (that of the smallest id), columns unchanged."""
    groups = stored(near_duplicate_groups(docs, id_col, text_col, shingle, max_bits), "near-groups")
    keyed = groups.select("id", F.col("print").alias("key"), "group", "component_id")
    leaders = (keyed.filter(F.col("id").eqNullSafe(F.col("component_id")))
               .groupBy("id", "group").agg(F.min("key").alias("key")).select("id", "key"))
    return keep_leading_rows(docs, id_col, keyed.select("id", "key"), leaders, _fingerprint_udf(shingle), text_col)
