"""Token alignment, language-model scores and spelling variants against plain Python on small tables built here."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimlens.llm import language_model, queries, spelling, token_alignment

TEXTS = [None, "", " ", "foo ", "a  b\n  c ", "é😀 中文   x\x1c y", "▁a b c", "🇩🇪🏽 🧑‍🚀 b", "don't 'S <|endoftext|> x</s> <s>", "x" * 3000,
         "the river bank", "the river bank", "The river  bends", "a colour or color", "colour colour color", "Colour flavour flavor"]
SCHEMA = "extra string, doc_id long, text string, n long"


@pytest.fixture()
def folder(spark, scratch):
    """The texts twice over, as a data folder; extra columns have names that the jobs use themselves."""
    rows = [("x", k, text, 7) for k, text in enumerate(TEXTS * 2)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    return scratch


def documents():
    return [(k, text or "") for k, text in enumerate(TEXTS * 2)]


def empty_folder(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/none/documents.parquet")
    return f"{scratch}/none"


# ---- tokens of two tokenizers

def plain_alignment(a_ids, a_ends, b_ids, b_ends):
    """Links by comparing all tokens, and groups as text."""
    a_spans, b_spans = (list(zip([0, *ends], ends)) for ends in (a_ends, b_ends))
    links = [(a, b) for a, (s, e) in zip(a_ids, a_spans) for b, (t, f) in zip(b_ids, b_spans) if s < f and t < e]
    groups, start = [], 0
    for end in sorted(set(a_ends) & set(b_ends)):
        own = [",".join(str(i) for i, e in zip(ids, ends) if start < e <= end) for ids, ends in ((a_ids, a_ends), (b_ids, b_ends))]
        groups.append("|".join(own))
        start = end
    return links, groups


def test_alignment_equals_whole_texts_compared_by_bytes(spark, folder, scratch):
    base = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(f"{base}/byte_bpe_50k.json")
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=f"{base}/piece_bpe_32k.model")
    with open(f"{base}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{base}/piece_bpe_32k.model", "rb") as b:
        tables = token_alignment.Aligner(a.read(), b.read())
    found, held = {}, Counter()
    for k, text in documents():
        a_ids, b_ids = one.encode(" " + text, add_special_tokens=False).ids, two.encode(text)
        if not text or b"".join(tables.b_bytes[i] for i in b_ids) != (" " + text).encode():
            found[k] = ([], [], [], [])
            continue
        ends = [list(itertools.accumulate(len(table[i]) for i in ids)) for table, ids in (
            (tables.a_bytes, a_ids), (tables.b_bytes, b_ids))]
        found[k] = (a_ids, b_ids, *plain_alignment(a_ids, ends[0], b_ids, ends[1]))
        held.update(set(found[k][2]))
    highest = defaultdict(int)
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    expected = {(k, len(a), len(b), len(groups), len(links), sum(held[x] == highest[x[0]] for x in links), sum(held[x] for x in links),
                 hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "") for k, (a, b, links, groups) in found.items()}
    assert {tuple(r) for r in queries.tokenizer_links(spark, folder).collect()} == expected
    assert sum(not x[1] for x in expected) == 6  # null, empty, and one with B's own space character, each twice
    assert queries.tokenizer_links(spark, empty_folder(spark, scratch)).isEmpty()


# ---- language model

@pytest.mark.parametrize("prior", [(16.0,), (3.0, 5.0)])
def test_scores_equal_the_smoothed_counts(spark, folder, prior):
    rows = [(k, ["start ", *re.findall("[^\x20\x09-\x0D]+", text.encode().lower().decode()), "end "]) for k, text in documents()]
    grams = Counter(tuple(words[i:i + size]) for k, words in rows if k % 3
                    for size in (1, 2, 3) for i in range(len(words) - size + 1))
    tokens = {g[0]: n for g, n in grams.items() if len(g) == 1 and g[0] != "start "}

    def chance(context, word):
        if not context:
            return (tokens.get(word, 0) + 1) / (sum(tokens.values()) + len(tokens) + 1)
        weight = prior[len(context) - 1]
        return (grams[(*context, word)] + weight * chance(context[1:], word)) / (grams[context] + weight)

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = {r["id"]: r for r in language_model.score_documents(docs, F.col("doc_id") % 3 != 0, prior=prior).collect()}
    assert len(found) == len(rows)
    for k, words in rows:
        r = found[k]
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (k % 3 == 0, len(words) - 1, sum(tokens.values()))
        assert r["n_known"] == sum(w in tokens for w in words[1:])
        assert r["base_score"] == pytest.approx(sum(math.log10(chance((), w)) for w in words[1:]))
        assert r["score"] == pytest.approx(sum(
            math.log10(chance(tuple(words[max(0, i - len(prior)):i]), words[i])) for i in range(1, len(words))))


def test_likelihoods_of_an_empty_table(spark, scratch):
    assert queries.text_likelihoods(spark, empty_folder(spark, scratch)).isEmpty()


# ---- spelling

def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_near_words_equal_a_comparison_of_all(spark):
    """Words over few letters, so that many are near; tiny tiles, so that blocks are cut."""
    words = sorted({"".join(w) for w in itertools.product("abé", repeat=5)} | {"".join(w) for w in itertools.product("ab", repeat=6)}
                   | {"b" * 70, "b" * 71})
    table = spark.createDataFrame([(w, 3 + zlib.crc32(w.encode()) % 50) for w in words], "word string, n long")
    expected = {(a, b) for a in words for b in words if one_edit(a, b)}
    found = [(r["word"], r["near"]) for r in spelling.near_words(table, tile=7).collect()]
    assert len(found) == len(set(found)) and set(found) == expected

    n = {r["word"]: r["n"] for r in table.collect()}

    def form(word):
        best = min((b for b in words if (word, b) in expected), key=lambda b: (-n[b], b), default=None)
        return best if best and n[best] >= 2 * n[word] else None

    for r in spelling.spelling_groups(table).collect():
        root = r["word"]
        while form(root):
            root = form(root)
        assert (r["form"], r["root"], r["form_n"]) == (form(r["word"]), root, n.get(form(r["word"])))
        assert r["n_near"] == sum(a == r["word"] for a, _ in expected)


def test_words_are_counted_over_all_documents(spark, folder, scratch):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = {r["word"]: r["n"] for r in spelling.word_counts(docs).collect()}
    assert counts == {"river": 6, "colour": 8, "color": 4}
    rows = {r["word"]: (r["form"], r["root"]) for r in queries.spelling_variants(spark, folder).collect()}
    assert rows["color"] == ("colour", "colour")
    assert queries.spelling_variants(spark, empty_folder(spark, scratch)).isEmpty()
