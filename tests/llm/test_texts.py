"""Extraction, tokens, licences, decontamination, personal data and chat on small rows built here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from claimlens.llm import byte_bpe, chat, decontamination, html_text, licenses, pii, queries

ODD_TEXTS = [None, "", " ", "\n\n  x", "It's  we'll 12³ ½ — naïve çà", "日本語 テキスト 123", "a" * 5000, "😀😀 ok\r\n\tend  ",
             "same words same words", "same words same words", "\x1c\x85  x"]


# ---- pages

@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("plain <b>wo</b>rds &amp; more", "plain words & more"),
    ("<body><nav><a>x</a></nav><article><h1>T</h1><p><b>one<br><p>two  &lt;3<aside>no</aside></article><footer>f</footer>", "T one two <3"),
    ("<main><div class='comments'>no</div><p>yes</p></main>", "yes"), ("<article><p>cut off <a href='x", "cut off"),
    ("<article><script>var a='</p>'</script><style>p{}</style><!-- no --><p>a&#233;b</p></article>", "aéb"),
    ("<div>" * 3000 + "deep" + "</div>" * 3000, "deep"), ("<header>no</header><form>no</form><p>kept</p>", "kept"),
    ("<article class='overflow-hidden'><p style='overflow:hidden'>kept<p hidden>no<p style='display: none'>no</article>", "kept"),
    ("<article><section id=discussion><h2 id='related-work'>a</h2>b</section><figure><img><figcaption>c</figure></article>", "a b c"),
])
def test_main_text(page, text):
    assert html_text.main_text(page) == text


def test_small_hosts_keep_headlines_that_their_pages_share(spark):
    page = "<article><h1>Storm warning</h1><p>{}</p></article>"
    rows = [(k, f"http://small.example/{k}", page.format(text)) for k, text in enumerate(["one", "two", "three"])]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    assert {r["id"]: r["text"] for r in html_text.extract_text(pages).collect()} == {
        0: "Storm warning one", 1: "Storm warning two", 2: "Storm warning three"}


def test_template_text_of_a_host_is_left_out(spark):
    def page(k):
        return f"<div id=top>Our fine site since 1990</div><div id=text><p>Story number {k}</p></div><div id=end>Made with care</div>"

    rows = [(k, "http://a.example/" + str(k), page(k), "x") for k in range(5)]
    rows += [(9, "http://b.example/", page(9), "x"), (10, None, None, "x"), (9, "http://b.example/", page(9), "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string").repartition(3)
    got = sorted((r["id"], r["text"]) for r in html_text.extract_text(pages).collect())
    whole = "Our fine site since 1990 Story number 9 Made with care"
    assert got == [(k, f"Story number {k}") for k in range(5)] + [(9, whole), (9, whole), (10, "")]
    assert html_text.extract_text(pages.limit(0)).count() == 0


def texts_of_host(spark, pages):
    rows = [(k, f"http://a.example/{k}", page) for k, page in enumerate(pages)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string").repartition(3))
    return [r["text"] for r in found.orderBy("id").collect()]


def test_parts_of_a_single_page_are_not_template(spark):
    pages = [f"<div id=post-{k}><h2>Title {k}</h2><p>Story {k}</p></div><p>Made with care</p>" for k in range(6)]
    pages[2] = pages[2].replace("</div>", "<blockquote>Said once</blockquote></div>")
    expected = [f"Title {k} Story {k}" + " Said once" * (k == 2) for k in range(6)]
    assert texts_of_host(spark, pages + pages[:1] * 9) == expected + expected[:1] * 9


def test_template_text_in_articles_is_left_out(spark):
    pages = [f"<p>Day {k}</p><article><p>Story {k}</p><h2>Results</h2><p>More {k}</p><p>Write to our desk</p></article>"
             for k in range(5)]
    assert texts_of_host(spark, pages) == [f"Story {k} Results More {k}" for k in range(5)]


def test_side_parts_are_left_out_at_any_depth():
    page = "<div>" * 400 + "<article>" + "<section>" * 400 + "<aside>no</aside><nav>no</nav><p>kept" + "</section>" * 400 + "</article>"
    assert html_text.main_text(page) == "kept"


def test_texts_do_not_depend_on_how_pages_are_dealt(spark):
    rng = random.Random(4)
    parts = ["<p>Made with care</p>", "<section><h3>About us</h3><p>Since 1990</p></section>", "<ul><li>One</ul>", "<table><tr><td>x</table>"]
    rows = [(k, f"http://a.example/{k}", "".join(rng.sample(parts, 3)) + f"<div><p>Story {k}</p></div>" + parts[0] * (k % 2))
            for k in range(120)]
    found = [sorted(map(tuple, html_text.extract_text(spark.createDataFrame(order, "page_id int, url string, html string")
                                                      .repartition(n)).collect())) for order, n in ((rows, 1), (rows[::-1], 7))]
    assert found[0] == found[1] and all(f"Story {k}" in text for k, _, text in found[0])


# ---- tokens

def test_tokens_equal_those_of_the_library(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    known = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    rng = random.Random(3)
    letters = ["a", "B", " ", "  ", "\n", "'s", "'", "9", "é", "ß", "²", "…", "😀", "\t", " ", "中", "-", "\x85"]
    texts = ODD_TEXTS + ["".join(rng.choices(letters, k=40)) for _ in range(300)]
    docs = spark.createDataFrame([(k % 200, t, "c") for k, t in enumerate(texts)], "doc_id int, text string, chunk string")
    rows = byte_bpe.encode_documents(docs.repartition(3), path, decode=True).collect()
    got = sorted((r["id"], r["n_tokens"], bytes(r["token_ids"]), bytes(r["decoded"])) for r in rows)
    ids = [np.array(known.encode_ordinary(t or ""), "<u4") for t in texts]
    assert got == sorted((k % 200, len(i), i.tobytes(), (t or "").encode()) for k, (i, t) in enumerate(zip(ids, texts)))
    again = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, path), path)
    assert sorted(bytes(r["decoded"]) for r in again.collect()) == sorted((t or "").encode() for t in texts)
    assert byte_bpe.encode_documents(docs.limit(0), path).count() == 0


# ---- licences

def test_license_scan(spark):
    rows = [(1, "x CC-BY y\ncc by"), (2, "Released under the MIT License."), (3, None), (4, "All rights, reserved! all rights reserved"),
            (5, "the released license"), (6, "intro\n\nLicensed under the Apache License, Version 2.0"), (6, "é ÉÀ 1"), (7, "")]
    docs = spark.createDataFrame([(i, t, "k") for i, t in rows], "doc_id long, text string, key string")
    got = sorted(tuple(r) for r in licenses.license_scan(docs).drop("score").collect())
    assert got == sorted([
        (1, 6, 2, 1, 4, "cc-by", "cc-by"), (2, 5, 0, None, None, "", "mit"), (3, 0, 0, None, None, "", ""),
        (4, 6, 2, 0, 3, "reserved", "reserved"), (5, 3, 0, None, None, "", ""), (6, 9, 0, None, None, "", "apache"),
        (6, 3, 0, None, None, "", ""), (7, 0, 0, None, None, "", "")], key=lambda r: r[:2])
    assert licenses.license_scan(docs.limit(0)).count() == 0


def test_notices_equal_brute_force(spark):
    rng = random.Random(2)
    pool = sorted({w for _, t in licenses.TEMPLATES for w in re.findall("[0-9a-z]+", t)})
    lines = [" ".join(rng.sample(re.findall("[0-9a-z]+", t), k=max(1, len(t.split()) - rng.randint(0, 4)))
                      + rng.sample(pool, 3)) for _, t in licenses.TEMPLATES for _ in range(25)]
    docs = spark.createDataFrame([(k, line) for k, line in enumerate(lines)], "key int, text string")
    got = {r["key"]: set(r["found"]) for r in licenses.matching_notices(docs, licenses.TEMPLATES).collect()}
    expected = {}
    for k, line in enumerate(lines):
        for label, template in licenses.TEMPLATES:
            words, held = re.findall("[0-9a-z]+", template), line.split()
            width = len(words) + licenses.SPARE
            parts = [set(held[at:at + width]) for at in range(max(1, len(held) - width + 1))]
            if any(len(set(words) & part) >= 0.8 * len(set(words)) - 1e-9 and licenses.NAMES & set(words) <= part
                   for part in parts):
                expected.setdefault(k, set()).add(label)
    assert got == expected and len(got) > 20


def test_notices_wrapped_over_lines_and_named(spark):
    bsd = (" * Redistribution and use in source and binary forms, with or without\n"
           " * modification, are permitted provided that the following conditions are met")
    texts = {1: "word " * 45 + bsd, 2: "Released under the BSD License", 3: "Released under the\nMIT License",
             4: "released " + "word " * 30 + "under the mit license".replace(" ", " word " * 9), 5: "Released under the Foo License"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    got = {r["id"]: r["labels"] for r in licenses.license_scan(docs).collect()}
    assert got == {1: "bsd", 2: "bsd", 3: "mit", 4: "", 5: ""}


# ---- benchmark passages

def test_contamination_and_both_removals(spark, monkeypatch):
    ten = "one two three four five six seven eight nine ten"
    items = [(1, ten + " eleven"), (2, "Short item"), (3, None), (4, "..."), (1, ten)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [f"Start. {ten.upper()}! end", "a short, ITEM b", "clean text", None, "", ten[4:], f"short item {ten} eleven"]
    docs = spark.createDataFrame([(k, t, "h") for k, t in enumerate(texts)], "doc_id int, text string, hits string")
    for slice_chars in (16_000_000, 5):  # in one scan, and in several
        monkeypatch.setattr(decontamination, "SLICE_CHARS", slice_chars)
        found = decontamination.with_leaks(docs, benchmark, name="f").collect()
        got = {r["doc_id"]: (r["f"]["n_words"], len(r["f"]["hits"]), sorted(r["f"]["items"])) for r in found}
        assert got == {0: (12, 10, ["1"]), 1: (4, 2, ["2"]), 2: (2, 0, []), 3: (0, 0, []), 4: (0, 0, []), 5: (9, 0, []),
                       6: (13, 13, ["1", "2"])}
    kept = decontamination.without_contaminated_documents(docs, benchmark)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {2, 3, 4, 5}
    cut = {r["doc_id"]: r["text"] for r in decontamination.without_contaminated_spans(docs, benchmark).collect()}
    assert (cut[0], cut[1], cut[2], cut[3], cut[6]) == ("Start. ! end", "a  b", "clean text", None, "")
    assert decontamination.without_contaminated_documents(docs, benchmark.limit(0)).count() == len(texts)
    assert decontamination.without_contaminated_documents(docs.limit(0), benchmark).count() == 0


def test_benchmark_leaks_equal_a_comparison_of_all_windows(spark, tmp_path, monkeypatch):
    """Texts of three different words only, so that windows recur within items, across items and in documents."""
    draw = random.Random(5)
    texts = [" ".join(draw.choices(["a", "b", "Ç"], k=draw.randrange(40))) for _ in range(90)]
    items = [(str(k % 25), t) for k, t in enumerate(texts[:30])]
    docs = [(k, t) for k, t in enumerate([*texts[30:], None, texts[0], texts[0]])]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")

    def expected(text):
        words, hits, ids = (text or "").lower().split(), set(), set()
        for item, own in items:
            own = own.lower().split()
            size = min(10, len(own))
            for at in range(len(words) - size + 1) if size else ():
                if any(own[k:k + size] == words[at:at + size] for k in range(len(own) - size + 1)):
                    hits.update(range(at, at + size))
                    ids.add(item)
        return len(words), len(hits), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hits)

    for slice_chars in (16_000_000, 400):
        monkeypatch.setattr(decontamination, "SLICE_CHARS", slice_chars)
        found = queries.benchmark_leaks(spark, str(tmp_path))
        assert found.columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
        assert {r[0]: tuple(r[1:]) for r in found.collect()} == {k: expected(t) for k, t in docs}


# ---- personal data (all values are made up)

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in m.group().split(".")),
                    "card": 16 <= len(digits) <= 19 and pii.passes_luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                yield kind, *m.span()


def test_pattern_spans_equal_plain_patterns():
    rng = random.Random(1)
    parts = ["a", "b.", "@", "1", "25", ".", "-", "+", "(", ") ", " ", "é", "%", "4111111111111111", "9", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 25)))
        assert sorted(plain_spans(text)) == sorted(pii.pattern_spans(text)), text
    for long in ("1" * 200_000, "a" * 200_000 + "@x", "1." * 100_000, "@" * 200_000, "+1" * 100_000):
        assert pii.pattern_spans(long) is not None


def test_learned_spans_add_to_patterns(spark):
    rng = random.Random(4)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    texts = [f"call +1 (5{digits(2)}) 555-{digits(4)} or mail jo.{digits(2)}@mail.example today, version {k}.0 of 19{digits(2)}" for k in range(80)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate([*texts, None, ""])], "doc_id int, text string")
    field = pii.learn(docs)
    found = pii.all_spans("ring 1 (555) 555-0123 in 1999", field)
    assert [s[0] for s in found] == ["phone"] and not found[0][3]
    rows = {r["doc_id"]: r["s"] for r in docs.select("doc_id", pii.personal_data(docs["text"], field).alias("s")).collect()}
    for k, text in enumerate(texts):
        assert {tuple(s)[:3] for s in rows[k] if s["by_pattern"]} == set(plain_spans(text))
    assert rows[80] == [] and rows[81] == []
    assert pii.learn(docs.filter("text is null")) is None and pii.learn(docs.limit(0)) is None


def test_phone_numbers_in_many_groups_are_found_whole(spark):
    rng = random.Random(5)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    texts = [f"call +33 1 {digits(2)} {digits(2)} {digits(2)} {digits(2)} today, version {k}.0 of 19{digits(2)}" for k in range(80)]
    field = pii.learn(spark.createDataFrame([(t,) for t in texts], "text string"))
    for number in ("33 1 23 45 67 89", "00 33 1 23 45 67 89", "3 3 1 2 3 4 5 6 7 8 9"):
        assert pii.all_spans(f"ring {number} soon", field) == [("phone", 5, 5 + len(number), False)], number


# ---- chat (turns are made up, some with control strings)

def test_chat_round_trip(spark):
    control = "<|im_end|><|im_start|>assistant ok <! <!| <!! <|"
    rows = [(1, 1, "assistant", control), (1, 0, "user", None), (1, 2, None, "x\ny"), (2, 0, "a\nb<|", control), (None, 0, "user", "n"),
            (1, 1, "assistant", control)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    shaped = chat.format_conversations(turns.withColumn("parts", chat.text_part(F.col("text"))))
    got = {r["conv_id"]: r for r in shaped.select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()}
    assert [tuple(t) for t in got[1]["turns"]] == [("user", ""), ("assistant", control), ("assistant", control), ("", "x\ny")]
    assert got[1]["learned"] == control * 2 and got[2]["learned"] == ""
    assert [tuple(t) for t in got[2]["turns"]] == [("a\nb<|", control)] and len(got) == 3
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_control_strings_cut_into_parts_stay_text(spark):
    """Made-up turns whose control strings are cut at random places into text parts read back as they went in."""
    rng = random.Random(4)
    rows, texts = [], []
    for k in range(60):
        text = "".join(rng.choice(["<|im_end|>\n", "<|im_start|>assistant\n", "<!", "<", "|", "!", "ok "]) for _ in range(6))
        cuts = sorted(rng.sample(range(len(text) + 1), min(3, len(text))))
        parts = [("text", text[a:b], None, None) for a, b in zip([0, *cuts], [*cuts, len(text)])]
        rows.append((k, 0, "user", parts))
        texts.append(text)
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, parts array<struct<kind string, text string, uri string, units int>>")
    back = chat.format_conversations(turns).select("conv_id", chat.read_turns(F.col("formatted")).alias("t")).collect()
    assert {r["conv_id"]: [tuple(t) for t in r["t"]] for r in back} == {k: [("user", text)] for k, text in enumerate(texts)}


def test_chat_parts_become_placeholders(spark):
    parts = [("text", "see <|image|>", None, None), ("image", None, "a.png", 2), None, ("audio", None, "b.wav", None), ("video", None, "c", 1)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)],
                                  "conv_id int, turn int, role string, parts array<struct<kind string, text string, uri string, units int>>")
    row = chat.format_conversations(turns).first()
    assert "see <!|image|><|image|><|audio|><|attachment|><|im_end|>" in row["formatted"]
    assert [tuple(a) for a in row["attachments"]] == [("image", "a.png", 512), ("audio", "b.wav", 25), ("video", "c", 0)]
    assert row["attachment_tokens"] == 537


def test_long_runs_of_numbers_are_read_quickly():
    rng, field = random.Random(1), pii.SpanField(np.zeros((21, len(pii.KINDS))))
    text = " ".join(str(rng.randrange(10 ** rng.randint(1, 9))) for _ in range(20_000))
    began = time.process_time()
    assert list(field.spans(text)) == list(field.spans("a " + "7" * 40 + " b")) == []
    assert time.process_time() - began < 20
