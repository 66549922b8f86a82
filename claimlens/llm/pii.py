"""Personal data: fixed patterns, and a semi-Markov conditional random field for other written forms.

E-mail addresses, IP addresses, card numbers and phone numbers in standard form are found by pattern and
check (Luhn, byte range, number of digits). The random field reads every run of words that hold a digit or
an @. It scores whole candidate spans, as long as any kind of value can be, and a dynamic program picks the best
cut of the run into spans and other words together with the spans' kinds. It is trained on the corpus itself:
pattern matches are its examples, half of them rewritten the way people also write them. Its spans are
added where they touch no pattern match.

Offsets count code points, end exclusive. Null and empty texts have no spans. Texts are read whole; time
grows linearly with their length. A corpus without any pattern match adds no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.session import ship_code_by_value

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TRIGGER = re.compile("[0-9@]")
WORD = re.compile(r"\S+")
NOT_DIGIT = re.compile("[^0-9]")
EDGES = ".,;:!?\"'<>[]{}"
#: Digits of the longest card number, each of which may stand alone, and characters of the longest e-mail address.
MOST_DIGITS, MOST_CHARS = 19, 320
#: Ends of spans that are scored at once.
SCORED_ENDS = 500
#: Words before a run that announce a kind.
CUES = {"email": {"mail", "email", "e-mail", "contact"}, "ip": {"ip", "host", "server", "address"},
        "card": {"card", "visa", "mastercard", "payment", "credit"},
        "phone": {"phone", "tel", "call", "mobile", "fax", "telephone", "telefon"}}
#: Documents and runs of words to train on, about.
LEARN_DOCS, LEARN_RUNS = 20_000, 600
SPAN_TYPE = "array<struct<kind string, start int, end int, by_pattern boolean>>"

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _is_address(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in text.split("."))


def emails(text: str) -> Iterator[Span]:
    """Leftmost addresses: for each @ the longest local part before it and the domain after it."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def pattern_spans(text: str) -> list[Span]:
    """Spans in standard form, by kind and start."""
    if not TRIGGER.search(text):
        return []
    spans = list(emails(text))
    spans += [("ip", *m.span()) for m in ADDRESS.finditer(text) if _is_address(m.group())]
    for kind, pattern, least, most in (("card", CARD, 16, 19), ("phone", PHONE, 8, 15)):
        for m in pattern.finditer(text):
            digits = NOT_DIGIT.sub("", m.group())
            if least <= len(digits) <= most and (kind == "phone" or passes_luhn(digits)):
                spans.append((kind, *m.span()))
    return spans


def word_runs(text: str) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Runs of neighbouring words with a digit or @: the word before the run, and the words' places."""
    run, before, last = [], "", 0
    found = TRIGGER.search(text)
    while found:
        start = found.start()
        while start > last and not text[start - 1].isspace():
            start -= 1
        end = WORD.match(text, start).end()
        if run and text[last:start] != " ":
            yield before, run
            run = []
        if not run:
            before = (text[max(last, start - 40):start].split() or [""])[-1].strip(EDGES).lower()
        run.append((start, end))
        last, found = end, TRIGGER.search(text, end)
    if run:
        yield before, run


def trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    while start < end and text[start] in EDGES:
        start += 1
    while end > start and text[end - 1] in EDGES:
        end -= 1
    return start, end


def candidates(text: str, run: list[tuple[int, int]], j: int) -> list[tuple[int, int, int, int]]:
    """Spans of words i to j - 1 that can be a value, longest first: i, j, and the span's place in the text."""
    cells, digits, named = [], 0, False
    for i in range(j - 1, max(-1, j - 1 - MOST_DIGITS), -1):
        word = text[slice(*run[i])]
        digits, named = digits + sum(map(str.isdigit, word)), named or "@" in word
        start, end = trimmed(text, run[i][0], run[j - 1][1])
        if digits > MOST_DIGITS and not named or end - start > MOST_CHARS:
            break
        cells.append((i, j, start, end))
    return cells[::-1]


def span_features(span: str, words: int, before: str) -> list[float]:
    """Features of a whole candidate span."""
    digits = NOT_DIGIT.sub("", span)
    n, groups = len(digits), re.split("[^0-9]+", span.strip("+()"))
    only_phone = not span.strip("+0123456789 ().-")
    user, _, host = span.partition("@")
    return [1.0, min(1.0, words / 5), float(only_phone and 9 <= n <= 15), float(only_phone and 9 <= n <= 15 and len(groups) > 2),
            float(span[:1] == "+"), float("(" in span and ")" in span), float(16 <= n <= 19 and not span.strip("0123456789 -")),
            float(16 <= n <= 19 and passes_luhn(digits)), float(span.count(".") == 3 and len(groups) == 4),
            float(len(groups) == 4 and all(0 < len(g) <= 3 and int(g) <= 255 for g in groups)), float("@" in span),
            float(bool(user and "." in host and host[-1:].isalpha())), float(n < 7), min(2.0, len(span) / 40),
            float(" " in span and "@" in span), float(any(c.isalpha() for c in span)), float(n > 19),
            *(float(before in CUES[kind]) for kind in KINDS)]


class SpanField:
    """Weights of the semi-Markov field: one score per span and kind; a word outside spans scores zero."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def spans(self, text: str) -> Iterator[Span]:
        """The best cut of every run of words, of which only the spans are returned."""
        for before, run in word_runs(text):
            best, back = [0.0] * (len(run) + 1), [None] * (len(run) + 1)
            for first in range(1, len(run) + 1, SCORED_ENDS):
                ends = range(first, min(first + SCORED_ENDS, len(run) + 1))
                cells = [cell for j in ends for cell in candidates(text, run, j)]
                kinds, top, at = [], [], 0
                if cells:
                    scores = np.array([span_features(text[start:end], j - i, before if i == 0 else "")
                                       for i, j, start, end in cells]) @ self.weights
                    kinds, top = scores.argmax(1).tolist(), scores.max(1).tolist()
                for j in ends:
                    best[j] = best[j - 1]
                    while at < len(cells) and cells[at][1] == j:
                        i, _, start, end = cells[at]
                        if best[i] + top[at] > best[j]:
                            best[j], back[j] = best[i] + top[at], (i, (KINDS[kinds[at]], start, end))
                        at += 1
            j, found = len(run), []
            while j:
                if back[j]:
                    found.append(back[j][1])
                j = back[j][0] if back[j] else j - 1
            yield from reversed(found)


def _rewritten(kind: str, span: str) -> str:
    """The same value as people also write it."""
    if kind == "phone":
        digits = NOT_DIGIT.sub("", span)
        if int(digits[-1]) % 2:  # about half of them in pairs
            return " ".join(digits[k:k + 2] for k in range(0, len(digits), 2))
        return span.lstrip("+")
    if kind == "card":
        digits = NOT_DIGIT.sub("", span)
        return ".".join(digits[k:k + 4] for k in range(0, len(digits), 4))
    return span


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of words as text, with the pattern spans in them; every second one is rewritten."""
    for batch in batches:
        rows = []
        for text in batch["text"]:
            known = pattern_spans(text or "")
            for before, run in word_runs(text or "") if text else ():
                low, high = run[0][0], run[-1][1]
                if len(run) > 20 or high - low > 1_000:
                    continue  # too long to be a useful example
                inside = sorted((s, e, k) for k, s, e in known if low <= s and e <= high)
                for again in (False, True):
                    out, at, marks = before + " ", low, []
                    for s, e, k in inside:
                        if s >= at:
                            value = _rewritten(k, text[s:e]) if again else text[s:e]
                            out += text[at:s]
                            marks.append(f"{k}:{len(out)}:{len(out) + len(value)}")
                            out, at = out + value, e
                    rows.append((out + text[at:high], ",".join(marks)))
        yield pd.DataFrame(rows, columns=["run", "marks"])


def _fit(examples: list[tuple[str, str]], rounds: int = 150) -> SpanField:
    """Maximise the likelihood of the marked cuts (forward-backward over all cuts, Adam steps)."""
    features, gold, runs = [], [], []
    for text, marks in examples:
        marked = {tuple(map(int, m.split(":")[1:])): KINDS.index(m.split(":")[0]) for m in marks.split(",") if m}
        for before, run in word_runs(text):
            cells = []
            for j in range(1, len(run) + 1):
                for i, _, start, end in candidates(text, run, j):
                    cells.append((i, j, len(features)))
                    features.append(span_features(text[start:end], j - i, before if i == 0 else ""))
                    gold.append(marked.get((start, end), -1))
            runs.append((len(run), cells))
    x, gold = np.array(features), np.array(gold)
    truth = (gold[:, None] == np.arange(len(KINDS))).astype(float)
    w = np.zeros((x.shape[1], len(KINDS)))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, rounds + 1):
        scores = np.clip(x @ w, -30, 30)
        mass = np.exp(scores)
        total, chance = mass.sum(1).tolist(), np.zeros(len(x))
        for n, cells in runs:
            ahead, behind = [1.0] + [0.0] * n, [0.0] * n + [1.0]
            ends = {}
            for i, j, k in cells:
                ends.setdefault(j, []).append((i, k))
            for j in range(1, n + 1):
                ahead[j] = ahead[j - 1] + sum(ahead[i] * total[k] for i, k in ends.get(j, ()))
            for j in range(n, 0, -1):
                behind[j - 1] += behind[j]
                for i, k in ends.get(j, ()):
                    behind[i] += total[k] * behind[j]
            for i, j, k in cells:
                chance[k] = ahead[i] * behind[j] / ahead[n]
        slope = x.T @ (truth - mass * chance[:, None]) / len(runs) - 1e-3 * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        w += 0.15 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return SpanField(w)


def learn(docs: DataFrame, text_col: str = "text") -> SpanField | None:
    """Train on about LEARN_RUNS runs of words from about LEARN_DOCS documents, chosen by hashes."""
    ship_code_by_value()
    texts = docs.select(docs[text_col].alias("text")).filter(F.col("text").rlike("[0-9@]"))
    share = min(1.0, LEARN_DOCS / max(1, docs.count()))
    texts = texts.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20))))
    found = texts.mapInPandas(_examples, "run string, marks string").distinct()
    marked = F.col("marks") != ""
    rows = [tuple(r) for part in (marked, ~marked) for r in
            found.filter(part).orderBy(F.xxhash64("run"), "run").limit(LEARN_RUNS // 2).collect()]
    return _fit(rows) if any(marks for _, marks in rows) else None


def all_spans(text: str | None, field: SpanField | None) -> list[tuple[str, int, int, bool]]:
    """Pattern spans and the field's further ones, by kind and start."""
    known = pattern_spans(text or "")
    more = []
    if field and text:
        taken = sorted((s, e) for _, s, e in known)
        starts = np.array([s for s, _ in taken])
        reach = np.maximum.accumulate([e for _, e in taken]) if taken else starts
        for kind, start, end in field.spans(text):
            k = int(np.searchsorted(starts, end))
            if k == 0 or reach[k - 1] <= start:
                more.append((kind, start, end, False))
    spans = [(*s, True) for s in known] + more
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def personal_data(text: Column, field: SpanField | None) -> Column:
    """An array of spans for each text: kind, start, end, and whether a fixed pattern found it."""
    ship_code_by_value()
    weights = None if field is None else field.weights

    @F.pandas_udf(SPAN_TYPE)
    def find(texts: pd.Series) -> pd.Series:
        own = None if weights is None else SpanField(weights)
        names = ("kind", "start", "end", "by_pattern")
        return texts.map(lambda t: [dict(zip(names, s)) for s in all_spans(t, own)])

    return find(F.coalesce(text, F.lit("")))
