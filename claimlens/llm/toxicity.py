"""Toxicity: abusive terms and their misspellings, weighed by the words around them.

A lexicon of terms and stems is learned from labelled texts. It becomes a trie, intersected with
Levenshtein automata: one walk over a word's letters follows all lexicon paths that are still within the
edit budget. Each hit is plain or quoted, judged by a window of words around it, and exact or misspelled.
A document is scored by how often labelled documents with hits as strong as its strongest were toxic.

Scores depend on the text alone. Null, empty or very short texts have no hits and get the score of
documents without hits. Labels that are null are not learned from; without any labelled row the lexicon is
empty and no document is rejected. Repeated rows get equal scores.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.session import ship_code_by_value

WORD = re.compile(r"[^\W_]+")
STEM_LENGTHS = range(4, 8)
#: Words on either side of a hit that can mark it as a quotation.
WINDOW = 8
OPENING, CLOSING = "\"“„«‘", "\"”“»’"
NAMING = re.compile(r"\b(?:the )?(?:word|term|slur|insult|expression)s? $")
#: Kinds of hits from strongest to weakest, and the share of toxic documents assumed before any is seen.
KINDS = {"plain": 0.9, "plain misspelled": 0.7, "quoted": 0.3, "quoted misspelled": 0.2, "none": 0.02}
PRIOR_ROWS = 5


def edits_allowed(term: str) -> int:
    """Edits in a misspelling: letters added, left out or replaced, and neighbours swapped."""
    return (len(term) >= 5) + (len(term) >= 9)


class LexiconAutomaton:
    """Recognises words within the edit budget of a term, or that begin with a stem.

    States are sets of (trie node, edits, awaited letter) and are worked out when first reached. A letter is
    awaited after the first of two swapped ones.
    """

    def __init__(self, terms: Iterable[str], stems: Iterable[str] = ()):
        self.children: list[dict[str, int]] = [{}]
        self.term_at: dict[int, int] = {}
        self.stem_at: set[int] = set()
        self.budget: dict[int, int] = {}  # the most edits that a term below a node allows
        for term in terms:
            allowed = edits_allowed(term)
            self.term_at[self._node(term)] = allowed
            for k in range(len(term) + 1):
                node = self._node(term[:k])
                self.budget[node] = max(allowed, self.budget.get(node, 0))
        for stem in stems:
            self.stem_at.add(self._node(stem))
        self.states = [frozenset({(0, 0, "")})]
        self.number = {self.states[0]: 0}
        self.steps: dict[tuple[int, str], int] = {}
        self.verdicts: dict[int, int | None] = {}

    def _node(self, text: str) -> int:
        at = 0
        for letter in text:
            if letter not in self.children[at]:
                self.children.append({})
                self.children[at][letter] = len(self.children) - 1
            at = self.children[at][letter]
        return at

    def _skipping(self, node: int, edits: int) -> Iterator[tuple[int, int]]:
        """The node, and those below it that are reached by leaving out letters of a term."""
        yield node, edits
        for child in self.children[node].values():
            if edits < self.budget.get(child, 0):
                yield from self._skipping(child, edits + 1)

    def _step(self, state: int, letter: str) -> int:
        reached: dict[tuple[int, str], int] = {}

        def reach(node: int, edits: int, awaited: str = "") -> None:
            if edits <= self.budget.get(node, 0):
                reached[node, awaited] = min(edits, reached.get((node, awaited), edits))

        for start, edits, awaited in self.states[state]:
            if awaited:
                if letter == awaited:
                    reach(start, edits)
                continue
            for node, cost in self._skipping(start, edits):
                below = self.children[node]
                if letter in below:
                    reach(below[letter], cost)
                if cost < self.budget.get(node, 0):
                    reach(node, cost + 1)
                    for first, child in below.items():
                        reach(child, cost + 1)
                        if first != letter and letter in self.children[child]:
                            reach(self.children[child][letter], cost + 1, first)
        found = frozenset((node, edits, awaited) for (node, awaited), edits in reached.items())
        if not found:
            return -1
        if any(node in self.stem_at and edits == 0 for node, edits, _ in found):
            return -2
        if found not in self.number:
            self.number[found] = len(self.states)
            self.states.append(found)
        return self.number[found]

    def _verdict(self, state: int) -> int | None:
        costs = [cost for start, edits, awaited in self.states[state] if not awaited
                 for node, cost in self._skipping(start, edits) if cost <= self.term_at.get(node, -1)]
        return min(costs, default=None)

    def edits(self, word: str) -> int | None:
        """Edits to the nearest term (0 for words with a stem), or None when no term is near enough."""
        state, steps = 0, self.steps
        for letter in word:
            after = steps.get((state, letter))
            if after is None:
                after = steps[state, letter] = self._step(state, letter)
            if after < 0:
                return 0 if after == -2 else None
            state = after
        if state not in self.verdicts:
            self.verdicts[state] = self._verdict(state)
        return self.verdicts[state]


@dataclass
class ToxicityModel:
    """The lexicon, harmless words that resemble a term, and the toxic share per kind of hit."""

    terms: list[str]
    stems: list[str]
    harmless: frozenset[str] = frozenset()
    shares: dict[str, float] = field(default_factory=lambda: dict(KINDS))


class Scorer:
    """Finds hits in texts; remembers the verdict on words it has seen."""

    def __init__(self, model: ToxicityModel):
        self.model, self.seen = model, {}
        self.automaton = LexiconAutomaton(model.terms, model.stems)

    def edits(self, word: str) -> int | None:
        if word not in self.seen:
            if len(self.seen) > 300_000:
                self.seen.clear()
            self.seen[word] = None if word in self.model.harmless else self.automaton.edits(word)
        return self.seen[word]

    def hits(self, text: str | None) -> Counter:
        """Number of hits of each kind."""
        text = (text or "").lower()
        hit = {w for w in set(WORD.findall(text)) if self.edits(w) is not None}
        kinds: Counter = Counter()
        if hit:
            spans = [(m.start(), m.end(), m.group()) for m in WORD.finditer(text)]
            for k, (start, end, word) in enumerate(spans):
                if word in hit:
                    before = text[spans[max(0, k - WINDOW)][0]:start]
                    after = text[end:spans[min(len(spans) - 1, k + WINDOW)][1]]
                    kind = "quoted" if quoted(before, after) else "plain"
                    kinds[kind + " misspelled" * bool(self.edits(word))] += 1
        return kinds

    def score(self, text: str | None) -> float:
        kinds = self.hits(text)
        lead = next(k for k in KINDS if kinds[k] or k == "none")
        share = self.model.shares[lead]
        return share + (1 - share) * 0.5 * (1 - 1 / max(1, kinds[lead]))*(lead.startswith("plain"))


def quoted(before: str, after: str) -> bool:
    """Whether a word between these stretches is mentioned rather than used."""
    if NAMING.search(before.rstrip(OPENING)):
        return True
    opened = max(before.rfind(mark) for mark in OPENING)
    if opened < 0 or "\n" in before[opened:]:
        return False
    inside = before[:opened + 1].count('"') % 2 == 1 if before[opened] == '"' else True
    return inside and any(mark in after.split("\n")[0] for mark in CLOSING)


def _evidence(toxic: Column, clean: Column, toxic_docs: int, clean_docs: int) -> Column:
    """Log-likelihood ratio of a word's toxic share against the overall share; negative below it."""
    base = toxic_docs / (toxic_docs + clean_docs)
    share = toxic / (toxic + clean)
    ratio = toxic * F.log(share / base) + F.when(clean > 0, clean * F.log((1 - share) / (1 - base))).otherwise(0.0)
    return F.when(share > 0.8, ratio).otherwise(-1.0)


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Toxic and clean documents per word, added up within a batch."""
    for batch in batches:
        counts = [Counter(), Counter()]
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts[int(toxic)].update(set(WORD.findall((text or "").lower())))
        words = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame([(w, counts[1][w], counts[0][w]) for w in words], columns=["word", "toxic", "clean"])


def learn(labelled: DataFrame) -> ToxicityModel:
    """Learn lexicon and shares from ``labelled`` (text, toxic 0/1), which the caller has bounded in size."""
    ship_code_by_value()
    labelled = labelled.filter("toxic in (0, 1)")
    totals = {int(r["toxic"]): r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic_docs, clean_docs = totals.get(1, 0), totals.get(0, 0)
    if not toxic_docs or not clean_docs:
        return ToxicityModel([], [])
    distinct = labelled.dropDuplicates(["text", "toxic"])  # copies are no further evidence
    words = (distinct.mapInPandas(_word_counts, "word string, toxic long, clean long").groupBy("word")
             .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).cache())
    needed = math.log(max(2, words.count())) + math.log(10)
    proof = _evidence(F.col("toxic"), F.col("clean"), toxic_docs, clean_docs)

    def proven(counts: DataFrame) -> list[str]:
        """All words with evidence enough; the labelled rows bound how many there can be."""
        return sorted(r["word"] for r in counts.withColumn("proof", proof).filter(F.col("proof") > needed).collect())

    heads = F.explode(F.array(*[F.when(F.length("word") > n, F.substring("word", 1, n)) for n in STEM_LENGTHS]))
    stems = proven(words.select(heads.alias("head"), "toxic", "clean").filter("head is not null").groupBy("head")
                      .agg((F.sum("toxic") - F.max("toxic")).alias("toxic"), F.sum("clean").alias("clean"),
                           F.count("*").alias("words"))
                      .filter("words >= 3").withColumnRenamed("head", "word"))
    stems = [s for s in stems if not any(s != o and s.startswith(o) for o in stems)]
    terms = [t for t in proven(words) if not any(t.startswith(s) for s in stems)]
    near = F.pandas_udf(_near(terms, stems), "boolean")
    harmless = [r[0] for r in words.filter("clean > 0 and clean * 4 >= toxic").filter(near("word")).collect()]
    words.unpersist()
    model = ToxicityModel(terms, stems, frozenset(harmless) - set(terms))

    def leads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(model)
        for batch in batches:
            lead = [next(k for k in KINDS if h[k] or k == "none") for h in map(scorer.hits, batch["text"])]
            yield pd.DataFrame({"kind": lead, "toxic": batch["toxic"]})

    seen = {r["kind"]: r for r in labelled.mapInPandas(leads, "kind string, toxic int").groupBy("kind")
            .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect()}
    model.shares = {k: (prior * PRIOR_ROWS + (seen[k]["toxic"] if k in seen else 0))
                    / (PRIOR_ROWS + (seen[k]["n"] if k in seen else 0)) for k, prior in KINDS.items()}
    return model


def _near(terms: list[str], stems: list[str]):
    def near(words: pd.Series) -> pd.Series:
        automaton = LexiconAutomaton(terms, stems)
        return words.map(lambda w: automaton.edits(w) is not None).astype(bool)
    return near


def _score_udf(model: ToxicityModel):
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(model)
        for texts in batches:
            yield texts.map(scorer.score).astype(float)
    return score


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The toxicity score of a text column, from 0 to 1."""
    ship_code_by_value()
    return _score_udf(model)(F.coalesce(text, F.lit("")))


def without_toxic_documents(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that score 0.5 or more, columns unchanged."""
    return docs.filter(toxicity(docs[text_col], model) < 0.5)
