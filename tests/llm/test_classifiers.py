"""Quality and toxicity models: automata against plain edit distance, and accuracy on texts held out."""

from __future__ import annotations

import os
import random

import pytest

from claimlens.llm import quality, queries, toxicity


def distance(a, b):
    """Edit distance with swapped neighbours as one edit."""
    rows = [list(range(len(b) + 1))]
    for i, x in enumerate(a, 1):
        rows.append([i])
        for j, y in enumerate(b, 1):
            cost = min(rows[i - 1][j] + 1, rows[i][j - 1] + 1, rows[i - 1][j - 1] + (x != y))
            if i > 1 and j > 1 and x == b[j - 2] and a[i - 2] == y:
                cost = min(cost, rows[i - 2][j - 2] + 1)
            rows[i].append(cost)
    return rows[-1][-1]


def test_automaton_equals_edit_distance():
    rng = random.Random(8)
    terms = ["abcab", "bcacb", "cab", "aabbcc", "ccccc", "abcacbacb"]
    automaton = toxicity.LexiconAutomaton(terms, ["bbb"])
    for _ in range(20_000):
        word = "".join(rng.choices("abc", k=rng.randint(1, 11)))
        near = [distance(word, t) for t in terms if distance(word, t) <= toxicity.edits_allowed(t)]
        assert automaton.edits(word) == (0 if word.startswith("bbb") else min(near, default=None)), word


def test_term_in_a_fixed_phrase_is_learned(spark):
    # made-up texts: the term always follows the same word
    rows = [(f"story{k} you badword end{k}", 1) for k in range(60)] + [(f"story{k} you are kind end{k}", 0) for k in range(300)]
    rows += [("copied harmless", 1)] * 60
    model = toxicity.learn(labelled(spark, rows, "toxic"))
    assert model.terms == ["badword"] and toxicity.Scorer(model).score("so you badwrod") > 0.5


def test_quoted_terms_weigh_less():
    scorer = toxicity.Scorer(toxicity.ToxicityModel(["badword"], []))
    plain, quoted = scorer.score("you badword go away"), scorer.score('he wrote "you badword" to them')
    assert plain > scorer.score("you badwrd go away") > 0.5 > quoted > scorer.score("a fine day") == scorer.score(None)


def labelled(spark, texts, label):
    return spark.createDataFrame(texts, f"text string, {label} int")


def test_models_without_labels_of_both_kinds(spark):
    one_kind = labelled(spark, [("a b", 0), (None, 0), ("c", None)], "toxic")
    model = toxicity.learn(one_kind)
    docs = labelled(spark, [("x", 1), (None, 1), ("", 1)], "score")
    kept = toxicity.without_toxic_documents(docs, model)
    assert kept.count() == 3 and kept.columns == docs.columns
    assert quality.learn(labelled(spark, [("a", 1), ("", None)], "quality")) is None
    assert [r[0] for r in docs.select(quality.quality(docs["text"], None)).collect()] == [0.5] * 3


def test_quality_gradients_and_odd_texts(spark):
    rng = random.Random(3)
    good = [" ".join(rng.choices(["some", "words", "of", "prose,", "and", "more.", "text", "here"], k=rng.randint(30, 600))) for _ in range(60)]
    poor = [" ".join([rng.choice(["BUY!!", "NOW!!", "###"])] * rng.randint(30, 600)) for _ in range(60)]
    model = quality.learn(labelled(spark, [(t, 1) for t in good] + [(t, 0) for t in poor], "quality"))
    docs = labelled(spark, [("some more prose, and text of words here. " * 9, 1), ("BUY!! " * 90, 0), (None, 2), ("", 2), ("x" * 100_000, 2)], "kind")
    scores = [(r["kind"], r[1]) for r in docs.select("kind", quality.quality(docs["text"], model)).collect()]
    assert all(0 <= s <= 1 for _, s in scores)
    assert scores[0][1] > 0.5 > scores[1][1] and scores[2][1] == pytest.approx(scores[3][1])


@pytest.mark.parametrize("query, label, floor", [(queries.quality_scores, "quality", 0.95), (queries.toxicity_scores, "toxic", 0.9)])
def test_held_out_accuracy(spark, data_root, query, label, floor):
    folder = os.path.join(data_root, "sf0.01")
    known = spark.read.parquet(f"{folder}/labels.parquet").filter(f"{label} is not null").dropDuplicates(["doc_id"])
    rows = query(spark, folder).filter("held_out").join(known, "doc_id").collect()
    assert len(rows) > 30 and sum(r["predicted"] == r[label] for r in rows) / len(rows) >= floor
