"""Toxicity scores: the label model on simulated voters, and held-out accuracy.
All texts are made up."""

import random

import numpy as np
from pyspark.sql import functions as F

from audience_tags.llm.toxicity import fit_toxicity, label_model, score_toxicity

SCHEMA = "doc_id long, text string, toxic int, id string, score string"


def test_label_model_grades_voters():
    r = np.random.default_rng(1)
    truth = r.random(4000) < 0.2
    yes, no = np.array([0.9, 0.7, 0.8, 0.6, 0.75, 0.5]), np.array([0.05, 0.1, 0.02, 0.2, 0.05, 0.5])
    votes = r.random((4000, 6)) < np.where(truth[:, None], yes, no)
    votes = np.concatenate([votes, np.repeat(votes[:, 3:4], 4, 1)], 1)
    chance, rates, counts = label_model(votes)
    assert abs(rates[:6] - np.stack([yes, no], 1)).max() < 0.06
    assert ((chance > 0.5) == truth).mean() > 0.97
    assert counts[:3].min() > 0.99 and counts[6:].max() < 0.25


def documents(n):
    r = random.Random(5)
    plain = [f"{a}{b}{c}" for a in ("lor", "mip", "dol", "sat") for b in ("emi", "ora", "ulu") for c in ("na", "ti", "so", "ke")]
    rude = ["grunkle", "snarfing", "blotfish", "zwackel"]
    rows = []
    for i in range(n):
        toxic = int(r.random() < 0.25)
        words = [r.choice(plain) for _ in range(r.randrange(30, 200))]
        for w in r.sample(rude, r.randrange(2, 5)) * toxic:
            words.insert(r.randrange(len(words)), w.capitalize() if r.random() < 0.3 else w + r.choice(["", "s", "!"]))
        rows.append((i, " ".join(words), toxic, "x", "y"))
    return rows


def test_held_out_texts(spark):
    rows = documents(900)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    scorer = fit_toxicity(docs.where("doc_id >= 300"))
    scores = {r.id: r.score for r in score_toxicity(docs.where("doc_id < 300"), scorer).collect()}
    assert sum((scores[i] >= 0.5) == bool(toxic) for i, _, toxic, *_ in rows[:300]) >= 290

    odd = [(None, None), (1, ""), (1, ""), (2, "grunkle"), (2, "GRUNKLE snarfing blotfish " + "dolorana " * 200_000), (3, " \n")]
    found = score_toxicity(spark.createDataFrame(odd, "doc_id long, text string"), scorer).collect()
    assert len(found) == len(odd) and all(0 <= r.score <= 1 for r in found)
    assert len({r.score for r in found if r.id in (None, 1, 3)}) == 1
    assert max(r.score for r in found if r.id == 2) > 0.5
    assert score_toxicity(docs.limit(0), scorer).count() == 0


def test_labels_without_a_toxic_text(spark):
    docs = spark.createDataFrame(documents(20), SCHEMA)
    for labelled in (docs.limit(0), docs.withColumn("toxic", F.lit(0)), docs.withColumn("toxic", F.lit(None))):
        assert score_toxicity(docs, fit_toxicity(labelled)).where("score > 0.01").count() == 0
