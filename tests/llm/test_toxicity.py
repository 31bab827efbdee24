from __future__ import annotations

import math
import random
import re
import statistics

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skilltide.llm import queries
from skilltide.llm.toxicity import SENTENCE_BIAS, drop_toxic, fit_toxicity, toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sorted_rows, generate_text

# Synthetic insults for the tests.
INSULTS = ("grumblewit", "snörkface")
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(600):
        sentences = [
            generate_text(100 * doc_id + n, 8, 400) for n in range(rng.randint(1, 12))
        ]
        if doc_id % 6 == 0:
            sentences[rng.randrange(len(sentences))] += f" {rng.choice(INSULTS)}"
        rows.append((doc_id, ". ".join(sentences)))
        labels.append((doc_id, int(doc_id % 6 == 0 or doc_id % 101 == 0)))
    rows += [
        *((1_000 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
        rows[0],
        (None, INSULTS[0]),
    ]
    labels += [
        *((1_000 + n, 0) for n in range(len(EDGE_CASE_TEXTS))),
        (1, None),
        (None, 1),
        (0, 0),
        (9_999, 1),
    ]
    return fit_toxicity(
        documents(spark, rows), spark.createDataFrame(labels, LABEL_SCHEMA)
    )


def test_model_trained_on_document_labels_identifies_toxic_sentences(spark, model):
    text = "Ça va bien. You “GRUMBLEWIT”, go away! Fine.\nsnörkface"
    (result,) = documents(spark, [(1, text)]).select(toxicity("text", model)).first()
    assert [text[s.start : s.end] for s in result.sentences] == [
        "You “GRUMBLEWIT”, go away",
        "snörkface",
    ]
    clean_prob = (
        (1 - model.leak)
        * (1 - result.sentences[0].score)
        * (1 - result.sentences[1].score)
    )
    assert result.score == pytest.approx(1 - clean_prob)


def test_keeps_non_toxic_long_and_edge_case_texts(spark, model):
    long_text = ". ".join(generate_text(-n, 8, 400) for n in range(20_000))
    clean_rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (3, "one"),
        (None, "no id"),
    ]
    filtered_df = drop_toxic(
        documents(spark, [*clean_rows, (50, f"{long_text} {INSULTS[1]}")]), model
    )
    assert sorted_rows(filtered_df.collect()) == sorted_rows(
        documents(spark, clean_rows).collect()
    )


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_empty_or_single_class_labels_drop_no_rows(spark, labels):
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    fitted_model = fit_toxicity(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert drop_toxic(docs_df, fitted_model).count() == 2
    assert drop_toxic(documents(spark, []), fitted_model).collect() == []


def test_held_out_recall_and_false_positive_rate(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scores_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        labelled_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01


def test_cross_validated_recall_and_false_positive_rate(spark, data_root):
    data_dir, predictions = str(data_root / "sf0.1"), []
    docs_df, labels_df = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    labelled_df = docs_df.join(labels_df, "doc_id")
    for is_held_out in map(queries.in_fold, range(queries.N_FOLDS)):
        score = toxicity(
            "text", fit_toxicity(labelled_df, labelled_df.filter(~is_held_out))
        )["score"]
        predictions += (
            labelled_df.filter(is_held_out).select("toxic", score >= 0.5).collect()
        )
    positive_rates = [
        statistics.mean(
            is_flagged for toxic, is_flagged in predictions if toxic == label
        )
        for label in (0, 1)
    ]
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_scores_match_sentence_level_noisy_or(spark, model):
    rng = random.Random(0)
    weights = dict(zip(model.cues.to_pylist(), model.weights))
    fragments = [*INSULTS, "GrumbleWits", "snörk", "fine", " ", " ", ",", ".", "!\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(300)]

    def score_sentence(sentence: str) -> float:
        cues = weights.keys() & re.findall(r"\w+", sentence.lower())
        return bool(cues) / (
            1 + math.exp(-SENTENCE_BIAS - sum(weights[cue] for cue in cues))
        )

    scores_df = documents(spark, list(enumerate(texts))).select(
        "text", toxicity("text", model)["score"]
    )
    for text, score in scores_df.collect():
        clean_prob = math.prod(
            1 - score_sentence(sentence) for sentence in re.split(r"[.!?\n]", text)
        )
        assert score == pytest.approx(1 - (1 - model.leak) * clean_prob)


def test_learns_large_toxic_vocabulary_unless_training_sample_is_capped(spark):
    rng = random.Random(0)
    insults = list({"".join(rng.choices("chjpqrvwxyz", k=8)) for _ in range(6_200)})[
        :6_000
    ]
    rows = [
        (
            n,
            f"{generate_text(n, 4, 50)} {insults[n % 6_000] if n < 42_000 else 'x'}. {n}",
        )
        for n in range(420_000)
    ]
    docs_df = spark.createDataFrame(pa.table(dict(zip(("doc_id", "text"), zip(*rows)))))
    labels_df = docs_df.select(
        "doc_id", (F.col("doc_id") < 42_000).cast("int").alias("toxic")
    )
    unseen_df = documents(
        spark,
        [
            *enumerate(f"so {insult} it is" for insult in insults),
            (-1, generate_text(0, 500, 50)),
        ],
    )
    assert [
        row.doc_id
        for row in drop_toxic(
            unseen_df, fit_toxicity(docs_df, labels_df, len(rows))
        ).collect()
    ] == [-1]
    assert len(fit_toxicity(docs_df, labels_df, max_labelled_bytes=20_000).cues) < 10
