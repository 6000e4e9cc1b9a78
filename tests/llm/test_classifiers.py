import os

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import jobs, mixing, quality, toxicity


@pytest.fixture(scope="module")
def middle(data_root):
    return os.path.join(data_root, "sf0.1")


def test_toxicity_on_held_out_labels(spark, middle):
    scores = jobs.run_toxicity_scores(spark, middle)
    labels = spark.read.parquet(f"{middle}/labels.parquet")
    row = scores.where("held_out").join(labels, "doc_id").agg(
        F.count_if(F.expr("predicted = 1 and toxic = 1")), F.count_if(F.expr("predicted = 1 and toxic = 0")), F.sum("toxic")).first()
    caught, wrong, toxic = row
    assert caught >= 0.8 * toxic and wrong <= 0.1 * caught


def test_quality_on_labels_not_read_for_training(spark, middle):
    documents = spark.read.parquet(f"{middle}/documents.parquet")
    labels = spark.read.parquet(f"{middle}/labels.parquet")
    model = quality.train_quality_model(documents, labels.where("doc_id % 3 > 0"))
    row = quality.score_quality(documents, model).join(labels.where("doc_id % 3 = 0"), "doc_id").agg(
        F.count_if(F.expr("keep and quality = 1")) / F.count_if(F.expr("quality = 1")),
        F.count_if(F.expr("not keep and quality = 0")) / F.count_if(F.expr("quality = 0"))).first()
    assert row[0] > 0.95 and row[1] > 0.8


def test_quality_learns_from_unlabelled_documents_of_any_number(spark, documents_of, monkeypatch):
    """Made-up texts. Words of the second half occur in no labelled text; their source tells what they are worth."""
    monkeypatch.setattr(quality, "TAUGHT_ROWS", 200)
    rows = []
    for i in range(6000):
        words = ("calm river stone " if i % 2 else "zap wham pow ") if i < 200 else ("quiet meadow lark " if i % 2 else "bing bong bang ")
        rows.append((i, words * 8, "books" if i % 2 else "spam"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    model = quality.train_quality_model(documents_of(rows), labels)
    # The same words from a source never seen: only the text view can tell them apart.
    unseen = documents_of([(i, ("quiet meadow lark " if i % 2 else "bing bong bang ") * 8, "new") for i in range(20)])
    assert all((r.text_score > 0.5) == (r.doc_id % 2 == 1) for r in quality.score_quality(unseen, model).collect())


def test_quality_without_labels_of_both_classes(spark, documents_of):
    documents = documents_of([(1, "some words here", "a"), (2, None, None)])
    for labels, score in (([], 0.5), ([(1, 1), (9, 0)], 1.0), ([(1, 0), (2, None)], 0.0)):
        model = quality.train_quality_model(documents, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert [r.score for r in quality.score_quality(documents, model).collect()] == [score, score]
    assert quality.score_quality(documents.limit(0), model).collect() == []


def test_mix_reaches_the_target_weights(spark, middle):
    documents = spark.read.parquet(f"{middle}/documents.parquet")
    weights = {"en": 0.4, "de": 0.25, "fr": 0.2, "es": 0.15}
    mixed = mixing.mix_documents(documents, documents.select("doc_id", F.col("lang").alias("domain")), weights)
    mixed = mixed.join(documents.select("doc_id", "lang"), "doc_id").cache()
    total = mixed.agg(F.sum("tokens")).first()[0]
    reached = {r.lang: r.s / total for r in mixed.groupBy("lang").agg(F.sum(F.expr("rate * tokens")).alias("s")).collect()}
    copies = {r.lang: r.s / total for r in mixed.groupBy("lang").agg(F.sum(F.expr("copies * tokens")).alias("s")).collect()}
    assert reached == pytest.approx(weights, abs=0.02)
    assert copies == pytest.approx(weights, abs=0.04)
    assert mixed.where("rate < 0").count() == 0
    mixed.unpersist()


def test_odd_rows(spark, odd_documents, middle):
    documents = spark.read.parquet(f"{middle}/documents.parquet").where("doc_id < 3000")
    labels = spark.read.parquet(f"{middle}/labels.parquet")
    count = odd_documents.count()
    model, _ = toxicity.train_toxicity_model(documents, labels)
    scores = toxicity.score_toxicity(odd_documents.select("doc_id", model.raw("text").alias("raw")), model)
    assert scores.where("score between 0 and 1").count() == count
    assert scores.where("doc_id <= 3 and predicted = 1").count() == 0
    assert toxicity.drop_toxic(odd_documents.limit(0), model).collect() == []
    judge = quality.train_quality_model(documents, labels)
    assert quality.score_quality(odd_documents, judge).where("score between 0 and 1").count() == count
    labelled = documents.select("doc_id", F.col("lang").alias("domain"))
    domains = ["en", "de"]
    mixer = mixing.train_domain_model(documents, labelled, domains)
    judged = mixing.domain_posteriors(odd_documents, mixer, domains)
    assert judged.count() == count and judged.where("doc_id <= 3 and tokens > 0").count() == 0
    assert mixing.fit_rates(judged.limit(0), {"en": 0.5, "de": 0.5}).collect() == []


def test_domains_are_learnt_from_the_documents_at_hand(spark, documents_of):
    """Most labelled documents are gone; those left still teach both domains."""
    documents = documents_of([(i, ("red apple pie " if i % 2 else "cold steel beam ") * 5, "a") for i in range(20)])
    labels = spark.createDataFrame([(i, "food" if i % 2 else "metal") for i in range(2000)], "doc_id long, domain string")
    model = mixing.train_domain_model(documents, labels, ["food", "metal"], rows=10)
    judged = mixing.domain_posteriors(documents, model, ["food", "metal"]).collect()
    assert all((r.posterior[0] > 0.5) == (r.doc_id % 2 == 1) for r in judged)
    weights = {"food": 0.5, "metal": 0.5}
    assert mixing.mix_documents(documents.limit(0), labels, weights).collect() == []
    unlabelled = mixing.mix_documents(documents, labels.limit(0), weights).collect()
    assert len(unlabelled) == 20 and all(r.posterior == [0.5, 0.5] for r in unlabelled)


def test_thresholds_cover_long_texts_and_rows_outside_the_fit(spark, documents_of):
    """Made-up texts; all German ones are too long for the fit, and have a threshold of their own."""
    rows = []
    for i in range(800):
        words = "der und nicht ein haus garten " * 40 if i % 4 < 2 else "the of and to house garden "
        rows.append((i, words + ("grunk " if i % 2 else "") + ("blorp " if i % 3 else ""), "a"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(800)], "doc_id long, toxic int")
    model, outputs = toxicity.train_toxicity_model(documents_of(rows), labels, rows=100, longest=200)
    german = 1 + list(toxicity.FUNCTION_WORDS).index("de")
    assert model.cuts[german] != model.cuts[0]
    predicted = {r.doc_id: r.predicted for r in toxicity.score_toxicity(outputs, model).collect()}
    assert sum(predicted[i] == i % 2 for i in range(800)) >= 780


def test_without_labels_nothing_is_toxic(spark, documents_of):
    documents = documents_of([(1, "some words here", "a"), (2, "", "a")])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model, outputs = toxicity.train_toxicity_model(documents, labels)
    assert toxicity.drop_toxic(documents, model).count() == 2
    assert toxicity.score_toxicity(outputs, model).where("predicted = 0").count() == 2


def test_texts_without_known_words_get_the_share_of_toxic_documents(spark, documents_of):
    """Made-up texts, a quarter of them toxic."""
    texts = [(i, "grunk blorp " * 5 if i % 4 == 0 else "tea and cake " * 5, "a") for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    documents = documents_of([*texts, (900, None, "a"), (901, " ", "a"), (902, "zzz", "a")])
    model, outputs = toxicity.train_toxicity_model(documents, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(outputs, model).collect()}
    assert scores[900] == scores[901] == scores[902] == 0.25
    assert sum((scores[i] >= 0.5) == (i % 4 == 0) for i in range(200)) >= 198
