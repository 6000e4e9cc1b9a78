"""Quality scores by co-training a text classifier and a metadata classifier."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.common import stored
from ledgerline.llm.linear import LinearModel
from ledgerline.llm.words import text_features

# Labelled rows of each class read for training at most.
LABELLED_ROWS = 1_200
ROUNDS = 4
# Share of the unlabelled documents of a round on which each view is sure enough to teach the other.
SURE = 0.1
# Of those, the rows the other view is fitted on in addition, at most.
TAUGHT_ROWS = 600
METADATA = ("source", "lang", "n_chars")


def metadata_features(source: str | None, lang: str | None, n_chars: float | None) -> np.ndarray:
    """Hashed source and language, and the length in steps of its logarithm; nulls are values of their own."""
    out = np.zeros(64 + 16 + 16, np.float32)
    out[crc32(str(source).encode()) % 64] = 1
    out[64 + crc32(str(lang).encode()) % 16] = 1
    known = n_chars is not None and n_chars == n_chars and n_chars >= 0
    out[80 + (1 + min(int(np.log2(n_chars + 1)), 14) if known else 0)] = 1
    return out


def _view(batch: pd.DataFrame) -> np.ndarray:
    plain = lambda column: [None if pd.isna(v) else v for v in batch[column]]
    return np.stack([metadata_features(*row) for row in zip(*map(plain, METADATA))])


class QualityModel:
    """Two views of a document, each with its own classifier, and the calibrated sum of both.

    Without labelled documents of both classes there is nothing to tell apart, and
    every document scores ``good``, the share of good ones among the labelled.
    """

    def __init__(self, good: float):
        self.good = good
        self.views: dict[str, LinearModel] = {}
        self.sum: LinearModel | None = None

    def fit_view(self, name: str, features: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> None:
        targets = np.stack([1 - labels, labels], axis=1).astype(np.float32)
        self.views[name] = LinearModel.fit(features, targets, weight, steps=120)

    def calibrate(self, views: dict[str, np.ndarray], labels: np.ndarray) -> None:
        """Learn how the views add up, from labelled rows that neither was fitted on."""
        targets = np.stack([labels == 0, labels == 1], axis=1).astype(np.float32)
        own = labels.mean()
        natural = np.where(labels == 1, self.good / max(own, 1e-6), (1 - self.good) / max(1 - own, 1e-6))
        self.sum = LinearModel.fit(self.evidence(views), targets, natural, steps=300)

    def evidence(self, views: dict[str, np.ndarray]) -> np.ndarray:
        """One column for each view: log-odds that the document is good."""
        logits = [model.logits(views[name]) for name, model in self.views.items()]
        return np.clip(np.stack([both[:, 1] - both[:, 0] for both in logits], axis=1), -12, 12)

    def scores(self, views: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Combined quality, and that of the text and of the metadata alone, from 0 to 1."""
        if self.sum is None:
            return (np.full(len(views["text"]), self.good),) * 3
        both = self.evidence(views)
        alone = 1 / (1 + np.exp(-both))
        return self.sum.probabilities(both)[:, 1], alone[:, 0], alone[:, 1]


def _inputs(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *METADATA)


def _views(batch: pd.DataFrame) -> dict[str, np.ndarray]:
    return {"text": np.stack([text_features(t) for t in batch["text"]]), "metadata": _view(batch)}


def _training_rows(documents: DataFrame, chosen: DataFrame) -> pd.DataFrame:
    """The ``chosen`` rows (``doc_id`` and more, of bounded number) with the features of both views as bytes."""
    extra = [field for field in chosen.schema if field.name != "doc_id"]

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], **{f.name: batch[f.name] for f in extra},
                                "text": [text_features(t).astype(np.float16).tobytes() for t in batch["text"]],
                                "metadata": [row.astype(np.float16).tobytes() for row in _view(batch)]})

    schema = ", ".join(["doc_id long", *[f"{f.name} {f.dataType.simpleString()}" for f in extra],
                        "text binary", "metadata binary"])
    keys = ["doc_id", *[f.name for f in extra]]
    return (_inputs(documents).join(F.broadcast(chosen), "doc_id").dropDuplicates(keys)
            .mapInPandas(features, schema).toPandas().sort_values(keys, ignore_index=True))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack([np.frombuffer(b, np.float16) for b in column]).astype(np.float32)


def _first(rows: DataFrame, count: int) -> DataFrame:
    """So many rows, chosen by a hash of the id."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(count)


def _sure_rows(documents: DataFrame, marked: DataFrame, model: QualityModel, round_: int) -> DataFrame:
    """Pseudo-labels of one round: ``doc_id``, the ``view`` that is to learn it, and ``label``.

    Each round judges another part of the documents, so all of them are judged
    once in the course of the rounds. A view is sure of the outermost ``SURE`` of
    all unlabelled documents in that part, good and poor ones in their natural
    proportion.
    """

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                text, metadata = model.evidence(_views(part)).astype(float).T
                yield pd.DataFrame({"doc_id": part["doc_id"], "text": text, "metadata": metadata})

    part = _inputs(documents).where(F.pmod(F.xxhash64("doc_id", F.lit("round")), F.lit(ROUNDS)) == round_)
    # Only ids and two numbers are joined with the labels, never texts.
    evidence = stored(part.where("doc_id is not null").mapInPandas(judged, "doc_id long, text double, metadata double")
                      .join(marked, "doc_id", "left_anti"), "quality-evidence")
    ends = F.array(F.lit(SURE * (1 - model.good)), F.lit(1 - SURE * model.good))
    cuts = evidence.agg(*[F.percentile_approx(view, ends).alias(view) for view in model.views]).first()
    chosen = []
    for view, learner in (("text", "metadata"), ("metadata", "text")):
        low, high = cuts[view] or (0.0, 0.0)
        value = F.col(view)
        for label, sure, share in ((0, (value <= low) & (value < 0), 1 - model.good),
                                   (1, (value >= high) & (value > 0), model.good)):
            chosen.append(_first(evidence.where(sure).select("doc_id").distinct(), int(TAUGHT_ROWS * share)).select(
                "doc_id", F.lit(learner).alias("view"), F.lit(label).alias("label")))
    return stored(reduce(DataFrame.union, chosen), "quality-pseudo-labels")


def train_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit both views on labelled documents, then let them teach each other on all others.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; other rows count as
    unlabelled). The fits use at most ``LABELLED_ROWS`` of each class, and in each
    of the ``ROUNDS`` at most ``TAUGHT_ROWS`` more for each view; these are drawn from
    the surest of all unlabelled documents, whatever their number. Every fourth
    labelled row is held back to calibrate how the two views are added up.
    """
    marked = labels.where("quality in (0, 1) and doc_id is not null").select(
        "doc_id", F.col("quality").cast("int").alias("quality")).dropDuplicates(["doc_id"])
    present = stored(marked.join(documents.select("doc_id").distinct(), "doc_id", "left_semi"), "quality-labels")
    good = present.agg(F.avg("quality")).first()[0]
    model = QualityModel(0.5 if good is None else good)
    if good is None or good in (0, 1):
        return model
    sample = _training_rows(documents, _first(present.where("quality = 0"), LABELLED_ROWS).union(
        _first(present.where("quality = 1"), LABELLED_ROWS)))
    # Every fourth row of either class, so that both are there.
    back = (sample.groupby("quality").cumcount() % 4 == 3).to_numpy()
    if sample["quality"][back].nunique() < 2:
        back = np.zeros(len(sample), bool)
    known = sample["quality"].to_numpy(float)
    views = {view: _matrix(sample[view]) for view in ("text", "metadata")}
    taught = {view: (rows[~back], known[~back], np.ones((~back).sum())) for view, rows in views.items()}
    for round_ in range(ROUNDS + 1):
        for view, rows in taught.items():
            model.fit_view(view, *rows)
        if round_ < ROUNDS:
            passed = _training_rows(documents, _sure_rows(documents, present, model, round_))
            for view, own in passed.groupby("view"):
                more = _matrix(own[view]), own["label"].to_numpy(float), np.full(len(own), 0.3)
                taught[view] = tuple(np.concatenate(pair) for pair in zip(taught[view], more))
    held = back if back.any() else ~back
    model.calibrate({view: rows[held] for view, rows in views.items()}, known[held])
    return model


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1), ``text_score``, ``metadata_score`` and ``keep`` (score of 0.5 or more).

    One row for each input row, from its whole text. Null and empty texts are
    scored as texts without words; null metadata are values of their own.
    Repeated rows get equal scores. Other columns are ignored. An empty table gives none.
    """

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                score, text, metadata = model.scores(_views(part))
                yield pd.DataFrame({"doc_id": part["doc_id"], "score": score.astype(float), "text_score": text,
                                    "metadata_score": metadata, "keep": score >= 0.5})

    return _inputs(documents).mapInPandas(
        scored, "doc_id long, score double, text_score double, metadata_score double, keep boolean")
