"""Mixing documents so that expected token totals of soft domains match target weights."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from ledgerline.llm.common import stored, stripped
from ledgerline.llm.linear import LinearModel
from ledgerline.llm.words import text_features

# Labelled rows read to the driver for training, at most, of each domain.
TRAINING_ROWS = 400
# Posteriors are rounded to this many steps, so that documents of one kind share a rate.
STEPS = 50


def train_domain_model(documents: DataFrame, labelled: DataFrame, domains: list[str],
                       rows: int = TRAINING_ROWS) -> LinearModel:
    """Fit a text classifier on a labelled table of ``doc_id`` and ``domain``.

    Reads at most ``rows`` of the ``documents`` of each domain, chosen by a hash of
    their id. Only their hashed features reach the driver. Rows with a domain not in
    ``domains`` are ignored; a domain without rows keeps a small probability.
    Without any labelled document all domains are equally likely.
    """
    present = documents.where("text is not null").select("doc_id")
    place = F.row_number().over(Window.partitionBy("domain").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = (labelled.where(F.col("domain").isin(domains)).join(present, "doc_id", "left_semi")
              .select("doc_id", "domain", place.alias("place")).where(F.col("place") <= rows).drop("place"))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = [text_features(t) for t in batch["text"]]
            filled = [np.flatnonzero(v).astype(np.uint16) for v in vectors]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "domain": batch["domain"],
                                "places": [f.tobytes() for f in filled],
                                "values": [v[f].tobytes() for v, f in zip(vectors, filled)]})

    # At most `rows` ids of each domain; only features that are not zero reach the driver.
    sample = (documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
              .mapInPandas(features, "doc_id long, domain string, places binary, values binary")
              .orderBy("doc_id").toPandas())
    if not len(sample):
        return LinearModel.fit(text_features("")[None], np.full((1, len(domains)), 1 / len(domains), np.float32))
    x = np.zeros((len(sample), len(text_features(""))), np.float32)
    for row, places, values in zip(x, sample["places"], sample["values"]):
        row[np.frombuffer(places, np.uint16)] = np.frombuffer(values, np.float32)
    targets = (sample["domain"].to_numpy()[:, None] == np.array(domains)[None, :]).astype(np.float32)
    return LinearModel.fit(x, 0.98 * targets + 0.02 / len(domains))


def domain_posteriors(documents: DataFrame, model: LinearModel, domains: list[str]) -> DataFrame:
    """``doc_id``, ``tokens`` (words of the whole text) and ``posterior``, one rounded probability for each domain."""
    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                p = model.probabilities(np.stack([text_features(t) for t in part["text"]]))
                rounded = np.rint(p * STEPS) / STEPS
                rounded[np.arange(len(p)), p.argmax(axis=1)] += 1 - rounded.sum(axis=1)
                yield pd.DataFrame({"doc_id": part["doc_id"], "tokens": part["tokens"],
                                    "posterior": list(rounded.round(4))})

    tokens = F.when(F.length(stripped("text")) > 0, F.size(F.split(stripped("text"), r"\s+"))).otherwise(0)
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), tokens.cast("long").alias("tokens")
                            ).mapInPandas(judged, "doc_id long, tokens long, posterior array<double>")


def fit_rates(posteriors: DataFrame, weights: dict[str, float], tolerance: float = 1e-3,
              passes: int = 200) -> DataFrame:
    """Nonnegative ``rate`` for each distinct ``posterior``, by distributed projected gradient descent.

    The expected tokens of domain k are the sum of rate x tokens x posterior_k.
    Least squares, weighted by each domain's tokens before mixing, fits them to
    the target share of all tokens. All rates start at one; a step moves each
    against its part of the gradient, divided by its tokens, and cuts it off at
    zero. Equal documents therefore share a rate and are summed before the first
    step. The steps end when the totals are within ``tolerance`` of all tokens,
    or no longer improve, as when no document belongs to a wanted domain.
    """
    domains = list(weights)
    share = np.array([weights[d] for d in domains]) / sum(weights.values())
    kinds = stored(posteriors.groupBy("posterior").agg(F.sum("tokens").alias("tokens")), "domain-kinds")
    total = kinds.agg(F.sum("tokens")).first()[0]
    if not total:
        return kinds.select("posterior", F.lit(1.0).alias("rate"))
    steps: list[list[float]] = []

    def rate():
        """Replays the steps so far on one row."""
        if not steps:
            return F.lit(1.0)
        pushes = F.array(*[F.array(*map(F.lit, step)) for step in steps])
        return F.aggregate(pushes, F.lit(1.0), lambda r, push: F.greatest(F.lit(0.0), r - F.aggregate(
            F.zip_with("posterior", push, lambda p, g: p * g), F.lit(0.0), lambda a, b: a + b)))

    before, best, patience = share, np.inf, 0
    sums = [F.sum(F.col("r") * F.col("tokens") * F.col("posterior")[k]) for k in range(len(domains))]
    for _ in range(passes):
        reached = np.array(kinds.withColumn("r", rate()).agg(*sums).first(), float) / total
        before = reached if not steps else before
        gap = reached - share
        if np.abs(gap).max() <= tolerance or patience == 5:
            break
        patience = patience + 1 if np.abs(gap).max() > 0.99 * best else 0
        best = min(best, np.abs(gap).max())
        steps.append((gap / np.maximum(before, 0.001)).tolist())
    return kinds.select("posterior", rate().alias("rate"))


def mix_documents(documents: DataFrame, labelled: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Every document's ``tokens``, ``posterior``, ``rate`` and ``copies`` for the target mix.

    ``labelled`` has ``doc_id`` and ``domain``; ``weights`` the share of tokens
    each domain is to have. ``copies`` is the rate rounded up or down by a hash
    of the id, so that its mean is the rate. Null and empty texts have no tokens
    and are judged by the classifier like any text. Repeated rows get equal results.
    """
    domains = list(weights)
    model = train_domain_model(documents, labelled, domains)
    judged = stored(domain_posteriors(documents, model, domains), "posteriors")
    rates = fit_rates(judged, weights)
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mix")), 11) / F.lit(float(1 << 53))
    return judged.join(rates, "posterior").select(
        "doc_id", "tokens", "posterior", "rate", F.floor(F.col("rate") + draw).cast("int").alias("copies"))


def apply_mix(documents: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents as often as ``copies`` of :func:`mix_documents` says, columns unchanged.

    A document with no copies goes. Rows without an id are kept once.
    """
    copies = mixed.where("doc_id is not null").groupBy(F.col("doc_id").alias("doc")).agg(F.max("copies").alias("copies"))
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("doc"))
    return (rows.join(copies, "doc", "left").withColumn("copies", F.coalesce("copies", F.lit(1))).where("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))
