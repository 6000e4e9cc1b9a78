"""Toxicity scores from a convolutional text classifier trained in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerline.llm.common import stored
from ledgerline.llm.words import CodeTable, word_codes

WIDTHS = (1, 2, 3)
FILTERS = 12
EMBEDDING = 12
# Labelled rows read to fit the filters, at most, of each class; all others set the thresholds.
TRAINING_ROWS = 3_000
# Texts longer than this are left out of the fit, not of the thresholds; all texts are scored whole.
TRAINING_CHARS = 50_000
WORDS_AT_ONCE = 60_000
# Steps of the score histogram for each unit of the raw output, and the largest output told apart.
STEPS = 64
LARGEST = 100

# Frequent function words by which the text's own language is told.
FUNCTION_WORDS = {
    "en": "the of and to in is that for it was with as on be at by this are from",
    "de": "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch",
    "fr": "le la les des et du une est dans que pour qui sur pas avec au par ce il en",
    "es": "el los las del que una por con para su al es lo como más pero sus se y no",
}


class WordConvolution:
    """Embedded words, filters of several widths, max pooling, one output unit.

    A word's vector is the sum of the hashed embeddings of the word and its
    two prefixes. Codes rarer than ``least`` training documents have the zero
    vector, so unseen words are neutral.
    """

    def __init__(self, seed: int = 7):
        self.random = np.random.default_rng(seed)
        self.cuts = dict.fromkeys(range(len(FUNCTION_WORDS) + 1), 0.0)
        # Score of a text without known words: the share of toxic documents, but never a rejection.
        self.share = 0.0

    def fit(self, texts: list[str], labels: np.ndarray, weight: np.ndarray, least: int = 3,
            epochs: int = 8, batch: int = 32) -> None:
        seen, documents = _document_counts(texts)
        order = np.argsort(-documents, kind="stable")
        order = order[(documents[order] >= least) & (seen[order] != 0)]
        self.table = CodeTable(seen[order])
        rows = [self.table.find(word_codes(t)).astype(np.int32) for t in texts]
        shape = lambda *size: self.random.normal(0, 0.3, size).astype(np.float32)
        self.params = {
            "embedding": np.zeros((len(order) + 1, EMBEDDING), np.float32),
            "filters": shape(EMBEDDING, sum(WIDTHS) * FILTERS),
            "shift": np.zeros(len(WIDTHS) * FILTERS, np.float32),
            "out": np.abs(shape(len(WIDTHS) * FILTERS)) * np.where(np.arange(len(WIDTHS) * FILTERS) % 4, 1, -1),
            "bias": np.array([-1.0], np.float32),
        }
        self.params["embedding"][1:] = shape(len(order), EMBEDDING) * 0.05
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.params.items()}
        step = 0
        for epoch in range(epochs):
            shuffled = self.random.permutation(len(rows))
            for at in range(0, len(rows), batch):
                step += 1
                chosen = shuffled[at:at + batch]
                gradient = self._gradient([rows[i] for i in chosen], labels[chosen], weight[chosen])
                for name, value in gradient.items():
                    first, second = moments[name]
                    first += 0.1 * (value - first)
                    second += 0.01 * (value ** 2 - second)
                    self.params[name] -= 0.01 * (first / (1 - 0.9 ** step)) / (
                        np.sqrt(second / (1 - 0.99 ** step)) + 1e-4)
                self.params["embedding"][0] = 0

    def _responses(self, rows: np.ndarray) -> np.ndarray:
        """Filter outputs at every word; a filter that would reach past the text sees zeros."""
        part = self.params["embedding"][rows].sum(axis=1) @ self.params["filters"]
        out = np.empty((len(rows), len(WIDTHS) * FILTERS), np.float32)
        column = 0
        for i, width in enumerate(WIDTHS):
            into = out[:, i * FILTERS:(i + 1) * FILTERS]
            into[:] = part[:, column:column + FILTERS]
            for offset in range(1, width):
                column += FILTERS
                into[:-offset] += part[offset:, column:column + FILTERS]
            column += FILTERS
        return out

    def _gradient(self, rows: list[np.ndarray], labels: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        p, count = self.params, len(WIDTHS) * FILTERS
        gap = np.zeros((max(WIDTHS), 3), np.int32)
        flat = np.concatenate([x for r in rows for x in (r, gap)])
        starts = np.cumsum([0] + [len(r) + len(gap) for r in rows])
        responses = self._responses(flat)
        best = np.stack([s + responses[s:e].argmax(axis=0) for s, e in zip(starts, starts[1:])])
        pooled = np.maximum(responses[best, np.arange(count)] + p["shift"], 0)
        score = 1 / (1 + np.exp(-(pooled @ p["out"] + p["bias"][0])))
        error = ((score - labels) * weight / len(rows)).astype(np.float32)
        back = error[:, None] * p["out"] * (pooled > 0)
        gradient = {"out": pooled.T @ error + 1e-4 * p["out"], "bias": np.array([error.sum()], np.float32),
                    "shift": back.sum(axis=0), "filters": 1e-4 * p["filters"],
                    "embedding": 1e-5 * p["embedding"]}
        column = 0
        for i, width in enumerate(WIDTHS):
            own = slice(i * FILTERS, (i + 1) * FILTERS)
            for offset in range(width):
                at = np.minimum(best[:, own] + offset, len(flat) - 1)
                words = flat[at]
                vectors = p["embedding"][words].sum(axis=2)
                filters = slice(column, column + FILTERS)
                gradient["filters"][:, filters] += np.einsum("bfd,bf->df", vectors, back[:, own])
                spread = back[:, own][:, :, None] * p["filters"][:, filters].T[None]
                for piece in range(3):
                    np.add.at(gradient["embedding"], words[:, :, piece].ravel(), spread.reshape(-1, EMBEDDING))
                column += FILTERS
        return gradient

    def logits(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Raw output and language number of each text; without known words the output is not a number.

        Long texts are pooled piece by piece, in bounded memory.
        """
        pooled = np.full((len(texts), len(WIDTHS) * FILTERS), -np.inf, np.float32)
        languages, known = np.zeros(len(texts), np.int64), np.zeros(len(texts), bool)
        held, owners, size = [], [], 0

        def flush() -> None:
            nonlocal held, owners, size
            if held:
                starts = np.cumsum([0] + [len(x) for x in held[:-1]])
                np.maximum.at(pooled, owners, np.maximum.reduceat(self._responses(np.concatenate(held)), starts))
            held, owners, size = [], [], 0

        gap = np.zeros((max(WIDTHS), 3), np.int32)
        for i, text in enumerate(texts):
            codes = word_codes(text)
            languages[i] = language_of(codes)
            rows = np.concatenate([self.table.find(codes), gap])
            known[i] = rows.any()
            for at in range(0, len(rows), WORDS_AT_ONCE):
                held.append(rows[at:at + WORDS_AT_ONCE + max(WIDTHS)])
                owners.append(i)
                size += len(held[-1])
                if size >= WORDS_AT_ONCE:
                    flush()
        flush()
        outputs = np.maximum(pooled + self.params["shift"], 0) @ self.params["out"] + self.params["bias"][0]
        return np.where(known, outputs, np.nan), languages

    def calibrate(self, histogram: pd.DataFrame, weights: dict[int, float], least: int = 20) -> None:
        """Set each language's cut where weighted errors on rows not fitted are fewest, midway in the gap.

        ``histogram`` is that of :func:`score_histogram`, ``weights`` has the weight of a row of each class.
        A language with fewer than ``least`` rows of either class takes the cut of all languages together.
        """
        common = _best_cut(histogram, weights)
        for language in self.cuts:
            own = histogram[histogram["language"] == language]
            enough = min(own.loc[own["toxic"] == value, "n"].sum() for value in (0, 1)) >= least
            self.cuts[language] = _best_cut(own, weights) if enough else common

    def raw(self, text: str) -> Column:
        """Struct of ``output`` and ``language`` of the texts in a column, worked out where the rows lie."""
        @F.pandas_udf("output double, language int")
        def judged(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for batch in texts:
                outputs, languages = self.logits([None if pd.isna(t) else t for t in batch])
                yield pd.DataFrame({"output": outputs, "language": languages})

        return judged(F.col(text).cast("string"))

    def score(self, raw: str) -> Column:
        """Toxicity from 0 to 1 by a column of :meth:`raw`; 0.5 is the calibrated cut of the text's language."""
        cuts = F.array(*[F.lit(float(self.cuts[i])) for i in range(len(self.cuts))])
        above = F.col(f"{raw}.output") - F.get(cuts, F.col(f"{raw}.language"))
        return (F.when(F.isnan(f"{raw}.output") | F.col(f"{raw}.output").isNull(), F.lit(float(self.share)))
                .otherwise(1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), above))))))


def _document_counts(texts: list[str], at_once: int = 250) -> tuple[np.ndarray, np.ndarray]:
    """All codes of the texts and the number of texts with each, merged batch by batch to spare memory."""
    seen, documents = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for at in range(0, len(texts), at_once):
        new = np.concatenate([np.unique(word_codes(t)) for t in texts[at:at + at_once]])
        new, counts = np.unique(new, return_counts=True)
        merged, place = np.unique(np.concatenate([seen, new]), return_inverse=True)
        documents = np.bincount(place, np.concatenate([documents, counts]), len(merged)).astype(np.int64)
        seen = merged
    return seen, documents


def _best_cut(histogram: pd.DataFrame, weights: dict[int, float]) -> float:
    if not len(histogram):
        return 0.0
    counts = histogram.pivot_table("n", "step", "toxic", "sum", fill_value=0).reindex(columns=[0, 1], fill_value=0)
    value = counts.index.to_numpy() / STEPS
    missed = np.concatenate([[0], np.cumsum(weights[1] * counts[1].to_numpy())])
    passed = np.concatenate([[0], np.cumsum(weights[0] * counts[0].to_numpy())])
    errors = missed + passed[-1] - passed
    padded = np.concatenate([[value[0] - 2], value, [value[-1] + 2]])
    best = np.flatnonzero(errors <= errors.min() + 1e-9)
    widest = best[np.argmax(padded[best + 1] - padded[best])]
    return float((padded[widest] + padded[widest + 1]) / 2)


_LANGUAGES = [np.unique(word_codes(words)[:, 0]) for words in FUNCTION_WORDS.values()]
_FUNCTION_TABLE = CodeTable(np.concatenate(_LANGUAGES), 1 << 12)
_LANGUAGE_OF_ROW = np.concatenate([[0], *[np.full(len(x), i + 1) for i, x in enumerate(_LANGUAGES)]])


def language_of(codes: np.ndarray) -> int:
    """Number of the language whose function words are most frequent in the text, 0 if it has none."""
    hits = np.bincount(_LANGUAGE_OF_ROW[_FUNCTION_TABLE.find(codes[:, 0])], minlength=len(_LANGUAGES) + 1)
    return int(hits[1:].argmax()) + 1 if hits[1:].any() else 0


def train_toxicity_model(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS,
                         longest: int = TRAINING_CHARS) -> tuple[WordConvolution, DataFrame]:
    """Fit the classifier on labelled documents; also returns the raw output of every document.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are ignored).
    The filters are fitted on at most ``rows`` documents of each class, chosen by a
    hash of their id from four fifths of all. Then every document is judged
    once, whole and where it lies, and the outputs of labelled ones outside the
    fit set the thresholds: only they meet the labels, not the texts. Classes
    are weighted back to their true sizes there. Without labelled rows of both
    classes the model scores everything as clean.

    The outputs have ``doc_id`` and ``raw``, a column for :meth:`WordConvolution.score`.
    """
    marked = labels.where("toxic in (0, 1) and doc_id is not null").select(
        F.col("doc_id"), F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    sizes = dict(marked.groupBy("toxic").count().collect())
    spared = F.pmod(F.xxhash64("doc_id", F.lit("threshold")), F.lit(5)) == 0
    place = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = marked.where(~spared).withColumn("place", place).where(F.col("place") <= rows).drop("place")
    # At most `rows` ids of each class.
    sample = (documents.select("doc_id", "text").where(F.length("text") <= longest)
              .join(F.broadcast(chosen), "doc_id").orderBy("doc_id").collect())
    toxic = np.array([r.toxic for r in sample], np.float32)
    model = WordConvolution()
    total = {v: max((toxic == v).sum(), 1) for v in (0, 1)}
    balanced = np.array([len(toxic) / 2 / total[int(v)] for v in toxic], np.float32)
    model.fit([r.text for r in sample], toxic, np.sqrt(balanced))
    del sample
    outputs = stored(documents.select(F.col("doc_id").cast("long"), model.raw("text").alias("raw")), "toxicity")
    if len(sizes) < 2:
        model.cuts = dict.fromkeys(model.cuts, 30.0)
        return model, outputs
    model.share = min(sizes[1] / (sizes[0] + sizes[1]), 0.49)
    fitted = (documents.where(F.length("text") <= longest).select("doc_id")
              .join(F.broadcast(chosen.select("doc_id")), "doc_id").distinct())
    histogram = score_histogram(outputs.join(marked, "doc_id").join(F.broadcast(fitted), "doc_id", "left_anti"))
    scored = histogram.groupby("toxic")["n"].sum()
    model.calibrate(histogram, {v: sizes[v] / max(scored.get(v, 0), 1) for v in (0, 1)})
    return model, outputs


def score_histogram(judged: DataFrame) -> pd.DataFrame:
    """Number ``n`` of rows by ``language``, ``toxic`` and ``step``, the raw output in steps; its size is bounded.

    ``judged`` has ``raw`` and ``toxic``. Texts without known words say nothing about a threshold and don't count.
    """
    bounded = F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.col("raw.output")))
    return (judged.where(~F.isnan("raw.output"))
            .groupBy(F.col("raw.language").alias("language"), "toxic", F.rint(bounded * STEPS).cast("int").alias("step"))
            .agg(F.count("*").alias("n")).toPandas())


def score_toxicity(outputs: DataFrame, model: WordConvolution) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for every row of the model's ``outputs``.

    Null and empty texts and others without known words get the share of toxic
    documents among the labelled ones, 0.49 at most. Repeated rows get equal scores.
    """
    return outputs.select("doc_id", model.score("raw").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(documents: DataFrame, model: WordConvolution) -> DataFrame:
    """Documents that the model does not reject, with their columns unchanged.

    The text is judged beside the row, so repeated rows and null ids need no join.
    An empty table gives an empty one.
    """
    return (documents.select(F.struct("*").alias("row"), model.raw("text").alias("raw"))
            .where(model.score("raw") < 0.5).select("row.*"))
