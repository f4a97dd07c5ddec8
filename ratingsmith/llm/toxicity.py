"""Score texts for toxicity with one language model per class.

Each class has a Kneser-Ney model of how its words are spelled, letter by
letter.  Both back off to the same counts of shared endings, so a spelling
that neither class knows well says nothing, while inflected forms of a known
insult still do.  A text's score weighs two length-normalised log-likelihood
ratios, of all its words and of its most telling few, by a logistic fit on
labelled texts that the models have not seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.llm.common import id_remainder, letter_words, read_corpus, text_of
from ratingsmith.session import work_dir

FOLDS, HELD_OUT, CALIBRATION = 4, 2, 3
SAMPLE = 2000  # labelled texts of each class that train the models, and as many to calibrate
VOCABULARY = 200_000  # most frequent words of those texts that the models learn
ORDER = 7
DISCOUNT = 0.75
TELLING = 3
THRESHOLD = 0.3
WORD_MEMORY = 200_000


def spellings(word: str) -> list[str]:
    """Each letter of a marked word with up to ``ORDER - 1`` letters before it."""
    marked = f"^{word}$"
    return [marked[max(0, i - ORDER + 1) : i + 1] for i in range(1, len(marked))]


class SpellingModels:
    """Log-likelihood ratios of words between two classes.

    With backoff counts shared, the backoff terms cancel for a spelling that
    neither class has; what stays is how much weight each gives to backing off.
    """

    def __init__(self, counts: Iterable[tuple[str, int, int]]) -> None:
        grams: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
        for word, *seen in counts:
            for gram in spellings(word):
                for k, n in enumerate(seen):
                    if n:
                        grams[k][gram] += n
        endings: Counter[str] = Counter()  # distinct longer spellings that end alike
        for gram in dict.fromkeys([*grams[0], *grams[1]]):
            while len(gram) > 1:
                known = gram[1:] in endings
                endings[gram[1:]] += 1
                if known:
                    break
                gram = gram[1:]
        shared = self._contexts(endings)
        contexts = [self._contexts(x) for x in grams]

        def backed_off(gram: str) -> float:
            if not gram:
                return 1 / 256
            total, kinds = shared.get(gram[:-1], (0, 0))
            if not total:
                return backed_off(gram[1:])
            kept = max(endings.get(gram, 0) - DISCOUNT, 0)
            return (kept + DISCOUNT * kinds * backed_off(gram[1:])) / total

        def likelihood(k: int, gram: str, rest: float) -> float:
            total, kinds = contexts[k].get(gram[:-1], (0, 0))
            return (max(grams[k][gram] - DISCOUNT, 0) + DISCOUNT * kinds * rest) / total if total else rest

        self.known: dict[str, float] = {}
        for gram in dict.fromkeys([*grams[0], *grams[1]]):
            rest = backed_off(gram[1:])
            self.known[gram] = log(likelihood(1, gram, rest) / likelihood(0, gram, rest))
        self.unknown: dict[str, float] = {}
        for before in dict.fromkeys([*contexts[0], *contexts[1]]):
            weights = [DISCOUNT * x[before][1] / x[before][0] if before in x else 1.0 for x in contexts]
            if abs(ratio := log(weights[1] / weights[0])) > 0.01:
                self.unknown[before] = ratio

    @staticmethod
    def _contexts(grams: Counter[str]) -> dict[str, tuple[int, int]]:
        found: dict[str, tuple[int, int]] = {}
        for gram, n in grams.items():
            total, kinds = found.get(gram[:-1], (0, 0))
            found[gram[:-1]] = total + n, kinds + 1
        return found

    def ratio(self, word: str) -> float:
        """log of how much likelier the second class spells this word."""
        known, unknown = self.known, self.unknown
        return sum(known[g] if g in known else unknown.get(g[:-1], 0.0) for g in spellings(word))


class _Ratios(dict):
    """Ratios of words met before, forgotten all at once when full."""

    def __init__(self, models: SpellingModels) -> None:
        super().__init__()
        self.models = models

    def __missing__(self, word: bytes) -> float:
        if len(self) >= WORD_MEMORY:
            self.clear()
        self[word] = value = self.models.ratio(word.decode("utf-8", "replace"))
        return value


def evidence(text: str, ratios: dict[bytes, float]) -> tuple[float, float]:
    """Mean ratio of all words, and of the ``TELLING`` highest; zeros without words."""
    found = np.fromiter(map(ratios.__getitem__, letter_words(text)), np.float64)
    if not len(found):
        return 0.0, 0.0
    top = np.partition(found, -TELLING)[-TELLING:] if len(found) > TELLING else found
    return float(found.mean()), float(top.sum() / TELLING)


def fit_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Intercept and weights of a logistic model, by Newton steps with a light penalty."""
    x = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag([1e-3, *[1e-2] * features.shape[1]])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + penalty @ weights
        weights = weights - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
    return weights


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """At most ``3 * SAMPLE`` labelled texts (text, toxic, calibrate), none held out.

    Ids are taken in the order of their hashes, so the sample is stable.
    Labels without a text, and null labels, are left out.
    """
    fold = id_remainder(F.col("doc_id"), FOLDS)
    known = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .where(fold != HELD_OUT)
        .withColumn("calibrate", fold == CALIBRATION)
    )
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    parts = [
        known.where("calibrate").orderBy(*order).limit(SAMPLE),
        known.where("not calibrate and toxic = 1").orderBy(*order).limit(SAMPLE),
        known.where("not calibrate and toxic <> 1").orderBy(*order).limit(SAMPLE),
    ]
    chosen = parts[0].unionByName(parts[1]).unionByName(parts[2])
    texts = docs.select("doc_id", text_of(docs).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic", "calibrate")


def count_words(sample: DataFrame) -> list[tuple[str, int, int]]:
    """The most frequent words of the training texts with their count in either class."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: tuple[Counter[bytes], Counter[bytes]] = (Counter(), Counter())
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                seen[toxic].update(letter_words(text.as_py()))
            every = list(seen[0] | seen[1])
            columns = [pa.array([x.decode("utf-8", "replace") for x in every], pa.string())]
            columns += [pa.array([x[word] for word in every], pa.int64()) for x in seen]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "ordinary", "toxic"])

    rows = (
        sample.where("not calibrate")
        .select("text", (F.col("toxic") == 1).cast("int"))
        .mapInArrow(count, "word string, ordinary bigint, toxic bigint")
        .groupBy("word")
        .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
        .orderBy(F.desc(F.col("ordinary") + F.col("toxic")), "word")
        .limit(VOCABULARY)
    )
    return [tuple(row) for row in rows.collect()]


def add_evidence(docs: DataFrame, models: SpellingModels, *keep: str) -> DataFrame:
    """``keep`` (long columns) with the two ratios of each row's ``text``."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios = _Ratios(models)
        for batch in batches:
            found = [evidence(text.as_py(), ratios) for text in batch.column(len(keep))]
            columns = [*batch.columns[: len(keep)], *(pa.array([x[k] for x in found], pa.float64()) for k in (0, 1))]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, "overall", "telling"])

    narrow = docs.select(*(F.col(x).cast("bigint").alias(x) for x in keep), text_of(docs).alias("text"))
    return narrow.mapInArrow(measure, "".join(f"{x} bigint, " for x in keep) + "overall double, telling double")


def score_toxicity(docs: DataFrame, labels: DataFrame, *keep: str) -> DataFrame:
    """One row per document: doc_id, held_out, score from 0 to 1, predicted 0 or 1.

    Takes ``doc_id`` and ``text``, and ``doc_id`` and ``toxic`` of the labels.
    A null text is empty; texts without words get the score of a text without
    evidence.  Without labels of both classes every score is the smoothed
    share of toxic labels.  Repeated rows are scored alike, each on its own.
    ``keep`` names further long columns of the documents to return.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "toxicity_sample")
    labelled_sample(docs, labels).write.parquet(path)
    sample = spark.read.parquet(path)
    models = SpellingModels(count_words(sample))
    seen = add_evidence(sample.where("calibrate"), models, "toxic").toPandas()
    toxic = (seen["toxic"] == 1).to_numpy(float)
    if 0 < toxic.sum() < len(toxic):
        bias, overall, telling = fit_weights(seen[["overall", "telling"]].to_numpy(), toxic).tolist()
    else:
        bias, overall, telling = log((toxic.sum() + 0.1) / (len(toxic) - toxic.sum() + 1)), 0.0, 0.0
    weighed = bias + overall * F.col("overall") + telling * F.col("telling")
    score = 1 / (1 + F.exp(-F.greatest(F.lit(-50.0), F.least(F.lit(50.0), weighed))))
    return (
        add_evidence(docs, models, "doc_id", *keep)
        .withColumn("score", score)
        .select(
            "doc_id",
            (id_remainder(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
            "score",
            (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
            "overall",
            "telling",
            *keep,
        )
    )


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, learning from the labels of the data folder."""
    return score_toxicity(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels"))
