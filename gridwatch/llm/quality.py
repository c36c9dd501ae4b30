"""Quality classifier: which of two zstandard dictionaries, of good or of bad text, compresses a text better.

A dictionary trained on text of one kind shortens text of that kind.  Each text is compressed in blocks with both
dictionaries; the difference of the compressed sizes, divided by the text's size, is high for good text, low for
junk, and near zero for text that compresses to nothing with either, such as one word repeated.  A logistic curve
fitted on other labelled rows turns the difference into a probability; because a short text has little to compress,
the curve also knows how short it is.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwatch.llm.texts import fold_of, keep_texts, map_texts, read_corpus

#: Labelled rows of either label that are used at most: half for the dictionaries, half for the curve.
TRAINING_ROWS = 6000
DICTIONARY_BYTES = 112_640
#: Texts are compressed in blocks of this size, so that the dictionary counts as much at a text's end as at its start.
BLOCK_BYTES = 4096
LEVEL = 3
#: A text of this size counts as half short.
SHORT_BYTES = 64
PENALTY = 1e-2
#: Least score of a text that is kept.
KEEP_FROM = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries, and the weights of difference, shortness and one in the logistic curve."""

    good: bytes
    bad: bytes
    curve: tuple[float, float, float] = (1.0, 0.0, 0.0)


def _blocks(data: bytes) -> list[bytes]:
    return [data[at : at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]


def _differences(model: QualityModel):
    """A function giving, per text, its difference and shortness.

    The difference is (size compressed with ``bad`` - size compressed with ``good``) / size; the shortness falls from 1
    for an empty text towards 0.  ``SHORT_BYTES`` more in the divisor keep one chance match from deciding a short text.
    """
    import zstandard

    def compressor(content: bytes):
        known = zstandard.ZstdCompressionDict(content)
        known.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(
            dict_data=known, level=LEVEL, write_content_size=False, write_dict_id=False, write_checksum=False
        )

    good, bad = compressor(model.good), compressor(model.bad)

    def compute(texts):
        for text in texts:
            data = (text or "").encode()
            gain = sum(len(bad.compress(block)) - len(good.compress(block)) for block in _blocks(data))
            yield gain / (len(data) + SHORT_BYTES), SHORT_BYTES / (len(data) + SHORT_BYTES)

    return compute


def train_dictionaries(good: list[str], bad: list[str]) -> QualityModel:
    """Dictionaries of the lines that only good or only bad texts have; lines of both kinds tell nothing."""
    import zstandard

    lines = {kind: {line for text in texts for line in text.split("\n")} for kind, texts in (("good", good), ("bad", bad))}
    shared = lines["good"] & lines["bad"]

    def dictionary(texts: list[str]) -> bytes:
        seen = set(shared)
        samples = []
        for text in texts:
            own = [line for line in text.split("\n") if line not in seen]
            seen.update(own)
            samples += _blocks("\n".join(own).encode())
        samples = [sample for sample in samples if len(sample) >= 8]
        try:
            return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
        except zstandard.ZstdError:  # too little text to train on: its end serves as the dictionary
            return b"".join(samples)[-DICTIONARY_BYTES:] or b"        "

    return QualityModel(dictionary(good), dictionary(bad))


def fit_curve(points: list[tuple[float, float, int]]) -> tuple[float, float, float]:
    """Weights of the logistic curve through (difference, shortness, label) points, by Newton's method.

    A small penalty keeps the weights finite when the labels separate perfectly or only one label occurs.
    """
    import numpy as np

    weights = np.zeros(3)
    if points:
        x, y = np.array([(10 * d, s, 1.0) for d, s, _ in points]), np.array([p[2] for p in points], float)
        for _ in range(100):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            curvature = x.T @ (x * (p * (1 - p))[:, None]) + PENALTY * np.eye(3)
            move = np.clip(np.linalg.solve(curvature, x.T @ (y - p) - PENALTY * weights), -2, 2)
            weights += move
            if abs(move).max() < 1e-6:
                break
    return float(10 * weights[0]), float(weights[1]), float(weights[2])


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit the classifier on at most ``rows`` labelled documents of either label.

    ``docs`` has doc_id and text, ``labels`` has doc_id and quality (1 good, 0 bad, null ignored).  The rows are those
    whose hashed id is smallest, so a rerun takes the same ones.
    """
    order = F.xxhash64(F.lit("quality"), "doc_id")
    known = labels.select("doc_id", "quality").where("doc_id is not null")
    sample = None
    for label in (0, 1):
        own = known.where(F.col("quality") == label).orderBy(order, "doc_id").limit(rows)
        sample = own if sample is None else sample.union(own)
    sample = sample.withColumn("part", F.pmod(order, F.lit(2)))
    # The sample holds at most 2 * rows ids, so it can be sent to every task.
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").where("text is not null")
    texts = labelled.where("part = 0").select("quality", "text").orderBy("doc_id").collect()
    model = train_dictionaries([r.text for r in texts if r.quality == 1], [r.text for r in texts if r.quality == 0])
    points = map_texts(
        labelled.where("part = 1").select("quality", "text"),
        lambda: _differences(model),
        "difference double, shortness double",
    ).collect()
    return QualityModel(model.good, model.bad, fit_curve([(r.difference, r.shortness, r.quality) for r in points]))


def _scores(model: QualityModel):
    """A function giving the probability, 0 to 1, that each text is good."""
    compute = _differences(model)
    by_difference, by_shortness, shift = model.curve

    def score(texts):
        for difference, shortness in compute(texts):
            at = by_difference * difference + by_shortness * shortness + shift
            yield 1 / (1 + math.exp(-max(-700.0, min(700.0, at))))

    return score


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Per document (doc_id, text; other columns are ignored) its id and ``score``, 0 to 1, higher for good text.

    Null and empty texts get the score that the curve has for a difference of 0.
    """

    def make():
        score = _scores(model)
        return lambda texts: ((value,) for value in score(texts))

    return map_texts(docs.select("doc_id", "text"), make, "score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; one label in five is held out of training, to measure the classifier on."""
    docs = read_corpus(spark, folder)
    labels = read_corpus(spark, folder, "labels").where(fold_of(F.col("doc_id"), 5) != 0)
    scored = score_quality(docs, train_quality_model(docs, labels))
    held_out = F.coalesce(fold_of(F.col("doc_id"), 5) == 0, F.lit(False))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted")
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of ``docs`` that the classifier, trained on the folder's labelled corpus, scores as good.

    Their columns stay as they are.
    """
    model = train_quality_model(read_corpus(spark, folder), read_corpus(spark, folder, "labels"))

    def make():
        score = _scores(model)
        return lambda texts: (value >= KEEP_FROM for value in score(texts))

    return keep_texts(docs, make)
