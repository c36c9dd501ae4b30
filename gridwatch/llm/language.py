"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A run of three letters is the product of its letters' vectors, each
turned by its place in the run; a text is the sum of its runs' vectors.  Texts of one language point in similar
directions, so a text's language is the one whose profile, the sum of known texts of it, has the highest cosine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridwatch.llm.texts import fold_of, keep_texts, map_texts, read_corpus

DIMENSIONS = 1024
#: Letters beyond this many share vectors; it covers the alphabets in the first code points one to one.
LETTER_VECTORS = 4096
SEED = 20
#: Hashed ids are counted in 2 to this power cells per language.
CELL_BITS = 12
#: Vectors of letter runs that are held at once.
RUN_VECTORS = 8192
#: Texts of each language that its profile is made of, at most.
PROFILE_TEXTS = 1000
UNKNOWN = "und"
#: Least cosine of a text that is in one of the known languages: twice what unrelated vectors of this size have by
#: chance.  Short texts of a known language lie not far above it, unknown scripts below.
NEAR_ENOUGH = 0.0625


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, and the unit vector of each as float32 bytes."""

    languages: tuple[str, ...]
    profiles: tuple[bytes, ...]


def _text_vectors():
    """A function from texts to the unit vectors of their sums, one row each; a text without letters gives zeros."""
    import numpy as np

    letters = np.random.default_rng(SEED).choice(np.array([-1, 1], np.int8), (LETTER_VECTORS, DIMENSIONS))
    letters[0] = np.abs(letters[1:2]) * np.where(np.arange(DIMENSIONS) % 2, 1, -1)  # white space and other signs
    turned = [np.roll(letters, places, axis=1) for places in (2, 1, 0)]

    def compute(texts):
        lowered = [(text or "").lower() for text in texts]
        joined = "".join(f" {text} " for text in lowered)
        found = [ord(char) for char in set(joined) if char.isalpha()]
        code = np.zeros(max(map(ord, joined)) + 1, np.int64)
        code[found] = np.arange(1, len(found) + 1)
        vector_of = np.array([0, *(1 + char % (LETTER_VECTORS - 1) for char in found)])
        chars = code[np.frombuffer(joined.encode("utf-32-le", "replace"), "<u4")]
        first, second, third = chars[:-2], chars[1:-1], chars[2:]
        # Texts meet at two signs in a row, and no run reaches across such a place; a run belongs to its middle's text.
        inside = ~(((first == 0) & (second == 0)) | ((second == 0) & (third == 0)))
        runs = ((first * (len(found) + 1) + second) * (len(found) + 1) + third)[inside]
        owner = np.repeat(np.arange(len(texts)), [len(text) + 2 for text in lowered])[1:-1][inside]
        # Runs are numbered as they appear, so a batch of run vectors concerns few texts if these share few runs.
        kinds, appears, kind = np.unique(runs, return_index=True, return_inverse=True)
        by_place = np.argsort(appears)
        number = np.empty_like(by_place)
        number[by_place] = np.arange(len(kinds))
        kinds, kind = kinds[by_place], number[kind]
        order = np.argsort(kind, kind="stable")
        kind, text_of = kind[order], owner[order]
        size = len(found) + 1
        parts = (kinds // size // size, kinds // size % size, kinds % size)
        sums = np.zeros((len(texts), DIMENSIONS), np.float32)
        for at in range(0, len(kinds), RUN_VECTORS):
            bound = np.ones((len(kinds[at : at + RUN_VECTORS]), DIMENSIONS), np.int8)
            for vectors, part in zip(turned, parts, strict=True):
                bound *= vectors[vector_of[part[at : at + RUN_VECTORS]]]
            here = slice(*np.searchsorted(kind, [at, at + RUN_VECTORS]))
            concerned, row = np.unique(text_of[here], return_inverse=True)
            shape = len(concerned), len(bound)
            counts = np.bincount(row * shape[1] + kind[here] - at, minlength=shape[0] * shape[1]).reshape(shape)
            sums[concerned] += counts.astype(np.float32) @ bound.astype(np.float32)
        with_letter = ((first > 0) | (second > 0) | (third > 0))[inside]
        has_letter = np.bincount(owner, weights=with_letter, minlength=len(texts)) > 0
        lengths = np.linalg.norm(sums, axis=1)
        return np.where((has_letter & (lengths > 0))[:, None], sums / np.maximum(lengths, 1e-9)[:, None], 0)

    return compute


def train_language_model(docs: DataFrame, texts: int = PROFILE_TEXTS) -> LanguageModel:
    """Profiles from the columns text and lang; rows with a null in either teach nothing.

    Of each language the ``texts`` rows whose hashed id is smallest are used, so a rerun takes the same ones.
    """
    import numpy as np

    known = docs.select("doc_id", "lang", F.xxhash64(F.lit("language"), "doc_id").alias("_hash"))
    known = known.where("doc_id is not null and lang is not null").withColumn("_cell", F.shiftright("_hash", 64 - CELL_BITS))
    # Counts per cell of hashes tell which cells hold the smallest ones, so that only their rows need ranking.
    in_order = Window.partitionBy("lang").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = known.groupBy("lang", "_cell").count().withColumn("_before", F.coalesce(F.sum("count").over(in_order), F.lit(0)))
    known = known.join(cells.where(F.col("_before") < texts).select("lang", "_cell"), ["lang", "_cell"], "left_semi")
    by_hash = Window.partitionBy("lang").orderBy("_hash", "doc_id")
    sample = known.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= texts).select("doc_id", "lang")
    sample = sample.withColumnRenamed("lang", "language").distinct()

    def make():
        vectors = _text_vectors()
        return lambda texts: ((row.astype("<f4").tobytes(),) for row in vectors(texts))

    # At most ``texts`` ids of each language are sent to the tasks, and as many vectors of 4 KB come back, summed up.
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("language", "text")
    sums = _sum_vectors(map_texts(chosen, make, "vector binary"))
    totals: dict[str, np.ndarray] = {}
    for row in sums.toLocalIterator():
        totals[row.language] = totals.get(row.language, 0) + np.frombuffer(row.vector, "<f4")
    totals = {language: total for language, total in totals.items() if np.linalg.norm(total) > 0}
    languages = tuple(sorted(totals))
    return LanguageModel(
        languages, tuple((totals[x] / np.linalg.norm(totals[x])).astype("<f4").tobytes() for x in languages)
    )


def _sum_vectors(vectors: DataFrame) -> DataFrame:
    """One summed vector per language and task."""

    def run(batches):
        import numpy as np
        import pyarrow as pa

        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, vector in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                totals[language] = totals.get(language, 0) + np.frombuffer(vector, "<f4")
        yield pa.RecordBatch.from_arrays(
            [pa.array(totals, pa.string()), pa.array([v.astype("<f4").tobytes() for v in totals.values()], pa.binary())],
            ["language", "vector"],
        )

    return vectors.select("language", "vector").mapInArrow(run, "language string, vector binary")


def _nearest(model: LanguageModel):
    """A function giving the nearest language of each text and its cosine, 0 to 1."""
    import numpy as np

    vectors = _text_vectors()
    profiles = np.stack([np.frombuffer(x, "<f4") for x in model.profiles]) if model.profiles else None

    def compute(texts):
        found = vectors(texts)
        for row in found @ profiles.T if profiles is not None else found[:, :0]:
            if row.any():
                yield model.languages[int(row.argmax())], float(min(1.0, max(0.0, row.max())))
            else:
                yield UNKNOWN, 0.0

    return compute


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document (doc_id, text; other columns are ignored) its id, ``lang_pred`` and ``score``.

    The score is the cosine with the language's profile, 0 to 1.  Texts that are null or have no letter are ``und``
    with score 0.
    """
    return map_texts(docs.select("doc_id", "text"), lambda: _nearest(model), "lang_pred string, score double")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; one document in four is held out of the profiles, to measure them on."""
    docs = read_corpus(spark, folder)
    model = train_language_model(docs.where(fold_of(F.col("doc_id"), 4) != 2))
    held_out = F.coalesce(fold_of(F.col("doc_id"), 4) == 2, F.lit(False))
    return identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of ``docs`` whose text is in one of the languages that the folder's corpus is labelled with.

    A text without letters, or far from every language's profile, goes.  Columns stay as they are.
    """
    model = train_language_model(read_corpus(spark, folder))

    def make():
        nearest = _nearest(model)
        return lambda texts: (cosine >= NEAR_ENOUGH for _, cosine in nearest(texts))

    return keep_texts(docs, make)
