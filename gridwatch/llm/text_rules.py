"""Quality rules: counts over words and lines, and bands of the zstandard ratio.

Prose compresses to a narrow range of its size.  Text far below it repeats itself; text far above it is noise, such as
encoded data.  How far a text compresses depends on its length, so the limits do too.  Fixed chunks are checked as
well, because a long text can hide a repetitive or noisy part in a normal average.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from gridwatch.llm.texts import map_texts, read_corpus

LEVEL = 3
#: Least size in UTF-8 bytes, and the lowest and highest ratio of compressed size to size, from long to short texts.
#: From 256 bytes on the highest lies below base64, which has 0.75 in long texts, and above dense prose such as Chinese.
WHOLE_BANDS = (
    (65536, 0.22, 0.70),
    (8192, 0.26, 0.72),
    (1024, 0.30, 0.74),
    (512, 0.36, 0.78),
    (256, 0.36, 0.82),
    (128, 0.40, 1.05),
    (0, 0.0, float("inf")),  # the frame around a shorter text outweighs it, so nothing can be told
)
CHUNK_BYTES = 2048
CHUNK_BAND = (0.28, 0.72)  # base64 has 0.77, dense prose up to 0.66
#: A text fails if more than this part of its chunks lies outside the band.
MOST_BAD_CHUNKS = 0.2
SYMBOLS = b"#*$%&|<>"
LEAST_WORDS = 10
REPEAT_WINDOW = 5
#: Percentage of words in repeated windows above which a text fails.
MOST_REPEATED = 20

RULES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, ratio double, bad_chunks double"
)


def repeated_words(words: list[bytes]) -> int:
    """Words in windows of ``REPEAT_WINDOW`` words that occur at least twice in the text, the first one included."""
    import numpy as np

    if len(words) <= REPEAT_WINDOW:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate([[0], ends[: -REPEAT_WINDOW]]).tolist()
    windows = [joined[a:b] for a, b in zip(starts, (ends[REPEAT_WINDOW - 1 :] - 1).tolist(), strict=True)]
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    first = np.flatnonzero(np.fromiter((counts[window] > 1 for window in windows), bool, len(windows)))
    covered = np.zeros(len(words), bool)
    for place in range(REPEAT_WINDOW):
        covered[first + place] = True
    return int(covered.sum())


def _rules():
    import zstandard

    compressor = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, write_checksum=False)

    def check(text: str | None) -> tuple:
        data = (text or "").encode("utf-8", "surrogatepass")
        words = data.split()
        word_chars = len(text or "") - (len(data) - sum(map(len, words)))  # white space has one byte a character
        lines = [line for line in data.split(b"\n") if line and not line.isspace()]
        repeated = repeated_words(words)
        failed = len(words) < LEAST_WORDS or 100 * repeated > MOST_REPEATED * len(words)

        ratio = len(compressor.compress(data)) / len(data) if data else 0.0
        low, high = next((low, high) for least, low, high in WHOLE_BANDS if len(data) >= least)
        starts = list(range(0, len(data) - CHUNK_BYTES + 1, CHUNK_BYTES))
        if starts and len(data) % CHUNK_BYTES:
            starts.append(len(data) - CHUNK_BYTES)  # the end of the text, overlapping the chunk before
        sizes = [len(compressor.compress(data[at : at + CHUNK_BYTES])) / CHUNK_BYTES for at in starts]
        bad = sum(not CHUNK_BAND[0] <= size <= CHUNK_BAND[1] for size in sizes) / max(len(sizes), 1)
        kept = not failed and low <= ratio <= high and bad <= MOST_BAD_CHUNKS
        symbols = len(data) - len(data.translate(None, SYMBOLS))
        return len(words), word_chars, symbols, len(lines) - len(set(lines)), repeated, failed, kept, ratio, bad

    return lambda texts: map(check, texts)


def check_texts(docs: DataFrame) -> DataFrame:
    """Replace the column ``text`` by the counts and verdicts of ``RULES``; a null text counts as an empty one.

    ``kept`` is false for texts that fail a count (``base_failed``) or lie outside the compression bands.
    """
    return map_texts(docs, _rules, RULES)


def text_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The counts and verdicts of every document."""
    return check_texts(read_corpus(spark, folder).select("doc_id", "text"))
