"""Small corpora made up for the tests: odd rows, and columns whose names clash with those the operators add."""

import random

SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, size bigint, `_row` string, "
    "component string, shard int, label string, key int"
)
WORDS = {
    "en": "the river stone walks under green light while old friends write letters about winter and summer".split(),
    "de": "der fluss geht über grüne steine während alte freunde briefe schreiben und warten im winter".split(),
}


def prose(seed: int, words: int = 120, lang: str = "en") -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[lang]) + draw.choice(["", "", "", ",", "."]) for _ in range(words))


def odd_texts() -> list[str | None]:
    long_text = prose(1, 30_000)
    return [
        None, "", " \t\n ", "word", "two  words", "é́ ñ 漢字 😀", "<|endoftext|> as text", "a\x00b \x00", prose(2), prose(2),
        prose(3, lang="de"), long_text, long_text + " end", "same same same " * 50, "### $$$ %%% " * 30,
        "line\nline\n\nother line\nline", prose(4) + "\n" + prose(5),
    ]


def documents(spark, texts=None):
    """One row per text, then a repeated row, rows with null ids, and null sources."""
    texts = odd_texts() if texts is None else texts
    rows = [
        (i, t, ["en", "de", None][i % 3], ["a", "b", None, "a", "a"][i % 5], None if t is None else len(t), 1, "x", "y", 2, "z", 3)
        for i, t in enumerate(texts)
    ]
    if rows:
        rows += [rows[-1], (None, *rows[-1][1:]), (None, None, *rows[-1][2:])]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def folder_with(spark, path, docs, labels=()) -> str:
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)
