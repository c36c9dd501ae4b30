"""From raw documents to packed training sequences: filter, deduplicate, mix and pack a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridwatch.llm.language import keep_known_languages
from gridwatch.llm.mixing import mix_documents
from gridwatch.llm.near_duplicates import keep_one_of_each_group
from gridwatch.llm.packing import pack_documents
from gridwatch.llm.quality import keep_good_documents
from gridwatch.llm.texts import read_corpus
from gridwatch.session import materialize

#: Name and function of every stage.  A function takes (spark, docs, folder) and returns what the next one reads; the
#: folder holds the corpus tables that classifiers learn from.
STAGES = [
    ("quality", keep_good_documents),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("mixing", mix_documents),
    ("packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written to the shared checkpoint folder and reread."""
    docs = read_corpus(spark, folder)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
