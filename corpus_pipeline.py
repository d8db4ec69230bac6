"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the documents that the one before it kept, as a table on shared
storage, so a run that loses executors goes on from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webtables.llm.byte_bpe import public_vocabulary, tokenize_documents
from webtables.llm.decontaminate import drop_contaminated
from webtables.llm.exact_dedup import drop_copies
from webtables.llm.inputs import read, stored
from webtables.llm.language_id import drop_unknown_languages
from webtables.llm.ngram_jaccard import drop_near_duplicates

#: Shorter benchmark items, such as the answer "yes", are in many documents by chance and drop none.
LEAST_ITEM_WORDS = 8


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled documents are in."""
    return drop_unknown_languages(docs)


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    return drop_copies(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return drop_near_duplicates(docs, n=5, percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark stored in `sf_dir`.

    Only items of at least LEAST_ITEM_WORDS words count.
    """
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"), least=LEAST_ITEM_WORDS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids."""
    return tokenize_documents(docs, public_vocabulary())


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", keep_distinct_texts),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", keep_uncontaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents stored in `sf_dir`."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
