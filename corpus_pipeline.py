"""Turn raw documents into training data, one written table after another.

    from corpus_pipeline import run
    tokens = run(spark, "/data/corpus")        # a folder with documents.parquet and benchmark.parquet

Every stage works on all documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.llm.decontamination import drop_contaminated
from tillstar.llm.encoding import encode_texts, tokenizer_definition
from tillstar.llm.personal_data import redact
from tillstar.llm.quality import keep_good_documents
from tillstar.llm.scratch import written
from tillstar.llm.similar_sets import similar_documents


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of smallest id from each group that shares four fifths of its five-word shingles."""
    groups = similar_documents(docs, length=5, percent=80)
    return docs.join(groups.where("component_id < doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put placeholders in place of personal data and secrets."""
    return redact(docs)


def encoding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts, and decode them again for a look at what a model will see."""
    return encode_texts(docs, tokenizer_definition("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("personal data", personal_data),
    ("encoding", encoding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``; each stage's result is written and read again.

    Null and empty texts are too short to stay. Documents without an id are
    judged like others, but are nobody's near copy. Documents that share an id are
    judged on their own by every rule, and go together if one of them is a near copy.
    Without documents the result is empty.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder))
    return docs
