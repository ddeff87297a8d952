"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, source_dir), where ``source_dir`` holds the tables ``documents`` and
``labels``, and returns a DataFrame. ``run`` writes each result to the shared checkpoint folder and hands
it to the next stage, so a lost executor never repeats an earlier stage. All but the last stage return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsmetrics.llm.chunk_dedup import cut_repeats
from opsmetrics.llm.mixing import mix_texts
from opsmetrics.llm.packing import pack_documents
from opsmetrics.llm.quality_rules import drop_rejected
from opsmetrics.llm.shingle_join import keep_one_of_each_group
from opsmetrics.sources.sinks import stored

#: Weights of the sources in code point order, repeating.
SOURCE_WEIGHTS = [5, 2, 1]
#: Words of the mix by words of the corpus.
MIX_SHARE = 1.5


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the decision list learned from the labels."""
    return drop_rejected(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return keep_one_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages that a document with a smaller id has too."""
    return cut_repeats(docs)


def source_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take half as many words again as there are, shared by source weight, so that light sources keep most of theirs."""
    return mix_texts(docs, SOURCE_WEIGHTS, share=MIX_SHARE)


def packed_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place every document in sequences of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir))
    return docs
