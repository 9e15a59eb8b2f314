"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents, root), works on all rows it is given, and returns a
DataFrame; all but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.mixing import mixed_documents
from skyledger.llm.near_duplicates import without_near_duplicates
from skyledger.llm.packing import pack_documents
from skyledger.llm.quality import good_documents
from skyledger.llm.secrets import without_live_secrets
from skyledger.llm.storage import stored
from skyledger.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that don't look like labelled good text."""
    return good_documents(docs, read_table(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put asterisks in place of credentials that look in use."""
    return without_live_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack token ids into sequences of 2048."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each result written and read again."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
