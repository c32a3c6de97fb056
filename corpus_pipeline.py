"""The training-corpus pipeline: judge, clean, de-duplicate and pack documents.

Each stage takes what the one before it kept.  All but the last return the columns of
``documents``; the last says where every token goes.

A stage that filters numbers its rows and judges them by that number, so rows without a
``doc_id`` and rows that share one are each judged for themselves.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.frames import saved
from isobar.llm.near_duplicates import near_duplicate_groups
from isobar.llm.packing import pack_documents
from isobar.llm.quality_classifier import score_quality, train_scorer
from isobar.llm.quality_rules import judge_by_weights, likelihood_weights
from isobar.llm.queries import END_ID, LIKELIHOOD_THRESHOLD, SEQUENCE_TOKENS, TOKENIZER, trusted_documents
from isobar.llm.tokens import tokenizer_definition
from isobar.sources.tables import read_table

NUMBER = "row_number_in_stage"


def sound_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    scorer = train_scorer(docs, read_table(spark, base, "labels"))
    rows = _numbered(docs)
    return _only(docs, rows, score_quality(_by_number(rows), scorer).where("kept"))


def clean_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality rules keep."""
    weights = likelihood_weights(docs, trusted_documents(read_table(spark, base, "labels")))
    rows = _numbered(docs)
    return _only(docs, rows, judge_by_weights(_by_number(rows), weights, LIKELIHOOD_THRESHOLD).where("kept"))


def distinct_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of every group that shares 80 % of its five-word shingles: that with the
    smallest ``doc_id``, or one without where none has any."""
    rows = _numbered(docs)
    groups = near_duplicate_groups(_by_number(rows), words=5, at_least=(80, 100))
    names = rows.select(F.col(rows.columns[-1]).alias("doc_id"), F.col("doc_id").alias("name"))
    order = F.struct(F.col("name").isNull().alias("unnamed"), "name", "doc_id")
    firsts = groups.join(names, "doc_id").groupBy("component_id").agg(F.min(order).alias("first"))
    return _only(docs, rows, firsts.select("first.doc_id"))


def packed_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Where every token of the documents goes in sequences of at most 1024 tokens."""
    return pack_documents(docs, tokenizer_definition(TOKENIZER), SEQUENCE_TOKENS, END_ID)


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for every row that stays the row's own, in a last column of an unused name.

    Rows read from Parquet are told apart by their file and their place in it, so their texts need
    not be written again.  Any other rows are written out first.
    """
    name = next(n for n in (NUMBER + "_" * i for i in range(len(docs.columns) + 1)) if n not in docs.columns)
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias(name + "file"), F.col("_metadata.row_index").alias(name))
    except AnalysisException:  # not a table of files
        return _numbered(saved(docs, "numbered"))
    # One row for each file.
    files = sorted(r[0] for r in placed.select(name + "file").distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(zip(files, range(len(files)))), f"`{name}file` string, `{name}first` long")
    return (placed.join(F.broadcast(numbers), name + "file")
            .select(*docs.columns, (F.shiftleft(F.col(name + "first"), 40) + F.col(name)).alias(name)))


def _by_number(rows: DataFrame) -> DataFrame:
    return rows.select(F.col(rows.columns[-1]).alias("doc_id"), "text")


def _only(docs: DataFrame, rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The columns of ``docs`` in those ``rows`` whose numbers are chosen."""
    name = rows.columns[-1]
    return rows.join(chosen.select(F.col("doc_id").alias(name)), name, "left_semi").select(*docs.columns)


STAGES = [
    ("quality classifier", sound_documents),
    ("quality rules", clean_documents),
    ("near duplicates", distinct_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages applied to the ``documents`` table below ``base``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
