"""Prepare a table of documents for training, stage by stage.

Each stage takes (spark, documents, tables folder) and returns the documents that it keeps, with their
columns; the last one adds what it makes of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.llm.decontaminate import drop_contaminated
from linkrank.llm.near_duplicates import drop_near_duplicates
from linkrank.llm.personal_data import personal_data, redact
from linkrank.llm.quality import ACCEPTED, score_documents, train_quality_model
from linkrank.llm.sentence_pieces import default_model, encode_pieces
from linkrank.llm.tables import read_table, unused_name
from linkrank.session import materialize


def accept_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality model accepts; it is trained on the labelled ones."""
    model = train_quality_model(docs, read_table(spark, tables, "labels"))
    own_score = unused_name(docs, "own_score")
    scored = score_documents(docs.withColumnsRenamed({"score": own_score}), model)
    return scored.filter(scored["score"] >= ACCEPTED).drop("score").withColumnsRenamed({own_score: "score"})


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def leave_out_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return drop_contaminated(docs, read_table(spark, tables, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redact(docs, personal_data(docs))


def to_pieces(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents with their token ids and the text that these decode to."""
    return encode_pieces(docs, default_model())


STAGES = [
    ("quality classifier", accept_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark passages", leave_out_benchmarks),
    ("personal data", hide_personal_data),
    ("sentence pieces", to_pieces),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written before the next begins."""
    docs = read_table(spark, tables, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables))
    return STAGES[-1][1](spark, docs, tables)
