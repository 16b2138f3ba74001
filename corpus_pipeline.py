"""Prepare a documents table for training, as a chain of stored stages.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame; its result is stored
and read again before the next one. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignscope.llm.languages import fit_languages, name_languages
from campaignscope.llm.mixing import mix_sources
from campaignscope.llm.near_duplicates import link_near_duplicates
from campaignscope.llm.packing import pack_documents, tokenizer_path
from campaignscope.llm.personal_data import remove_personal_data
from campaignscope.llm.storage import Workspace


def _without(docs: DataFrame, dropped: DataFrame, job: str) -> DataFrame:
    """Documents whose id is not listed; Spark broadcasts a stored list that is small."""
    return docs.join(Workspace(docs.sparkSession, job).keep(dropped.select("doc_id").distinct()), "doc_id", "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language the classifier names with confidence.

    Null and empty texts have no language and go. Repeated rows are judged alike; rows without doc_id stay.
    """
    named = name_languages(docs, fit_languages(docs))
    return _without(docs, named.where("rejected"), "languages").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates.

    Rows that share a doc_id are one document, of which the first text by hash stays. Null and empty
    texts are copies of nothing else and stay, as do rows without doc_id.
    """
    kept = _without(docs, link_near_duplicates(docs).where("NOT kept AND doc_id <> component_id"), "copies")
    repeated = Workspace(spark, "repeated").keep(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept.select(docs.columns)
    one = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    rows = kept.select("doc_id", "text", F.struct(*docs.columns).alias("document"))
    several = rows.join(repeated, "doc_id", "left_semi").withColumn("place", F.row_number().over(one)).where("place = 1")
    return rows.join(repeated, "doc_id", "left_anti").select("document").union(several.select("document")).select("document.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in their text replaced. Null texts stay null, repeated rows stay repeated."""
    return remove_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them.

    A null source is a source of its own. Null and empty texts are taken once, as are rows without
    doc_id. Each of several rows with one doc_id is taken as often as the most wanted of them.
    """
    copies = Workspace(spark, "mixture").keep(mix_sources(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")))
    taken = docs.select("doc_id", F.struct(*docs.columns).alias("document")).join(copies, "doc_id", "left")
    times = F.coalesce("copies", F.lit(1)).cast("int")
    return taken.where(times > 0).select("document", F.explode(F.sequence(F.lit(1), times))).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences. A null text counts as empty, and repeated rows are packed each."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("personal data", hide_personal_data),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed sequences."""
    work = Workspace(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = work.keep(stage(spark, docs, sf_dir))
    return docs
