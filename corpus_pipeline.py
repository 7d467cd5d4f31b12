"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder): it takes the documents that
the stage before it kept and returns those it keeps, with the same columns. The
last stage returns the pieces of the training sequences. `folder` holds the
tables `documents` and `labels`.

Documents need doc_id, text, lang and source; any other columns pass unchanged,
whatever their names. A null text counts as empty. Repeated rows are documents of
their own until near-duplicates are removed, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm import jobs
from airlens.llm.encoding import tokenizer_file
from airlens.llm.language import NO_LANGUAGE, language, learn
from airlens.llm.mixing import mix_sources
from airlens.llm.packing import pack_documents
from airlens.llm.simhash import keep_one_of_each
from airlens.llm.toxicity import toxicity
from airlens.sources.storage import new_run_folder

TOXIC_FROM = 0.5
# A text with fewer letter sequences of known languages than this is no usable prose; a mix of languages is.
LEAST_LANGUAGE_FIT = 1 / 3


def whole_row() -> Column:
    """All columns of a document as one, so that those a stage adds cannot clash with them."""
    return F.struct("*").alias("row")


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model of the labelled toxic ones does not find toxic."""
    model = jobs.toxicity_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity(F.col("text"), model) < TOXIC_FROM)


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents written in languages the model knows, be it one or many; a missing `lang` is filled in.

    Texts without letters and letters at random go. If no document tells its
    language, there is nothing to learn from and all stay.
    """
    model = learn(docs)
    if not model.languages:
        return docs
    found = docs.select(whole_row(), language(F.col("text"), model).alias("found"))
    kept = found.where((F.col("found.lang_pred") != NO_LANGUAGE) & (F.col("found.fit") >= LEAST_LANGUAGE_FIT))
    lang = F.coalesce("row.lang", "found.lang_pred")
    return kept.select(F.col("row").withField("lang", lang).alias("row")).select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: fingerprints of 3-word shingles, at most 3 bits apart."""
    return keep_one_of_each(docs.select(whole_row(), "doc_id", "text"), shingle=3, distance=3).select("row.*")


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for, up to twice."""
    mix = mix_sources(docs.select(whole_row(), "doc_id", "text", "source"))
    return mix.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of training sequences of 1024 ids."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("language", with_language),
    ("near_duplicates", without_near_duplicates),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`; each stage's result is stored and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{results}/{name}")
        docs = spark.read.parquet(f"{results}/{name}")
    return docs
