"""Jobs over a folder of tables: `documents`, `labels` and `embeddings` as Parquet.

Each job is `job(spark, folder)`, applies one operator to the whole table and
returns one small row per document, piece or vector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm import alignment, language, lattice, mixing, notices, packing, personal, search, simhash, token_files, toxicity, vectors
from airlens.llm.encoding import tokenizer_file
from airlens.sources.storage import new_run_folder


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Store all documents as token ids and read them back: doc_id, start, n_tokens, ids_crc32."""
    path = new_run_folder(spark, "tokens")
    token_files.write_tokens(documents(spark, folder), path, tokenizer_file("word_bpe_49k.json"))
    return token_files.with_checksum(token_files.read_tokens(spark, path))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 ids: one row per piece with its place and checksum."""
    pieces = packing.pack_documents(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times all words takes: doc_id, size, source_size, target, taken."""
    mixed = mixing.mix_sources(documents(spark, folder))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken)


def fold(doc_id: str, folds: int) -> Column:
    """The fold a document belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from four of five folds: doc_id, held_out, score, predicted."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold("doc_id", 5) != 0)
    model = toxicity_model(docs.where(fold("doc_id", 5) != 0), labels)
    return docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("score")).select(
        "doc_id",
        F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model of the documents marked toxic in `labels` against all of `docs`."""
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    marked = toxicity.drawn(docs, labels.where("toxic = 1"), toxicity.TOXIC_ROWS)
    return toxicity.learn(marked, docs, prior)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents, learned from three of four folds: doc_id, held_out, lang_pred, score."""
    docs = documents(spark, folder)
    model = language.learn(docs.where(fold("doc_id", 4) != 2))
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out")
    found = docs.select("doc_id", language.language(F.col("text"), model).alias("found"))
    return found.select("doc_id", held_out, "found.lang_pred", "found.score")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of all documents: exact base phrases counted and placed, and all labels found."""

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda n: n["label"]))), ",")

    exact = [F.struct(F.lit(phrase).alias("phrase"), F.lit(0).cast("long").alias("errors")) for phrase, _ in notices.BASE]
    found = notices.find_notices(documents(spark, folder)).withColumn(
        "base",
        F.filter("notices", lambda n: F.array_contains(F.array(*exact), F.struct(n["phrase"], n["errors"]))),
    )
    return found.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda n: n["word"])).alias("first_word"),
        F.array_max(F.transform("base", lambda n: n["word"])).alias("last_word"),
        labels(F.col("base")).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["likeness"])), F.lit(0.0)).alias("score"),
    )


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings of equal labels: vec_id, n_links, component_id, kept."""
    return vectors.near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of all documents and their near-duplicate groups: doc_id, fingerprint, component_id."""
    found = simhash.near_duplicates(documents(spark, folder), shingle=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Word and subword model scores of all documents, learned from four of five folds."""
    scores = lattice.score_documents(
        documents(spark, folder), fold("doc_id", 5) != 1, tokenizer_file("piece_bpe_32k.model")
    )
    held_out = F.coalesce(fold("doc_id", 5) == 1, F.lit(False)).alias("held_out")
    return scores.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of two tokenizers that cover the same text, for all documents, and how usual their links are."""
    path = new_run_folder(spark, "aligned_tokens")
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    alignment.align_documents(documents(spark, folder), *files).write.parquet(f"{path}/documents")
    aligned = spark.read.parquet(f"{path}/documents")
    alignment.pair_counts(aligned).write.parquet(f"{path}/pairs")
    return alignment.with_counts(aligned, spark.read.parquet(f"{path}/pairs"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Index all documents and rank the 20 best for each text of `benchmark`: item_id, rank, doc_id, score."""
    path = new_run_folder(spark, "search_index")
    search.build_index(documents(spark, folder)).write.parquet(path)
    return search.search(spark.read.parquet(path), spark.read.parquet(f"{folder}/benchmark.parquet"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: exact finds counted by kind and hashed, and all spans as text."""
    docs = documents(spark, folder)

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = personal.find_personal(docs, personal.learn(docs)).withColumn("exact", F.filter("spans", lambda s: s["exact"]))
    digest = F.sha2(written(F.col("exact")), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, personal.KINDS), digest, written(F.col("spans")).alias("spans"))
