"""Ready-made jobs over a folder of tables: each takes the session and the
folder and applies one operator, with its default parameters, to a whole
table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcube.llm import (
    clusters,
    language,
    licenses,
    lm,
    mixing,
    neighbours,
    packing,
    quality,
    secrets,
    similar,
    warc,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document; the model has not seen the held-out
    fifth of them."""
    docs = table(spark, data_dir, "documents")
    model = quality.train(docs, table(spark, data_dir, "labels"))
    return (docs.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"),
                        quality.quality_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that links of 4-word shingles with a Jaccard
    similarity of 0.85 or more join."""
    return similar.similar_classes(table(spark, data_dir, "documents"), similar.Rule(size=4, percent=85))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of secrets in every document, with counts and a digest of those
    that the fixed patterns find."""
    docs = table(spark, data_dir, "documents")
    model = secrets.train(docs)
    found = docs.select("doc_id", secrets.secret_spans(model, F.col("text")).alias("found"))
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    fixed = F.filter("found", lambda s: s["kind"] != "model")
    of = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", of("assign"), of("access"), of("hex"),
                        F.sha2(told(fixed), 256).alias("base_sha256"), told(F.col("found")).alias("spans"),
                        of("model"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of sources takes from every document."""
    return mixing.mix(table(spark, data_dir, "documents"))


def vocabulary_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of 4,096 tokens."""
    return packing.pack(table(spark, data_dir, "documents"), vocabulary_file())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; the model has not seen the
    held-out quarter of them."""
    docs = table(spark, data_dir, "documents")
    model = language.train(docs)
    return (docs.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"),
                        language.language(model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document: counts, labels and how near the
    best one is to its wording."""
    found = (table(spark, data_dir, "documents")
             .select("doc_id", licenses.license_notices(F.col("text")).alias("found")).select("doc_id", "found.*"))
    base = F.filter("places", lambda p: p["base"])
    starts = F.transform(base, lambda p: p["first_word"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    return found.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(base).alias("base_labels"), labels(F.col("places")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("places", lambda p: p["likeness"])), F.lit(0.0)).alias("score"),
                        "places")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then read the archives and say how each was kept."""
    return warc.archived_pages(table(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows to every 20th id among all embeddings."""
    return neighbours.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of all embeddings, with a digest of each one's centroid."""
    found = clusters.vector_clusters(table(spark, data_dir, "embeddings"))
    told = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(told, 256).alias("centroid_sha256"))


def word_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a word model that has not seen
    the held-out tenth of them."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 10
    scores = lm.word_scores(table(spark, data_dir, "documents"), counted=F.coalesce(fold, F.lit(1)) != 0, tuning=fold == 5)
    return scores.withColumn("held_out", F.coalesce(fold == 0, F.lit(False))).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
