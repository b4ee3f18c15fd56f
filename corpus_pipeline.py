"""Raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before kept and is written out
before the next begins, so a lost executor costs one stage's tasks at most:

    from corpus_pipeline import run
    run(spark, "/data/corpus")     # a folder with documents and labels
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcube.llm import mixing, packing, quality, secrets, similar
from tripcube.llm.queries import table, vocabulary_file
from tripcube.session import stored

QUALITY_THRESHOLD = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is under the threshold."""
    model = quality.train(docs, table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score(model, F.col("text")) >= QUALITY_THRESHOLD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every class of near copies
    (word 5-grams, similarity 0.8 or more), and that one once."""
    # Texts that share an id are told apart; those without one come last.
    key = F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"), F.xxhash64("text").alias("hash"))
    rows = docs.select(key.alias("key"), F.struct("*").alias("row"))
    classes = similar.similar_classes(rows.select("key", "row.text"), id_column="key")
    copies = classes.where("component_id != key").select("key")
    return rows.join(copies, "key", "left_anti").dropDuplicates(["key"]).select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in texts by a mask; ``n_chars``, if there, follows the new text."""
    model = secrets.train(docs)
    rows = docs.select(F.struct("*").alias("row"), secrets.without_secrets(model, F.col("text")).alias("text"))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.when(F.col("text") != F.col("row.text"), length).otherwise(F.col("row.n_chars")))
    return rows.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack into sequences; one row per piece, with its ids."""
    return packing.pack(docs, vocabulary_file(), keep_ids=True)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("secret scan", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
