"""Prepare a document table for language-model training, stage by stage.

Every stage takes the documents its predecessor kept; all but the last return
the columns of ``documents``. The last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm import bpe, jobs, language, minhash, mixture, passages
from silverline.session import new_work_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language (no text or no letter); fill in a missing language.

    Where no document has a language to learn from, the missing ones become ``und``.
    """
    model = language.train(docs, F.lit(True))
    found = language.identify(docs.select(*COLUMNS), model)
    in_language = F.col("lang_pred") != language.UNKNOWN if model else F.col("text").rlike(r"\p{L}")
    return found.where(in_language).withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates (five-word shingles, similarity 0.8 or more).

    Repeated rows are one document. Documents without an id are told apart by their texts.
    """
    # Above all given ids, so that a document with an id stays rather than its copy without one.
    from_text = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64("text"), 2)
    key = F.coalesce(F.col("doc_id"), from_text)
    classes = minhash.near_duplicates(docs.select(key.alias("doc_id"), "text"), threshold=0.8, shingle=5)
    # Stored as a table, whose size Spark knows: ids that fit its broadcast limit leave the texts where they are.
    path = f"{new_work_dir(spark, 'kept')}/ids"
    classes.where("kept").groupBy(F.col("doc_id").alias("kept_id")).agg(F.count("*").alias("rows")).write.parquet(path)
    kept = spark.read.parquet(path)
    single = docs.join(kept.where("rows = 1"), key == F.col("kept_id")).select(*COLUMNS)
    if kept.where("rows > 1").isEmpty():
        return single
    repeated = docs.join(kept.where("rows > 1"), key == F.col("kept_id")).dropDuplicates(["kept_id", "text"])
    return single.unionByName(repeated.select(*COLUMNS))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 words that occur more than once; drop documents of which nothing is left."""
    cut = passages.remove_repeated_passages(docs, keep=("lang", "source"))
    return cut.where("n_words > n_removed").withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source to its target weight: documents may be left out or occur twice."""
    sizes = jobs.document_sizes(docs)
    copies = mixture.mix(sizes, mixture.targets(sizes)).where("copies > 0").select(F.col("doc_id").alias("taken_id"), "copies").distinct()
    taken = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("taken_id")))
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, as little-endian unsigned 32-bit integers."""
    return bpe.Tokenizer().encode(docs)


STAGES = [
    ("language identification", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixture", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing what each one keeps."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    work = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
