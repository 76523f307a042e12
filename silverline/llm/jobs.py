"""Corpus jobs over the tables of one folder: each reads its table whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm import bpe, bytestrings, html, language, minhash, mixture, ngrams, passages, search, sharding, vectorgraph, vectors, vptree
from silverline.session import cut_lineage, checkpoint_root, read_table_file

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article of every page: page_id, url, text (empty if none) and its number of characters."""
    pages = read_table_file(spark, root, "pages")
    return html.extract_main_text(pages, keep=["url"]).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode the ids, and return the digests of both."""
    tokenizer = bpe.Tokenizer()
    decoded = tokenizer.decode(tokenizer.encode(read_table_file(spark, root, "documents")))
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the ids; the others are held out."""
    documents = read_table_file(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.train(documents, ~held_out)
    return language.identify(documents.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_sizes(documents: DataFrame) -> DataFrame:
    """doc_id, source and number of words of every document, stored."""
    checkpoint_root(documents.sparkSession)
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return cut_lineage(documents.select("doc_id", "source", words.alias("size")))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    sizes = document_sizes(read_table_file(spark, root, "documents"))
    mixed = mixture.mix(sizes, mixture.targets(sizes))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents to 24 shards of near equal bytes; equal texts stay together."""
    checkpoint_root(spark)
    text = F.coalesce("text", F.lit(""))
    rows = read_table_file(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("same_text")
    )
    shards = cut_lineage(sharding.assign_shards(cut_lineage(rows), "same_text", "size", 24))
    return sharding.number_slots(shards, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"), F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Class of near duplicates of every document: 3-word shingles, similarity 0.85 or more."""
    return minhash.near_duplicates(read_table_file(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Cut passages of 35 words that occur more than once; return counts and the digest of what is left."""
    cut = passages.remove_repeated_passages(read_table_file(spark, root, "documents"))
    kept = F.array_join(F.regexp_extract_all("text", F.lit(f"({WORD})")), " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce(kept, F.lit("")), 256).alias("kept_sha256"))


def documents_without_earlier_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Cut strings of 50 bytes that a document with a smaller id has; return counts and the digest of what is left."""
    cut = bytestrings.remove_repeated_bytes(read_table_file(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    usable = vectors.usable_vectors(read_table_file(spark, root, "embeddings"))
    return vptree.nearest_vectors(usable.where("id % 100 = 0"), usable)


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links at a cosine of 0.9 or more, and classes, of all embeddings; unusable ones link with nothing."""
    embeddings = read_table_file(spark, root, "embeddings")
    found = vectorgraph.near_duplicate_vectors(vectors.usable_vectors(embeddings))
    return (
        embeddings.select("vec_id")
        .join(found.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that rank highest for every benchmark item."""
    return search.search(read_table_file(spark, root, "benchmark"), read_table_file(spark, root, "documents"), top=20)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Trigram model score of every document, learned from six sevenths of the ids; the others are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = ngrams.score_texts(read_table_file(spark, root, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
