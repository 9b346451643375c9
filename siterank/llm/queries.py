"""The operators with production parameters, each over its whole table in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.tables import read_table
from . import (bitpack, exact_dedup, ngram_join, packing, passages, phrases, repeats, secrets, tokens, toxicity, trie_bpe,
               variants, vector_search, warc)

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_VOCABULARY = 49_408
END_ID = 2
SHARD_BYTES = 64 << 20
TOXIC_FROM = 0.7
SLIP = 97  # a word is misspelt on purpose in one of so many documents


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 4,096 tokens, with a checksum of each piece's ids."""
    docs = read_table(spark, data_dir, "documents")
    ids = tokens.encode_documents(docs, tokens.tokenizer_file(WORD_TOKENIZER), END_ID)
    # Placing a piece needs its length only, so checksums travel instead of ids.
    pieces = packing.cut_pieces(ids).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(pieces, packing.group_count(docs)).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials: counts by kind, all spans, and a digest of the known kinds' spans."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] < secrets.KINDS.index("random"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(secrets.span_text(known).cast("binary"), 256).alias("base_sha256"),
        secrets.span_text(F.col("spans")).alias("spans"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, by a model that has not seen the held-out fold's labels."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score(docs.select("doc_id", "text"), model).select(
        "doc_id", (toxicity.fold("doc_id") == 1).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a content-addressed archive and describe the records read back."""
    path = new_run_dir(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), path)
    return warc.read_archive(spark, path).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), "payload_digest", "record_type",
        "refers_to")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to bit-packed files and checksum the ids read back."""
    docs, path = read_table(spark, data_dir, "documents"), new_run_dir(spark, "tokens")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bitpack.write_token_files(docs, path, tokens.tokenizer_file(WORD_TOKENIZER), END_ID, WORD_VOCABULARY,
                              shards=max(1, -(-size // SHARD_BYTES)))
    return bitpack.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays, and how many copies there are."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level token ids of every document and the text decoded from them, as checksums."""
    path = tokens.tokenizer_file(BYTE_TOKENIZER)
    ids = trie_bpe.encode_texts(read_table(spark, data_dir, "documents"), path)
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(trie_bpe.decode_ids(F.col("ids"), path).cast("binary"), 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the smallest id of the group of similar texts that it belongs to."""
    return ngram_join.similar_documents(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_search.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without strings of 400 bytes that occur more than once."""
    cut = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def spelling_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every word of the corpus, the far more frequent word that it may be a misspelling of."""
    return variants.spelling_variants(variants.word_counts(read_table(spark, data_dir, "documents"), SLIP))


def fixed_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without runs of 50 words that an earlier document contains."""
    cut = passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
