"""Jobs over a folder of tables: each takes (session, folder) and applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeframe.llm import (decontamination, exact_copies, html_text, infilling, language, lexicon, packing, quality_score,
                            ranked_search, similar_texts, token_files, tokens, url_rules, web_archive)
from lodgeframe.session import new_work_path
from lodgeframe.sources.tables import table_path

URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = html_text.extract_main_text(read(spark, folder, "pages"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archive back and report what each record holds."""
    path = new_work_path(spark, "archive")
    web_archive.write_archive(read(spark, folder, "pages"), path)
    return web_archive.read_archive(spark, path).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in training sequences of at most 2048 tokens, with a checksum per piece."""
    packed = packing.pack_documents(read(spark, folder, "documents"), tokens.tokenizer_path())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to token files and describe the documents read back from them."""
    path = new_work_path(spark, "token-files")
    token_files.write_token_files(read(spark, folder, "documents"), path, tokens.tokenizer_path())
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_texts.similar_groups(read(spark, folder, "documents"), shingle_words=3, percent=90)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from labels outside the held-out fifth."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read(spark, folder, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality_score.fit(docs, labels).score(docs)
    return scored.select("doc_id", held_out.alias("held_out"), "score", F.col("accepted").cast("int").alias("predicted"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_copies.exact_copies(read(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the address rules allow or block each page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read(spark, folder, "pages"), rules)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and where it lies."""
    return decontamination.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learned outside the held-out third."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit(docs.filter(~held_out))
    return model.predict(docs).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_for_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for filling in the middle, with checksums of the result and of the text restored from it."""
    moved = infilling.rearrange(read(spark, folder, "documents"))
    back = F.sha2(infilling.restored(F.col("output"), F.col("form")).cast("binary"), 256)
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", back.alias("restored_sha256"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with a lexicon of all documents' frequent words, decode it again and report checksums of both."""
    docs, vocabulary = read(spark, folder, "documents"), tokens.tokenizer_path()
    encoded = lexicon.encode_documents(docs, vocabulary, lexicon.build_lexicon(docs, vocabulary), decoded=True)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
