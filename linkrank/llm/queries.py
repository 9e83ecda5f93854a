"""The operators with production settings, each over a whole table.

Every query takes ``(spark, tables_dir)``; ``tables_dir`` has one
``<table>.parquet`` per table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.bpe import decode_bpe, encode_bpe
from linkrank.llm.exact_dedup import exact_duplicates
from linkrank.llm.fill_middle import fill_in_middle, restored_text
from linkrank.llm.html_extract import extract_main_text
from linkrank.llm.language_id import identify_languages, in_part, learn_languages
from linkrank.llm.neural_lm import score_documents
from linkrank.llm.ngram_join import ngram_join
from linkrank.llm.repetition import judge_texts
from linkrank.llm.secret_labels import labelled_findings
from linkrank.llm.secret_scan import candidates, common_words, judge_findings, learn_secrets
from linkrank.llm.source_mix import mix_sources
from linkrank.llm.topk_search import top_k, whole_weights
from linkrank.sources.tables import table
from linkrank.workspace import ScratchTable


def tokenizer_source(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file, by default from the folder ``TOKENIZER_DIR`` names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with nine tenths of their three-word shingles in common, as connected components."""
    return ngram_join(table(spark, tables_dir, "documents"), width=3, percent=90)


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in documents, judged by what three quarters of them teach."""
    documents = table(spark, tables_dir, "documents")
    found = ScratchTable(candidates(documents), "findings").rows
    dictionary = common_words(documents)
    forest = learn_secrets(labelled_findings(found.where(~in_part(F.col("doc_id"), 4, 2))), dictionary)
    return judge_findings(found, forest, dictionary)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, by a network that never saw the held-out quarter."""
    documents = table(spark, tables_dir, "documents")
    held_out = in_part(F.col("doc_id"), 4, 2)
    net = learn_languages(documents.where(~held_out))
    return identify_languages(documents.select("doc_id", held_out.alias("held_out"), "text"), net).drop("text")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", extract_main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with identical texts and the one of each that stays."""
    return exact_duplicates(table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one, by exact inner product."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", whole_weights(F.col("embedding")).alias("weights"))
    return top_k(vectors, F.col("vec_id") % 100 == 0, 10)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents a mix of two thirds of all words with flattened sources, languages and kinds of text takes."""
    return mix_sources(table(spark, tables_dir, "documents"), share=2 / 3)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Fingerprints of every document's token ids and of the text they decode to."""
    source = tokenizer_source(tokenizer_dir)
    encoded = table(spark, tables_dir, "documents").select("doc_id", encode_bpe(source)("text").alias("ids"))
    decoded = encoded.withColumn("decoded", decode_bpe(source)("ids"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def text_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log-probability, by a model that never saw the held-out tenth."""
    return score_documents(table(spark, tables_dir, "documents"), in_part(F.col("doc_id"), 10, 0))


def fill_in_middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document's fill-in-the-middle example and of the text made of it again."""
    examples = fill_in_middle(table(spark, tables_dir, "documents"))
    return examples.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality figures of every document, and whether it repeats itself too much to be kept."""
    return judge_texts(table(spark, tables_dir, "documents")).drop("repeats")
