"""From raw documents to token ids: the steps of preparing a training corpus.

Each stage works on all that its predecessor kept; its result is written as
Parquet in the shared folder and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.bpe import encode_and_restore
from linkrank.llm.exact_dedup import exact_duplicates
from linkrank.llm.language_id import identify_languages, learn_languages
from linkrank.llm.ngram_join import ngram_join
from linkrank.llm.queries import tokenizer_source
from linkrank.llm.source_mix import chosen_documents
from linkrank.sources.tables import table
from linkrank.workspace import scratch_path

LETTER = r"\p{L}"


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language at all, and fill in missing languages.

    A text without any letter is in no language.  Where no document has a
    language to learn from, missing ones stay missing.
    """
    net = learn_languages(docs)
    lettered = docs.where(F.col("text").rlike(LETTER))
    if not net.languages:
        return lettered
    # a condition on predictions would make Spark predict twice, and texts with letters all have one
    named = identify_languages(lettered.select(F.struct("*").alias("document"), "text"), net)
    lang = F.coalesce("document.lang", "lang_pred").alias("lang")
    return named.select(*(lang if c == "lang" else F.col("document")[c].alias(c) for c in docs.columns))


def one_of_each_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text, that with the greatest id.

    A null text counts as empty.  Rows that repeat both id and text stay or go
    together, and those without an id stay only where no copy has one.
    """
    dropped = exact_duplicates(docs).where("not kept").select(F.col("doc_id").alias("id"), F.col("text_sha256").alias("digest")).distinct()
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    rows = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("own_id"), digest.alias("own_digest"))
    same = F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_digest") == F.col("digest"))
    return rows.join(dropped, same, "left_anti").select("document.*")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (five words, four fifths in common), that with the least id.

    Rows that share an id stay or go together; those without one stay.
    """
    dropped = ngram_join(docs, width=5, percent=80).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def balanced_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep two thirds of all words, sampled so that large sources and languages weigh less.

    A missing source or language is one of its own.
    """
    return chosen_documents(docs, share=2 / 3)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text (null: none), and whether they decode to that text again."""
    encoded = docs.select("doc_id", "lang", "source", encode_and_restore(tokenizer_source())("text").alias("found"))
    return encoded.select("doc_id", "lang", "source", "found.token_ids", F.size("found.token_ids").cast("long").alias("n_tokens"), "found.restored")


STAGES = [
    ("language", known_language),
    ("exact copies", one_of_each_text),
    ("near copies", one_of_near_copies),
    ("source mix", balanced_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
