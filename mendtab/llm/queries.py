"""Jobs over the tables of a text collection: each takes ``(spark, folder)`` and returns a DataFrame.

They run an operator over a whole table and turn its texts and spans into ids, counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mendtab.llm.byte_pairs import encode_texts
from mendtab.llm.chat import format_conversations, read_back
from mendtab.llm.collocations import best_collocations, find_collocations
from mendtab.llm.credentials import find_credentials
from mendtab.llm.language import identify_languages, train_on
from mendtab.llm.line_dedup import dedup_lines
from mendtab.llm.near_duplicates import group_near_duplicates
from mendtab.llm.packing import pack_documents
from mendtab.llm.quality_rules import judge_quality
from mendtab.llm.simhash import group_by_simhash
from mendtab.llm.url_rules import ListedRule, judge_urls
from mendtab.llm.whitening import fit_whitening, whiten_vectors
from mendtab.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _ranks(folder: str | None) -> str:
    """The vocabulary in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that 10 or more of them share, as line counts and a digest of what stays."""
    kept = dedup_lines(_table(spark, folder, "documents").select("doc_id", "text"), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80% of their word pairs; the smallest id of each group is kept."""
    groups = group_near_duplicates(_table(spark, folder, "documents"), shingle_words=2, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of all documents and whether quality rules learned from the labels keep them."""
    judged = judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def encode_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    return encode_texts(_table(spark, folder, "documents"), _ranks(tokenizers), digests=True)


def pack_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    return pack_documents(_table(spark, folder, "documents"), _ranks(tokenizers), window=1024)


def digest_conversations(conversations: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Formatted conversations as counts and digests of what their ids and loss masks hold."""
    path = scratch_path(conversations.sparkSession, "conversations")
    format_conversations(conversations, _ranks(tokenizers)).write.parquet(path)
    made = conversations.sparkSession.read.parquet(path)
    turns = F.array_join(F.zip_with("roles", "texts", lambda r, t: F.concat(r, F.lit("\n"), t, F.lit("\n"))), "")
    sizes = made.select("conv_id", F.length("text").cast("long").alias("formatted_chars"))
    held = read_back(made, _ranks(tokenizers)).select(
        "conv_id", F.size("roles").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"))
    return held.join(sizes.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")


def locate_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of credentials in all documents: those of fixed patterns, and all."""
    found = find_credentials(_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")

    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}")
              for k in ("assign", "access", "hex")]
    base = F.filter("spans", lambda s: s.kind != "format")
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


#: Hosts and paths whose pages are always taken or always left out.
LISTED_URLS = [ListedRule("allow", "org", "/"), ListedRule("block", "example.org", "/es/"),
               ListedRule("block", "example.org", "/en/1"), ListedRule("allow", "com", "/fr/"),
               ListedRule("block", "com", "/de/")]


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to take by their URL: by listed rules, else by rules mined from what those decide."""
    return judge_urls(_table(spark, folder, "pages").select("page_id", "url"), LISTED_URLS)


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a network trained on three quarters of the labelled ones.

    ``held_out`` marks the quarter that training never sees, so accuracy can be measured there.
    """
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train_on(docs.where(~held_out))
    return (identify_languages(docs, model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding along the first 8 whitened components, one row for each, with the share of variance of each."""
    vectors = _table(spark, folder, "embeddings")
    model = fit_whitening(vectors, components=8)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, "
                                         "identity_error double")
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    entries = whiten_vectors(vectors, model).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return entries.select(F.col("id").alias("vec_id"), (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                          F.col("deviation").try_cast("long").alias("deviation"), "whitened", shares[F.col("at")].alias("explained"),
                          F.lit(model.identity_error).alias("identity_error"))


def group_documents_by_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over runs of four words differ in at most 4 bits."""
    groups = group_by_simhash(_table(spark, folder, "documents"), shingle_words=4, most_bits=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def list_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in each language."""
    best = best_collocations(find_collocations(_table(spark, folder, "documents"), min_count=10), 2000)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
