"""The operators applied to whole tables of a folder.

Each function takes the session and the folder that holds `documents.parquet`,
`embeddings.parquet` and so on, and returns one row per item it judged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm import language, lattice, lines, minhash, mixing, packing, periodic, secrets, token_files, top_k, url_filter, vectors, whitening
from adtally.session import work_dir


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingles are at least 85 % alike."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return minhash.near_duplicates(docs, width=3, similarity=(17, 20))


def pack_document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 1,024 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", end_id=2)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token files and list what they hold."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    path = work_dir(spark, "token-files")
    token_files.write_token_files(docs, path, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", end_id=2)
    return token_files.read_token_files(spark, path)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and what it lost."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", F.length("text").alias("before"))
    cut = lines.drop_repeated_passages(docs)
    return cut.select("doc_id", (F.col("before") - F.length("text")).alias("removed_chars"), "text")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weight of every document for balanced sources, languages and topics, and a sample."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    topic = mixing.topic_of(F.col("text"))
    return mixing.mix_to_targets(
        docs.withColumn("topic", topic), {"source": F.col("source"), "lang": F.col("lang"), "topic": F.col("topic")}
    ).drop("text", "n_chars")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = language.learn_profiles(docs.where(~held_out), "lang")
    return language.identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), profiles).drop("text")


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a subword model of six sevenths of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = lattice.score_texts(docs, ~held_out, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9."""
    return vectors.near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    table = top_k.quantized(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "embedding", 64)
    return top_k.top_k_products(table, table.where(F.col("vec_id") % 20 == 0))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document; a source is an owner, and each document a repository of it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return secrets.find_secrets(docs, repository=F.col("doc_id"), owner=F.col("source"))


def repeating_stretches(docs: DataFrame) -> DataFrame:
    """What repeats itself in every text: the number of runs, the most repetitive one, and digests.

    `runs_sha256` is taken over a line `start,length,period` for each run and
    `collapsed_sha256` over the text without repeats.
    """
    found = periodic.periodic_runs(docs)
    # Shares of length to period are compared as products, so equal ones tie; the first run wins.
    more = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    most = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more(best, run), run).otherwise(best))
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("(1000 * most.length) div most.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform("runs", lambda run: F.concat(line(run), F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's first 32 uncorrelated components, a row for each."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet").where(vectors.usable(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(64.0) * x.cast("double")) + 1_000_000)
    white = whitening.whiten(table.select("vec_id", whole.alias("vector")), "vec_id", "vector", components=32)
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "own")
    return white.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "own.whitened", "own.explained", "identity_error"
    )


#: Sections of sites that are always or never taken.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def filtered_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to take each page, by rules and by the look of its address.

    The model learns from hosts that name an unwanted kind of site, against all others.
    """
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return url_filter.filter_urls(pages, URL_RULES, blocked=url_filter.names_unwanted_site(F.col("url")))
