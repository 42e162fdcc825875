"""Corpus jobs over a folder of raw tables: one function per result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm import (
    bpe,
    chat_tree,
    decontaminate,
    filter_audit,
    licenses,
    line_dedup,
    near_duplicates,
    personal_data,
    quality_outliers,
    secrets,
    sharding,
    toxicity,
    vector_clusters,
)
from riskweave.llm.frames import read_table


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark_text(docs, read_table(spark, base, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the decoded text."""
    tokens = bpe.read_ranks()
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    coded = bpe.decode(bpe.encode(docs, tokens).drop("text"), tokens)
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Which documents pass the quality rules, with the statistics behind each verdict."""
    judged = quality_outliers.judge_documents(read_table(spark, base, "documents"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def training_shards(spark: SparkSession, base: str) -> DataFrame:
    """The shard and slot of every document, for shards of nearly equal bytes."""
    dealt = sharding.deal_into_shards(read_table(spark, base, "documents"))
    return dealt.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def license_findings(spark: SparkSession, base: str) -> DataFrame:
    """The licences that each document states."""
    return licenses.recognise_licenses(read_table(spark, base, "documents"))


def near_duplicate_classes(spark: SparkSession, base: str) -> DataFrame:
    """The class of near duplicates of each document, and its number of links."""
    return near_duplicates.link_near_duplicates(read_table(spark, base, "documents")).drop("node")


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of the credentials in each document."""
    found = secrets.find_secrets(read_table(spark, base, "documents"))
    count = lambda kind: F.size(F.filter("known", lambda span: span["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ","
    )
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed("known").cast("binary"), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("known", "random"))).alias("spans"),
    )


def unrepeated_texts(spark: SparkSession, base: str) -> DataFrame:
    """The documents without passages that an earlier document holds, and how many lines went."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_passages(docs).select("doc_id", "n_removed", "text")


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity score of every document, from a model fitted to three quarters of the labels."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = toxicity.train(docs, read_table(spark, base, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.CUTOFF).cast("int").alias("predicted"),
        "worst_word",
    )


def personal_spans(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of personal data in each document, and its text without them."""
    found = personal_data.remove_personal_data(read_table(spark, base, "documents"))
    kind = lambda span: F.get(F.array(*map(F.lit, personal_data.KINDS)), span["order"])
    count = lambda order: F.size(F.filter("identifiers", lambda span: span["order"] == order)).cast("long")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda span: F.concat_ws(":", kind(span), span["start"], span["end"])), ","
    )
    return found.select(
        "doc_id",
        *(count(order).alias(f"n_{name}") for order, name in enumerate(personal_data.IDENTIFIERS)),
        F.sha2(listed("identifiers").cast("binary"), 256).alias("base_sha256"),
        F.concat_ws(",", *(F.nullif(listed(spans), F.lit("")) for spans in ("identifiers", "terms"))).alias("spans"),
        "clean_text",
    )


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """What each quality filter removes, in every order of applying the filters, per language."""
    return filter_audit.audit_filters(read_table(spark, base, "documents"), read_table(spark, base, "labels"))


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """The cluster of every embedding, with its distance and the inertia of all clusters."""
    return vector_clusters.centroid_clusters(read_table(spark, base, "embeddings"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Turn counts and digests of conversations, read back from their packed token streams."""
    tokens = bpe.read_ranks()
    read = chat_tree.read_conversations(chat_tree.pack_conversations(turns, tokens), tokens)
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("trained_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
