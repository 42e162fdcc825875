"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, base) and works on the documents that the one before kept.
Between stages the documents are written as Parquet below the shared folder and read
again, so that a lost executor costs no earlier stage.

Null texts count as empty ones and repeated rows as documents of their own, if a stage
doesn't say otherwise.  Columns beyond the usual ones are kept whatever their names are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm import bpe, decontaminate, line_dedup, near_duplicates, toxicity
from riskweave.llm.frames import read_table
from riskweave.session import run_dir


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in one, apart from names that operators use."""
    return docs.select("doc_id", "text", F.struct(*(F.col(c) for c in docs.columns if c not in ("doc_id", "text"))).alias("others"))


def _unpacked(packed: DataFrame, columns: list[str]) -> DataFrame:
    """``packed`` documents with their own ``columns`` again."""
    return packed.select(*(F.col(c) if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in columns))


def remove_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that score below the toxicity cutoff; empty texts do."""
    model = toxicity.train(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
    return _unpacked(toxicity.score(_packed(docs), model).where(F.col("score") < toxicity.CUTOFF), docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those with nothing else go.

    Texts that were empty before stay.  Rows with the same id and text are one document here
    and change alike.
    """
    edited = line_dedup.remove_repeated_passages(_packed(docs))
    kept = edited.where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return _unpacked(kept, docs.columns).withColumn("n_chars", n_chars)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each class of near duplicates: the one with the smallest id.

    Empty texts have no near duplicates.  Of repeated rows one stays.
    """
    return _unpacked(near_duplicates.keep_first_of_each_class(_packed(docs)), docs.columns)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    found = decontaminate.find_benchmark_text(_packed(docs), read_table(spark, base, "benchmark"))
    return _unpacked(found.where("n_hit = 0"), docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents' token ids, with their number; none for an empty text."""
    encoded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), bpe.read_ranks())
    n_tokens = (F.octet_length("token_ids") / 4).cast("long")
    return encoded.select("doc_id", "lang", "source", n_tokens.alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_passages),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents below ``base``."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, base, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
