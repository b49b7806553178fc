"""Turn a table of documents into packed training sequences.

Toxic documents go first, then lines that repeat earlier ones, then near copies;
personal data in what is left becomes pseudonyms, and the texts are packed. Every
stage reads what the one before it has written, so a run can be followed, and
taken up again, stage by stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.llm.line_dedup import drop_repeated_lines
from adlens.llm.near_dedup import drop_near_duplicates
from adlens.llm.packing import pack_documents
from adlens.llm.pseudonyms import pseudonymise
from adlens.llm.queries import pseudonym_secret, tokenizer_file
from adlens.llm.toxicity import drop_toxic, fit_toxicity
from adlens.session import ensure_checkpoint_dir, fresh_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the lexicon learned from ``labels`` scores as toxic."""
    ensure_checkpoint_dir(spark)
    return drop_toxic(docs, fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that match an earlier line; documents stay, if need be without text."""
    ensure_checkpoint_dir(spark)
    return drop_repeated_lines(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, which share 80 percent of their runs of five words."""
    ensure_checkpoint_dir(spark)
    return drop_near_duplicates(docs, percent=80)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    return pseudonymise(docs, pseudonym_secret(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and place them, as token ids, in sequences."""
    ensure_checkpoint_dir(spark)
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near dedup", remove_near_copies),
    ("pseudonyms", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the work folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
