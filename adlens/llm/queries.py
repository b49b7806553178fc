"""The corpus operators applied to a folder of tables, with production parameters.

Each function takes a session and the folder holding ``documents.parquet``,
``labels.parquet`` and ``embeddings.parquet`` and returns a DataFrame over the
whole table.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.byte_bpe import round_trip
from adlens.llm.line_dedup import drop_repeated_lines
from adlens.llm.multi_index import approximate_neighbours
from adlens.llm.near_dedup import near_duplicates
from adlens.llm.packing import pack_documents
from adlens.llm.pseudonyms import pseudonymise
from adlens.llm.quality import fit_quality, score_quality
from adlens.llm.repeated_passages import remove_repeated
from adlens.llm.sentence_pieces import piece_round_trip
from adlens.llm.toxicity import fit_toxicity, score_toxicity
from adlens.llm.voronoi_join import top_k_inner_product
from adlens.session import ensure_checkpoint_dir

SECRET_CONF = "spark.adlens.pseudonym.secret"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_secret(spark: SparkSession) -> str:
    """The key of the pseudonyms, from the session's settings; a session without one draws its own at random."""
    if not spark.conf.get(SECRET_CONF, ""):
        spark.conf.set(SECRET_CONF, secrets.token_hex(32))
    return spark.conf.get(SECRET_CONF)


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens: where each piece lies, and a checksum of its ids."""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), keep_ids=False)


def unrepeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps after passages of 100 bytes that occur earlier are removed."""
    return remove_repeated(_table(spark, data_dir, "documents")).drop("kept")


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without lines that repeat an earlier line's words."""
    return drop_repeated_lines(_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of each document, and which document of it is kept."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for each document, learned from labels that leave a quarter of the ids out."""
    documents, held_out = _table(spark, data_dir, "documents"), _held_out(4, 2)
    model = fit_quality(documents, _table(spark, data_dir, "labels").filter(~held_out))
    scored = score_quality(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score").withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rows with the largest inner product for every fiftieth vector."""
    return top_k_inner_product(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def cosine_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five near rows by cosine for every fiftieth vector, from an index."""
    return approximate_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents with personal data replaced by pseudonyms of the same format."""
    return pseudonymise(_table(spark, data_dir, "documents"), pseudonym_secret(spark))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of each document, and digests of its ids and of what they decode to."""
    return round_trip(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from labels that leave a fifth of the ids out."""
    documents, held_out = _table(spark, data_dir, "documents"), _held_out(5, 0)
    model = fit_toxicity(documents, _table(spark, data_dir, "labels").filter(~held_out))
    scored = score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def piece_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece counts of each document, and digests of its ids and of what they decode to."""
    return piece_round_trip(_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
