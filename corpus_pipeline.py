"""From raw documents to token ids: a corpus in five stages.

Each stage takes the documents that the one before it kept.  ``run`` writes what a stage
returns to the shared folder and reads it again for the next, so a lost executor never
sets the pipeline back by more than one stage.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurix.llm.byte_bpe import encode_documents
from aurix.llm.mixing import mix_sources
from aurix.llm.near_duplicates import near_duplicates
from aurix.llm.passages import remove_repeated_passages
from aurix.llm.scratch import stored
from aurix.llm.toxicity import fit_toxicity
from aurix.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are more likely toxic than not."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return model.score(docs).where("score < 0.5").select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near-duplicates."""
    dropped = near_duplicates(docs).where("not kept").select(F.col("id").alias("_dropped_id"), F.col("text_hash").alias("_dropped_text"))
    return docs.join(dropped, (F.col("doc_id") == F.col("_dropped_id")) & (F.xxhash64("text") == F.col("_dropped_text")), "left_anti")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that a document with a smaller id has."""
    return remove_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for: a repeated document
    becomes as many rows."""
    copies = mix_sources(docs).where("copies > 0").select(F.col("id").alias("_mixed_id"), F.col("copies").alias("_mixed_copies")).dropDuplicates(["_mixed_id"])
    taken = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_mixed_id")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_mixed_copies"))).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids by byte-level BPE, packed as little-endian unsigned 32-bit integers."""
    ids = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return ids.select(F.col("id").alias("doc_id"), F.expr("octet_length(ids) div 4").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("source_mix", mixed),
    ("token_ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
