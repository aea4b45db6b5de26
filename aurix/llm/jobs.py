"""Jobs over the tables of a data folder: each applies one operator to its whole table and
returns one row per document, vector or page."""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurix.llm.byte_bpe import decode_documents, encode_documents
from aurix.llm.centroids import cluster_vectors
from aurix.llm.filter_audit import audit_filters, text_filters
from aurix.llm.mixing import mix_sources
from aurix.llm.near_duplicates import near_duplicates
from aurix.llm.passages import kept_words, passage_starts
from aurix.llm.quality import score_quality
from aurix.llm.secrets import count_kind, find_secrets, spans_text
from aurix.llm.text import record_batch, utf8
from aurix.llm.token_files import read_token_files, write_token_files
from aurix.llm.toxicity import fit_toxicity
from aurix.llm.url_templates import judge_urls
from aurix.llm.vectors import near_vectors
from aurix.llm.warc import read_archives, write_archives
from aurix.sources.tables import read_table

#: Verdict, host and path of the rules for page addresses.
URL_RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/"))


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it is kept."""
    return score_quality(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2, percent=80)
    return found.drop("text_hash").withColumnsRenamed({"id": "doc_id", "component": "component_id"})


def document_token_files(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of all documents to binary files, and check them by reading
    them back: each document's place, length and checksum."""
    files = write_token_files(read_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json", tokenizers), end_id=1)
    return read_token_files(spark, files).withColumnRenamed("id", "doc_id")


def document_byte_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode all documents by byte-level BPE and decode them again; digests of both."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken", tokenizers)
    coded = decode_documents(encode_documents(read_table(spark, data_dir, "documents"), ranks), ranks)
    n = F.expr("octet_length(ids) div 4")
    return coded.select(F.col("id").alias("doc_id"), n.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def document_passages(spark: SparkSession, data_dir: str, width: int = 50) -> DataFrame:
    """How many words each document loses to passages that earlier documents have, and a
    digest of the rest."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())])

    def digests(batches):
        for batch in batches:
            out = []
            for one, text, marks in zip(batch.column("id").to_pylist(), utf8(batch.column("text")), batch.column("spots").to_pylist()):
                n, words = kept_words(text, marks, width)
                out.append((one, n, n - len(words), hashlib.sha256(b" ".join(words)).hexdigest()))
            yield record_batch(out, schema)

    docs = read_table(spark, data_dir, "documents")
    rows = docs.select(F.col("doc_id").alias("id"), "text")
    return rows.join(passage_starts(docs, width=width), "id", "left").mapInArrow(digests, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 5, 2 and 1 takes."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document, from labels outside the fifth that is held out."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    model = fit_toxicity(docs, labels.where(~_held_out("doc_id")))
    scored = model.score(docs.select("doc_id", "text")).select("row.doc_id", "score")
    return scored.select("doc_id", _held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _held_out(doc_id: str):
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, and check these by reading them back."""
    found = read_archives(spark, write_archives(read_table(spark, data_dir, "pages")))
    return found.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups among vectors of the same label with a cosine of at least 0.93."""
    found = near_vectors(read_table(spark, data_dir, "embeddings"), cosine=0.93)
    return found.withColumnsRenamed({"id": "vec_id", "component": "component_id"})


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by path template."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES).withColumnRenamed("id", "page_id")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document: how many of each form, where they are, and how many hold
    a value that few others have (live) or that is copied widely."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    counts = [count_kind("spans", kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(spans_text("spans", base_only=True), 256).alias("base_sha256"), spans_text("spans").alias("spans"), "n_live", "n_copied")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five text filters removes and costs in every order, by language."""
    return audit_filters(*text_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each vector among 16 centroids, and how tight clusters are."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")
