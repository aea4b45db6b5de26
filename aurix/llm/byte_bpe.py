"""Byte-level BPE with sentencepiece.

A rank file lists byte strings in the order in which they merge.  Here it becomes a
sentencepiece BPE model: each byte is written as one character, each byte string as a
piece whose score is its negative rank, and texts are not normalised.  The model then
merges the pair of lowest rank first, as the ranks ask.  A text is split into pre-tokens,
each encoded by itself; ids are decoded through the same mapping back to bytes.
"""

import base64
import codecs
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto

from aurix.llm.text import utf8

#: What the vocabularies this is made for split off: endings like 's, words and numbers and other runs with the space before them, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Where byte 0 lies among the characters that stand for bytes: a run of letters that no step treats specially.
_FIRST_BYTE = 0x100
_CHARACTERS = "".join(chr(_FIRST_BYTE + i) for i in range(256))
#: Distinct runs of text whose ids a task remembers, and characters that it encodes at a time.
_REMEMBERED, _AT_ONCE = 400_000, 1_000_000
#: White space in the sense of Unicode's White_Space property.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file (lines of a base64 string and its rank) by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def as_text(data: bytes) -> str:
    """One character for each byte."""
    return codecs.charmap_decode(data, "strict", _CHARACTERS)[0]


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised model whose piece ``i`` is token ``i``; one more piece, which no text
    yields, stands for unknown characters."""
    model = proto.ModelProto()
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(tokens) + 1
    model.trainer_spec.unk_id = len(tokens)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=as_text(token), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    return model.SerializeToString()


def encoder(model: bytes, tokens: list[bytes]) -> Callable[[Iterable[str]], Iterator[bytes]]:
    """A function from texts to their ids as little-endian unsigned 32-bit integers.

    No pre-token crosses from a run of other characters into white space, so runs, each
    with the space before it, are split and encoded once and then remembered.
    """
    import regex

    pre_tokens = regex.compile(PATTERN.replace(r"[^\s", rf"[^{_SPACE}").replace(r"\s", f"[{_SPACE}]").replace(r"\S", f"[^{_SPACE}]")).findall
    runs = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+").findall
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    whole = {token: [i] for i, token in enumerate(tokens)}
    known: dict[str, bytes] = {}

    def learn(new: list[str]) -> None:
        parts = [[part.encode() for part in pre_tokens(run)] for run in new]
        rest = list({part for run in parts for part in run if part not in whole})
        ids = dict(zip(rest, processor.encode([as_text(part) for part in rest], num_threads=1))) if rest else {}
        for run, split in zip(new, parts):
            known[run] = np.array([i for part in split for i in whole.get(part) or ids[part]], "<u4").tobytes()

    def encoded(texts: list[str]) -> Iterator[bytes]:
        split = [runs(text) for text in texts]
        if len(known) > _REMEMBERED:
            known.clear()
        learn(list({run for text in split for run in text if run not in known}))
        return (b"".join(map(known.__getitem__, text)) for text in split)

    def encode(texts: Iterable[str]) -> Iterator[bytes]:
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size >= _AT_ONCE:
                yield from encoded(held)
                held, size = [], 0
        yield from encoded(held)

    return encode


def decoder(tokens: list[bytes]) -> Callable[[bytes], bytes]:
    """The inverse of ``encoder``."""
    return lambda ids: b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids)`` for every row; ``ids`` packs its token ids as little-endian unsigned
    32-bit integers.  A null text has none.  The rank file is read where the job is
    submitted and goes to the tasks as a broadcast."""
    tokens = read_ranks(ranks_path)
    shared = docs.sparkSession.sparkContext.broadcast((sentencepiece_model(tokens), tokens))

    def encode(batches):
        ids_of = encoder(*shared.value)
        for batch in batches:
            ids = ids_of(text.decode("utf-8", "replace") for text in utf8(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(list(ids), pa.binary())], ["id", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(encode, "id long, ids binary")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``(id, ids, text)`` for rows of ``encode_documents``; ``text`` is binary UTF-8."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def decode(batches):
        text_of = decoder(shared.value)
        for batch in batches:
            texts = pa.array([text_of(ids) for ids in batch.column("ids").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("ids"), texts], ["id", "ids", "text"])

    return encoded.select("id", "ids").mapInArrow(decode, "id long, ids binary, text binary")
