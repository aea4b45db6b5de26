"""Token ids of a corpus in binary files.

A file holds the ids of a run of documents, in order of document id.  Its body is blocks
of ``BLOCK`` ids as Simple-8b words.  Its end holds the offset of each block in words,
each document's id and number of token ids, and then the three counts needed to find
these.  So any range of ids can be read and decoded a block at a time.
"""

import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurix.llm.scratch import filesystem, new_folder, written
from aurix.llm.simple8b import pack, unpack
from aurix.llm.text import record_batch, utf8

BLOCK = 1 << 16
#: Distinct words whose ids a task remembers, and bytes of text that it encodes at a time.
REMEMBERED, AT_ONCE = 1_200_000, 2_000_000
#: Words of letters that the tokenizer gets as one text.
JOINED = 64
#: What may end a word without changing how its letters are split.  Contractions begin with an
#: apostrophe, and special tokens end with ``>``.
_ENDS = b"!\"#$%&()*+,-./:;<=?@[\\]^_`{|}~"
_MAGIC, _TAIL = b"tokens8b", "<QQQ8s"


def write_file(stream, documents) -> tuple[int, int]:
    """Write ``(document id, token ids)`` pairs; return the numbers of both."""
    offsets, ids, sizes, held, n_held, words = [], [], [], [], 0, 0

    def flush(values: np.ndarray) -> int:
        packed = pack(values)
        stream.write(packed.astype("<u8").tobytes())
        offsets.append(words)
        return len(packed)

    for one, tokens in documents:
        ids.append(one)
        sizes.append(len(tokens))
        held.append(tokens)
        n_held += len(tokens)
        if n_held >= BLOCK:
            values = np.concatenate(held)
            full = n_held - n_held % BLOCK
            for i in range(0, full, BLOCK):
                words += flush(values[i : i + BLOCK])
            held, n_held = [values[full:].copy()], n_held - full
    if n_held:
        words += flush(np.concatenate(held))
    for values in (offsets, ids, sizes):
        stream.write(np.array(values, "<i8").tobytes())
    stream.write(struct.pack(_TAIL, words, len(offsets), len(ids), _MAGIC))
    return len(ids), sum(sizes)


def read_file(stream) -> Iterator[tuple[int, int, Iterator[np.ndarray]]]:
    """Each document's id, number of token ids, and these in parts, to be taken before the
    next document.  ``stream`` can seek."""
    end = stream.size() - struct.calcsize(_TAIL)
    stream.seek(end)
    words, n_blocks, n_docs, magic = struct.unpack(_TAIL, stream.read())
    if magic != _MAGIC:
        raise ValueError("not a token file")
    stream.seek(8 * words)
    offsets, ids, sizes = (np.frombuffer(stream.read(8 * n), "<i8") for n in (n_blocks, n_docs, n_docs))
    total, ends = int(sizes.sum()), [*offsets[1:], words]

    def blocks():
        for i, (a, b) in enumerate(zip(offsets, ends)):
            stream.seek(8 * int(a))
            yield unpack(np.frombuffer(stream.read(8 * int(b - a)), "<u8"), min(BLOCK, total - i * BLOCK))

    source, rest = blocks(), np.empty(0, np.uint64)

    def take(n: int):
        nonlocal rest
        while n:
            if not len(rest):
                rest = next(source)
            part, rest = rest[:n], rest[n:]
            n -= len(part)
            yield part

    for one, size in zip(ids.tolist(), sizes.tolist()):
        yield one, size, take(size)


def _without_end(word: bytes) -> bytes:
    """A word without the punctuation at its end, if the tokenizer splits there: after a letter.
    So a word is encoded once for all its ends."""
    stem = word.rstrip(_ENDS)
    if len(stem) == len(word) or stem[-1:].isalpha() or stem.decode("utf-8", "replace")[-1:].lower().isalpha():
        return stem
    return word


def _part_encoder(tokenizer):
    """A function from parts of words to pairs of each with its ids, as little-endian unsigned 32-bit
    integers.  Parts that are all letters share texts, as the tokenizer takes longer to start a
    text than to encode a word.  Their ids are told apart by the mark that ends a word's last token."""
    mark = getattr(tokenizer.model, "end_of_word_suffix", None)
    last = np.zeros(tokenizer.get_vocab_size(), bool)
    if mark:
        last[[i for token, i in tokenizer.get_vocab().items() if token.endswith(mark)]] = True

    def encoded(texts: list[str]) -> Iterator[np.ndarray]:
        return (np.array(found.ids, "<u4") for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def encode(parts: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
        letters, single = [], []
        for part in parts:
            text = part.decode("utf-8", "replace")
            (letters if mark and text.isalpha() else single).append((part, text))
        groups = [letters[i : i + JOINED] for i in range(0, len(letters), JOINED)]
        for group, ids in zip(groups, encoded([" ".join([text for _, text in group]) for group in groups])):
            ends = (4 * np.flatnonzero(last[ids]) + 4).tolist()
            if len(ends) != len(group):  # The tokenizer splits a word of these.
                single += group
                continue
            data = ids.tobytes()
            for (part, _), start, end in zip(group, [0, *ends], ends):
                yield part, data[start:end]
        for (part, _), ids in zip(single, encoded([text for _, text in single])):
            yield part, ids.tobytes()

    return encode


@cache
def word_encoder(tokenizer_path: str):
    """A function from texts to an array of ids for each, for a tokenizer that ignores case
    and white space, and joins nothing across the latter or between a letter and punctuation
    after it.  So each word is encoded once and
    then remembered, also for later tasks of the same worker process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    encode_parts = _part_encoder(Tokenizer.from_file(tokenizer_path))
    known: dict[bytes, bytes] = {}

    def encoded(texts: list[bytes]) -> Iterator[np.ndarray]:
        # Only special tokens, such as <|endoftext|>, tell capitals from small letters.
        split = [(text if b"<|" in text else text.lower()).split() for text in texts]
        here = set(chain.from_iterable(split))
        if len(known) > REMEMBERED:
            for word in known.keys() - here:
                del known[word]
        parts, ended = set(), []
        for word in here.difference(known):
            stem = _without_end(word)
            parts.add(stem)
            if len(stem) < len(word):
                end = word[len(stem) :]
                parts.add(end)
                ended.append((word, stem, end))
        known.update(encode_parts(parts.difference(known)))
        for word, stem, end in ended:
            known[word] = known[stem] + known[end]
        return (np.frombuffer(b"".join(map(known.__getitem__, words)), "<u4") for words in split)

    def encode(texts: Iterable[bytes]) -> Iterator[np.ndarray]:
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size >= AT_ONCE:
                yield from encoded(held)
                held, size = [], 0
        yield from encoded(held)

    return encode


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", root: str | None = None) -> DataFrame:
    """Encode every text, end each with ``end_id``, and write the ids to a new folder under
    ``root`` (by default the shared folder) in order of document id.

    Returns one row per file: ``path``, ``start`` (ids in the files before it), ``n_docs``
    and ``n_ids``.  A null text is empty.  Rows without a document id have no place in this order
    and stop the job; rows that share one are separate documents.
    ``tokenizer_path`` is a tokenizer file that the executors can read.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "token-ids", root)

    def write(batches):
        number = TaskContext.get().partitionId()
        encode = word_encoder(tokenizer_path)
        path = f"{folder}/part-{number:06d}.s8b"

        def documents():
            for batch in batches:
                for one, ids in zip(batch.column("id").to_pylist(), encode(utf8(batch.column("text")))):
                    yield one, np.append(ids, np.uint32(end_id))

        with written(path) as stream:
            counts = write_file(stream, documents())
        yield record_batch([(number, path, *counts)], pa.schema([("number", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

    one = F.coalesce(F.col(id_col).cast("long"), F.raise_error(F.lit("a document has no id")).cast("long"))
    rows = docs.select(one.alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    files = sorted(ordered.mapInArrow(write, "number int, path string, n_docs long, n_ids long").where("n_docs > 0").collect())
    starts = np.cumsum([0, *(f.n_ids for f in files)]).tolist()
    return spark.createDataFrame([(f.path, start, f.n_docs, f.n_ids) for f, start in zip(files, starts)], "path string, start long, n_docs long, n_ids long")


def read_token_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Per document of the files: ``id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers)."""
    schema = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def read(batches):
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                store, place = filesystem(path)
                with store.open_input_file(place) as stream:
                    out = []
                    for one, size, parts in read_file(stream):
                        crc = 0
                        for part in parts:
                            crc = zlib.crc32(part.astype("<u4").tobytes(), crc)
                        out.append((one, start, size, crc))
                        start += size
                        if len(out) == 10_000:
                            yield record_batch(out, schema)
                            out = []
                    yield record_batch(out, schema)

    spread = files.select("path", "start").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    return spread.mapInArrow(read, "id long, start long, n_tokens long, ids_crc32 long")
