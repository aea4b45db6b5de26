"""Round trips and hashes that need no Spark."""

import io
import os

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aurix.llm import byte_bpe, warc
from aurix.llm.simple8b import pack, unpack
from aurix.llm.text import WordHasher, covered, window_hashes
from aurix.llm.token_files import BLOCK, read_file, word_encoder, write_file

ODD_TEXTS = ["", " ", "a", "it's  DON'T\n\n x y \x1c z\u0085", "日本語 текст 🎉 ", "▁ <unk> <|endoftext|> <|ENDOFTEXT|>", "x" * 5000, "\n \n\n  q", "É é ́e 12ab ...", "end. end, end end; İ. ab2. ab). é! x.y. ..., don't? …. a…."]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 2**17), st.integers(0, 2**64 - 1)), max_size=300))
def test_simple8b_round_trip(values):
    values = np.array(values, np.uint64)
    assert (unpack(pack(values), len(values)) == values).all()


def test_token_file_round_trip():
    docs = [(7, np.arange(3)), (8, np.arange(0)), (9, np.arange(2 * BLOCK + 5) % 50_000), (12, np.ones(1, int))]
    out = io.BytesIO()
    assert write_file(out, docs) == (4, sum(len(ids) for _, ids in docs))
    back = [(one, n, np.concatenate([np.empty(0, np.uint64), *parts])) for one, n, parts in read_file(pa.BufferReader(out.getvalue()))]
    assert [(one, n) for one, n, _ in back] == [(one, len(ids)) for one, ids in docs]
    assert all((a == b).all() for (_, a), (_, _, b) in zip(docs, back))


def test_words_encode_as_the_tokenizer_does():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    found = word_encoder(path)(t.encode() for t in ODD_TEXTS)
    assert [ids.tolist() for ids in found] == [tokenizer.encode(t, add_special_tokens=False).ids for t in ODD_TEXTS]


def test_words_share_encodings(monkeypatch):
    given = []

    class Counted:
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def __getattr__(self, name):
            return getattr(self.tokenizer, name)

        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    monkeypatch.setattr("tokenizers.Tokenizer.from_file", lambda path: Counted(tokenizer), raising=False)
    # Made-up words for the test, with different ends.
    text = "lorem ipsum*** ipsum,### dolor$$$ dolor lorem) été. l'été|"
    (ids,) = word_encoder.__wrapped__(path)([text.encode()])
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert sorted(" ".join(given).split()) == sorted(["lorem", "ipsum", "dolor", "été", "l'été", "***", ",###", "$$$", ")", ".", "|"])
    assert len(given) == 8


def test_byte_bpe_equals_tiktoken():
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    ids = list(byte_bpe.encoder(byte_bpe.sentencepiece_model(tokens), tokens)(ODD_TEXTS))
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [expected.encode_ordinary(t) for t in ODD_TEXTS]
    assert list(map(byte_bpe.decoder(tokens), ids)) == [t.encode() for t in ODD_TEXTS]


def test_records_round_trip_and_damage_shows():
    pages = [(1, "http://a/\r\nX: y", b"<p>\r\n\r\n</p>" * 20_000, None), (2, None, b"", None), (3, "http://b", b"same", 2)]
    data = b"".join(warc.record(*page, "2024-01-01T00:00:00Z") for page in pages)
    fields, blocks = zip(*warc.read_records(io.BytesIO(data)))
    assert [f["warc-type"] for f in fields] == ["response", "response", "revisit"]
    assert blocks[0].partition(b"\r\n\r\n")[2] == pages[0][2] and fields[0]["warc-target-uri"] == "http://a/%0D%0AX:%20y"
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(data[:-9])))


def test_hashes_depend_on_words_alone():
    hasher = WordHasher()
    words = [b"a", b"bb", b"a", b"c" * 70_000, "é".encode()]
    for text in (b" ".join(words), b"\n\t".join([b"", *words, b""])):
        hashes = hasher(text)
        assert len(hashes) == 5 and hashes[0] == hashes[2] and len(set(hashes.tolist())) == 4
    assert len(hasher(b"")) == len(hasher(b" \v\f\r")) == 0
    many = hasher(b"x y z " * 40)
    assert (window_hashes(many, 50)[:-3] == window_hashes(many, 50)[3:]).all() and len(window_hashes(many, 121)) == 0
    assert covered(np.array([0, 4]), 2, 7).tolist() == [True, True, False, False, True, True, False]
