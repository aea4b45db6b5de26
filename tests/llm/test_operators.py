"""Operators against brute force on small made-up documents, with odd rows among them."""

import random
from collections import Counter
from math import comb
from urllib.parse import urlsplit

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aurix.llm import quality, vectors
from aurix.llm.mixing import mix_sources
from aurix.llm.near_duplicates import MISS, least_matches, lost, near_duplicates
from aurix.llm.passages import remove_repeated_passages
from aurix.llm.quality import score_quality
from aurix.llm.toxicity import fit_toxicity
from aurix.llm.url_templates import judge_urls
from aurix.llm.vectors import near_vectors
from aurix.llm.warc import read_archives, write_archives

SCHEMA = "doc_id long, text string, lang string, source string, id int, spots string"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [[draw.choice(words) for _ in range(draw.randint(60, 160))] for _ in range(12)]
    docs = [" ".join(b) for b in base] + [" ".join(base[0])] * 3
    for i in range(20):
        copy = list(base[i % 4])
        for _ in range(draw.randint(1, 5)):
            copy[draw.randrange(len(copy))] = draw.choice(words)
        docs.append("\n".join(copy))
    docs += [" ".join(base[7][:55] + base[8][:60]), None, "", " \n", "one", "One", "rep " * 300]
    return {i * 3 + 1: t for i, t in enumerate(docs)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, 0, "x") for i, t in texts.items()], SCHEMA)


def _groups(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates(docs, texts, width):
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = _groups(sets, linked)
    found = {r.id: (r.n_shingles, r.component, r.kept) for r in near_duplicates(docs, shingle_words=width).collect()}
    assert found == {i: (len(s), expected[i], expected[i] == i) for i, s in sets.items()}


def test_an_id_with_several_texts_loses_none(spark):
    """Made-up texts; document 5 has three, of which others have copies."""
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcd")
    rows = [(3, a), (5, a + " end"), (5, b), (5, c), (5, c), (7, b), (8, c), (9, c + " end"), (6, d), (10, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    names = {hashed: text for text, hashed in docs.select("text", F.xxhash64("text")).collect()}
    found = sorted((r.id, names[r.text_hash], r.component) for r in near_duplicates(docs).collect())
    first = {a: 3, a + " end": 3, b: 5, c: 5, c + " end": 5, d: 6}
    assert found == sorted((i, text, first[text]) for i, text in rows)
    left = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, left)) == sorted([(3, a), (5, b), (5, c), (5, c), (6, d)])


@pytest.mark.parametrize("percent", [50, 80, 95])
def test_pairs_at_the_threshold_are_rarely_lost(percent):
    least = least_matches(percent)
    share = percent / 100 + (1 - percent / 100) / 256
    draw = np.random.default_rng(6).random((200_000, 128)) < share
    seen = np.any([draw[:, :n].sum(axis=1) < m for n, m in least.items()], axis=0).mean()
    assert lost(least, share) <= MISS and seen == pytest.approx(lost(least, share), abs=1e-4)
    # Pairs far below the threshold are dropped at the first look.
    assert least[32] / 32 > percent / 100 - 0.4


def test_rows_that_share_an_id_lose_only_their_own_passages(spark):
    passage, other = (" ".join(f"{c}{i}" for i in range(60)) for c in "pq")
    rows = [(1, f"{passage} a"), (5, f"x {passage}"), (5, f"{other} " * 4), (5, "short"), (None, passage)]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == sorted([(0, passage), (1, f"{passage} a"), (5, "x"), (5, f"{other} " * 4), (5, "short")])


def test_repeated_passages(docs, texts):
    first, expected = {}, {}
    for i, text in sorted(texts.items()):
        words = (text or "").split()
        windows = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        for w in windows:
            first.setdefault(w, i)
        gone = {k + j for k, w in enumerate(windows) if first[w] < i for j in range(50)}
        expected[i] = " ".join(w for k, w in enumerate(words) if k not in gone) if gone else text
    found = remove_repeated_passages(docs)
    assert found.columns == docs.columns
    assert {r.doc_id: r.text for r in found.collect()} == expected


def test_mix_meets_its_targets(docs, texts):
    rows = mix_sources(docs).collect()
    assert {r.id: r.size for r in rows} == {i: len((t or "").split()) for i, t in texts.items()}
    total = sum(r.size for r in rows)
    sources = {r.source: r for r in rows}
    assert sum(r.target for r in sources.values()) == pytest.approx(total)
    for source, one in sources.items():
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - one.target) <= max(r.size for r in own) / 2 + 1e-6
        assert max(r.copies for r in own) <= 3
    assert set(rows) == set(mix_sources(docs.repartition(3)).collect())


def test_quality_counts(docs, texts):
    for r in score_quality(docs).collect():
        text = texts[r.id] or ""
        words = text.split()
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        again = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if line.strip()]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words)) and not (r.base_failed and r.kept)


def test_quality_judges_rare_languages(spark, monkeypatch):
    """Made-up languages: one of 30 documents beside one of 40,000, each with a text of foreign words."""
    draw = random.Random(2)

    def text(start):
        return " ".join(draw.sample([f"{start}{i}" for i in range(30)] * 2, 60))

    rare = [(i, text("ab"), lang) for lang, ids in (("xx", range(30)), (None, range(100, 130))) for i in ids]
    rare += [(50, text("#Q"), "xx"), (150, text("#Q"), None)]
    docs = spark.createDataFrame(rare, "doc_id long, text string, lang string")
    docs = docs.union(spark.range(1_000, 41_000).select("id", F.lit(text("cd")), F.lit("yy")))
    found = {r.id: r for r in quality.score_quality(docs).where("id < 1000").collect()}
    assert {i for i, r in found.items() if not r.kept} == {50, 150}
    for n in (1, 2):
        monkeypatch.setattr(quality, "HELD_LANGUAGES", n)
        again = {r.id: r for r in quality.score_quality(docs).where("id < 1000").collect()}
        assert again.keys() == found.keys()
        assert all(again[i].kept == r.kept and again[i].word_distance == pytest.approx(r.word_distance) for i, r in found.items())


def test_near_vectors(spark):
    draw = np.random.default_rng(3)
    centre = draw.normal(size=(4, 8))
    rows = [(i, (centre[i % 4] + draw.normal(scale=0.25, size=8)).tolist(), i % 3 if i % 11 else None) for i in range(120)]
    rows += [(200 + i, v, 1) for i, v in enumerate([None, [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [1.0], rows[1][1], rows[1][1]])]
    good = {i: (np.array(v), label) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    linked = [(a, b) for a, (x, m) in good.items() for b, (y, n) in good.items() if a < b and m == n and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.93]
    count, label = Counter(i for pair in linked for i in pair), _groups([r[0] for r in rows], linked)
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert linked and {r.id: (r.n_links, r.component) for r in found.collect()} == {i: (count[i], label[i]) for i, _, _ in rows}


def test_vectors_are_written_once_however_many_blocks_meet(spark, tmp_path, monkeypatch):
    draw = np.random.default_rng(5)
    centre = draw.normal(size=(40, 8))
    rows = [(i, (centre[i % 40] + draw.normal(scale=0.2, size=8)).tolist(), i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    monkeypatch.setattr(vectors, "CELL", 50)
    monkeypatch.setattr(vectors, "new_folder", lambda session, name: f"{tmp_path}/{name}")
    blocks = near_vectors(table, block=9).collect()
    files = [f for f in (tmp_path / "vector-blocks").iterdir() if not f.name.startswith(".")]
    assert sum(f.stat().st_size for f in files) == 400 * (16 + 4 * 8)
    monkeypatch.undo()
    assert sorted(blocks) == sorted(near_vectors(table).collect()) and any(r.n_links for r in blocks)


def test_archives(spark):
    rows = [(5, "http://a", "x"), (2, None, "x"), (3, "http://b", None), (9, "http://c", ""), (4, "http://d", "é")]
    found = read_archives(spark, write_archives(spark.createDataFrame(rows, "page_id long, url string, html string")))
    assert {r.id: (r.payload_bytes, r.record_type, r.refers_to) for r in found.collect()} == {5: (1, "revisit", 2), 2: (1, "response", None), 3: (0, "response", None), 9: (0, "revisit", 3), 4: (2, "response", None)}


def test_archives_of_rows_that_share_an_id(spark):
    rows = [(2, "u", "x"), (5, "u", "x"), (5, "u", "y"), (5, "u", "x"), (None, "u", "x"), (None, "u", "z")]
    found = read_archives(spark, write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))).collect()
    assert sorted((r.id or 0, r.record_type, r.refers_to or 0) for r in found) == [(0, "response", 0), (0, "response", 0), (2, "response", 0), (5, "response", 0), (5, "revisit", 2), (5, "revisit", 2)]


def test_vectors_that_share_an_id(spark):
    rows = [(3, [1.0, 0.0]), (5, [1.0, 0.01]), (5, [0.0, 1.0]), (5, [1.0, 0.01]), (7, [0.01, 1.0])]
    found = near_vectors(spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, label int")).collect()
    assert sorted((r.id, r.n_links, r.component) for r in found) == [(3, 2, 3), (5, 1, 5), (5, 2, 3), (5, 2, 3), (7, 1, 5)]


def test_urls(spark):
    urls = ["http://A.example.ORG/es/1?x", "https://x.org", "https://x.org/q#f", "no address", None, "http://b.net?u=http://c.org/"]
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/")]
    found = {r.id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules).collect()}
    parts = [urlsplit(u) if u and "://" in u else None for u in urls]
    judged = [("example.org/es/", "block"), (None, "allow"), ("org/", "allow"), (None, "allow"), (None, "allow"), (None, "allow")]
    assert found == {i: (p.netloc.lower() if p else "", p.path if p else "", *j) for i, (p, j) in enumerate(zip(parts, judged))}


def test_toxicity_learns_from_labels(spark):
    draw = random.Random(1)
    words = [f"{a}{b}" for a in ("lor", "ips", "dol", "sit", "ame") for b in "abcdefgh"]
    rows = [(i, " ".join(draw.choices(words, k=60) + ["zorgish"] * (3 * (i % 4 == 0))), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table.select("doc_id", "text"), table.where("doc_id < 300").select("doc_id", "toxic"))
    scored = model.score(table.where("doc_id >= 300").union(spark.createDataFrame([(999, None, 0)], table.schema))).select("row.toxic", "score").collect()
    assert all(0 <= r.score <= 1 for r in scored) and np.mean([(r.score >= 0.5) == r.toxic for r in scored]) > 0.95
    same = fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", F.lit(0).alias("toxic")))
    assert same.score(table).agg(F.max("score")).first()[0] == 0


@pytest.mark.parametrize("n_toxic", [2, 3])
def test_toxicity_learns_from_few_toxic_labels(spark, n_toxic):
    """Made-up texts: whichever documents are the toxic ones, both parts of the labels have some."""
    draw = random.Random(4)
    words = [f"{a}{b}" for a in ("lor", "ips", "dol", "sit", "ame") for b in "abcdefgh"]
    for start in (0, 1000):
        rows = [(start + i, " ".join(draw.choices(words, k=60) + ["zorgish"] * (3 * (i < n_toxic or i >= 90))), int(i < n_toxic or i >= 90)) for i in range(100)]
        table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
        model = fit_toxicity(table, table.where(F.col("doc_id") < start + 80).select("doc_id", "toxic"))
        assert all((r.score >= 0.5) == r.toxic for r in model.score(table).select("row.toxic", "score").collect())
