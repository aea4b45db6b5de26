"""Secrets, filter audits and centroid clusters against brute force, with odd rows among them."""

import hashlib
import random
from itertools import permutations

import numpy as np
import pytest

from aurix.llm.centroids import cluster_vectors
from aurix.llm.filter_audit import audit_filters, text_filters
from aurix.llm.secrets import KINDS, find_secrets

DOCS = "doc_id long, text string, lang string, source string, row int, value string"

# Credentials in this file are made up for the test.
OWNED = "q7Zk2Lm9Xv4Tb8Rw1Yc6Nd3"
COPIED = "h5Gj8Kp2Qs7Vx1Zb4Mn9Cf6"


@pytest.mark.parametrize(
    "text, found",
    [
        ("é Password: 'abcdefghijkl' x", [("assign", 2, 25)]),
        ("token = secret = abcdefghijklmnop", []),  # the first match takes "secret", which is too short
        ("ſecret=abcdefghijklmnop", []),
        ("api_key=AKIAABCDEFGHIJKLMN", [("assign", 0, 26), ("access", 8, 26)]),
        ("AKIAABCDEFGHIJKLM 0123456789abcde", []),
        ("0123456789abcdef0", [("hex", 0, 17)]),
        (f"see {OWNED}.", [("bare", 4, 27)]),
        ("", []),
        (None, []),
    ],
)
def test_secret_forms(spark, text, found):
    row = find_secrets(spark.createDataFrame([(None, text, None, None, 0, "")], DOCS)).first()
    assert [(KINDS[s.kind], s.start, s.end) for s in row.spans] == found
    assert (row.n_live, row.n_copied) == (len(found), 0)


def test_secrets_copied_by_many_owners(spark):
    rows = [(i, f"a {COPIED} password={COPIED}", "", f"owner{i % 4}", 0, "") for i in range(400)]
    rows += [(i, f"b {OWNED}", "", "owner1", 0, "") for i in (7, 7, 500)]
    rows += [(i, f"c {OWNED[::-1]}", "", "owner1", 0, "") for i in range(600, 620)]
    found = find_secrets(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    kinds = sorted((r.id, [KINDS[s.kind] for s in r.spans], r.n_live, r.n_copied) for r in found)
    expected = [(i, ["assign"], 0, 1) for i in range(400)] + [(i, ["bare"], 1, 0) for i in (7, 7, 500)] + [(i, [], 0, 0) for i in range(600, 620)]
    assert kinds == sorted(expected)


def _fails(rows, i):
    doc, text = rows[i][0], rows[i][1] or ""
    words = text.split()
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
        "D": any(c in "#$%&*|" for c in text),
        "E": doc is not None and any(other[0] is not None and other[0] < doc and (other[1] or "") == text for other in rows),
    }


def test_filter_audit(spark):
    draw = random.Random(3)
    rows = [(2, None, None, "", 0, ""), (9, "", "en", "", 0, ""), (9, "é" * 5, "en", "", 0, ""), (None, "é" * 5, "", "", 0, "")]
    for i in range(10, 70):
        words = [draw.choice(["ab", "AB", "é"]) + str(draw.randrange(9 if i % 3 else 900)) for _ in range(draw.choice([90, 120]))]
        rows.append((i, " ".join(words) + draw.choice(["", " #"]), draw.choice(["en", "fr", None]), "", 0, ""))
        if i % 4 == 0:
            rows.append((i + 100, rows[-1][1], "fr", "", 0, ""))
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 60)] + [(12, None, None), (12, 1, 1), (9, 1, 0)]
    docs = spark.createDataFrame(rows, DOCS)
    found = audit_filters(*text_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))).collect()

    fails = [_fails(rows, i) for i in range(len(rows))]
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    expected = {}
    for part in {r[2] or "" for r in rows}:
        inside = [(r[0], f) for r, f in zip(rows, fails) if (r[2] or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = inside
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if r[1][f]], [r for r in left if not r[1][f]]
                shapley[f] += len(gone)
                only = sum(r[1][f] and sum(r[1].values()) == 1 for r in inside)
                counts = [len(left), len(gone), sum(r[1][f] for r in inside) - len(gone), only, *(sum(r[0] in s for r in gone) for s in (good, toxic))]
                expected[part, "".join(order), step] = (f, counts)
        expected |= {k: (f, [*c, shapley[f]]) for k, (f, c) in expected.items() if k[0] == part}
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in found} == {k: c for k, (_, c) in expected.items()}
    assert len(found) == 5 * 120 * 3

    empty = spark.createDataFrame([], DOCS)
    assert audit_filters(*text_filters(empty, spark.createDataFrame([], "doc_id long, quality int, toxic int"))).count() == 0


def _clusters(rows, n_clusters, rounds):
    """Every vector compared with every centroid in every round, in Python integers."""
    kept = [(i, [int(np.floor(64 * float(x))) for x in v]) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:n_clusters]]

    def nearest(v):
        far = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
        return far.index(min(far)), min(far)

    for _ in range(rounds):
        of = [nearest(v)[0] for _, v in kept]
        for c in set(of):
            own = [v for (_, v), k in zip(kept, of) if k == c]
            centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    found = [(i, *nearest(v)) for i, v in kept]
    return [
        (i, c, d, sum(e for _, k, e in found if k == c), sum(e for *_, e in found), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
        for i, c, d in found
    ]


@pytest.mark.parametrize("rounds", [3, 12])
def test_clusters(spark, rounds):
    draw = np.random.default_rng(4)
    middles = draw.normal(size=(9, 64))
    rows = [(i, (middles[i % 9] + draw.normal(size=64) * draw.choice([0.1, 1])).tolist()) for i in range(500)]
    rows += [(1000 + i, rows[3][1]) for i in range(40)] + [(2000, [1e4] * 64), (2001, [0.0] * 64)]
    rows += [(3000, None), (3001, []), (3002, [1.0] * 63), (3003, [1.0] * 63 + [None]), (3004, [1.0] * 63 + [float("nan")]), (3005, [float("inf")] * 64)]
    table = spark.createDataFrame([(i, v, 0, 0) for i, v in rows], "vec_id long, embedding array<double>, cluster int, due int")
    found = [tuple(r) for r in cluster_vectors(table.repartition(5), rounds=rounds).collect()]
    assert sorted(found) == sorted(_clusters(rows, 16, rounds))


def test_few_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert cluster_vectors(spark.createDataFrame([(1, None), (None, [1.0] * 64)], schema)).count() == 0
    found = cluster_vectors(spark.createDataFrame([(1, [1.0] * 64), (1, [1.0] * 64), (None, [2.0] * 64)], schema)).collect()
    # The empty second centroid stays, and takes the equal vectors over in the next round.
    assert sorted((r.id or 0, r.cluster, r.distance, r.inertia) for r in found) == [(0, 0, 0, 0), (1, 1, 0, 0), (1, 1, 0, 0)]
