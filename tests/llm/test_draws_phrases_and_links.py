"""Importance draws, collocations and vector links, against plain Python on small rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np

from supplyplan.llm import metric_join
from supplyplan.llm.collocations import collocations
from supplyplan.llm.importance import importance_draws, resampled, running_crcs, stretch_crcs
from supplyplan.llm.metric_join import similar_vectors

pytest_plugins = ("invented_prose",)

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_crc_of_every_stretch_follows_from_two_prefixes():
    data = np.random.default_rng(3).integers(0, 256, 1500).astype(np.uint8)
    running = running_crcs(data)
    assert [int(c) for c in running] == [zlib.crc32(data[:i]) for i in range(1501)]
    start, end = np.array([0, 5, 255, 256, 700, 9]), np.array([1500, 5, 257, 1300, 701, 1033])
    assert stretch_crcs(running, start, end).tolist() == [zlib.crc32(data[a:b]) for a, b in zip(start, end)]


def expected_draws(documents, target, percent, min_words, lengths, buckets):
    def features(text):
        found = re.findall(WORD, lowered(text))
        return len(found), [zlib.crc32(" ".join(found[i:i + n]).encode()) % buckets
                            for n in range(lengths[0], lengths[1] + 1) for i in range(len(found) - n + 1)]

    corpus, wanted = Counter(), Counter()
    for _, text in documents:
        corpus.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    all_s, all_t = sum(corpus.values()) + buckets, sum(wanted.values()) + buckets

    def gain(b):
        return math.floor(1000 * math.log((wanted[b] + 1) * all_s / ((corpus[b] + 1) * all_t)))

    rows = []
    for doc_id, text in documents:
        size, found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), size])
    fit = sorted((r for r in rows if r[4] >= min_words), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    ranks = {id(r): i + 1 for i, r in enumerate(fit[:len(fit) * percent // 100])}
    return sorted([(*r[:4], ranks.get(id(r))) for r in rows], key=str)


def test_draws_equal_plain_python(spark, prose):
    random.seed(5)
    texts = [(i, prose(random.randint(1, 60))) for i in range(300)]
    texts += [(None, prose(40)), (7, prose(30)), (400, None), (401, ""), (402, "... !"), (403, "Été\0naïve 9x" * 9),
              (404, prose(30_000)), (405, texts[3][1])]
    target = [t for _, t in texts[:40]] + [None, ""]
    documents = spark.createDataFrame([(i, t, "a", 1, 2) for i, t in texts], "doc_id long, text string, rank string, place int, part int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for lengths, buckets in (((1, 1), 10_000), ((1, 3), 97)):
        found = importance_draws(documents.repartition(5), wanted, 10, 20, lengths, buckets).collect()
        assert sorted(map(tuple, found), key=str) == expected_draws(texts, target, 10, 20, lengths, buckets)
    drawn = resampled(documents, wanted)
    assert drawn.columns == documents.columns and drawn.count() >= 10
    assert importance_draws(documents.limit(0), wanted).collect() == []
    assert importance_draws(documents.limit(9), wanted.limit(0)).count() == 9


def expected_collocations(documents, longest, least, inside_percent, most):
    f, n = defaultdict(Counter), Counter()
    for text, lang in documents:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            found = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(found)
            for size in range(1, longest + 1):
                f[lang or "und"].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    rows = []
    for lang, count in f.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in often.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside[p[i:j]], a)
        best = []
        for p, a in often.items():
            if 100 * inside[p] >= inside_percent * a:
                continue
            score, _, left, right = min((1000 * a * n[lang] // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]])
                                        for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), left, right))
        rows += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -score)
                 for i, (score, a, p, left, right) in enumerate(sorted(best)[:most])]
    return sorted(rows)


def test_collocations_equal_plain_python(spark):
    draw = random.Random(11)
    vocabulary = ["a", "B", "cé", "d\0", "e-f", "g'", "\x1ch", "ÉTÉ", "long" * 9, "\0"]
    def piece():
        return draw.choice([" ", "\t ", "  "]).join(draw.choice(vocabulary[:draw.randint(2, 10)]) for _ in range(draw.randint(0, 9)))
    rows = [("".join(piece() + draw.choice([".", ", ", "\n", "?!", " ;"]) for _ in range(draw.randint(0, 12))),
             draw.choice(["en", "de", None, "und"])) for _ in range(300)]
    rows += [(None, "en"), ("", None), ("new york city " * 5000, "en"), ("one time only", "fr")] + [rows[0]] * 20
    documents = spark.createDataFrame([(*r, 0, "x") for r in rows], "text string, lang string, n int, phrase string").repartition(3)
    for settings in ((5, 20, 100, 2000), (4, 8, 60, 7), (2, 50, 100, 2000)):
        assert sorted(map(tuple, collocations(documents, *settings).collect())) == expected_collocations(rows, *settings)
    assert collocations(documents.limit(0)).collect() == []


def expected_links(rows, similarity):
    found = {}
    usable = [(i, np.array(v, float)) for i, v in enumerate(r[1] for r in rows) if rows[i][0] is not None and v and None not in v
              and np.isfinite(v).all() and np.any(v)]
    near = defaultdict(set)
    for i, a in usable:
        for j, b in usable:
            if i != j and len(a) == len(b) and a @ b / math.sqrt((a @ a) * (b @ b)) >= similarity:
                near[i].add(j)
    for i, (vec_id, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        least = min((rows[j][0] for j in seen), key=lambda v: -1 if v is None else v)
        found[i] = (vec_id, len(near[i]), least, vec_id == least)
    return sorted(found.values(), key=str)


def test_vector_links_equal_brute_force(spark, monkeypatch):
    random_state = np.random.default_rng(4)
    centres = random_state.standard_normal((12, 6))
    vectors = [(c + random_state.standard_normal(6) * 0.25).astype(np.float32).tolist() for c in np.repeat(centres, 30, axis=0)]
    vectors += [vectors[5]] * 60 + [[2 * x for x in vectors[6]]]
    # A chain whose ends are far apart but whose neighbours are linked.
    vectors += [[math.cos(i / 3), math.sin(i / 3), 0.0, 0.0, 0.0, 0.0] for i in range(9)]
    rows = [((i * 7919) % 1000 + 10, v) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2001, []), (2002, [0.0] * 6), (2003, [float("nan")] * 6), (2004, [None] * 6), (2005, [1.0, 2.0]),
             (2006, [2.0, 4.0]), (None, vectors[0]), (rows[9][0], [9.0, -9.0, 9.0, -9.0, 9.0, 0.0]), (2007, [1e15] * 6), (2008, [1e-15] * 6)]
    rows = [(i, v and [x if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<float>, node int, key string")
    expected = expected_links(rows, 0.9)
    assert sorted(map(tuple, similar_vectors(table).collect()), key=str) == expected
    monkeypatch.setattr(metric_join, "CELL", 20)
    monkeypatch.setattr(metric_join, "BLOCK", 25)
    assert sorted(map(tuple, similar_vectors(table.repartition(4)).collect()), key=str) == expected
    assert similar_vectors(table.limit(0)).collect() == []


def test_pivots_keep_distant_groups_apart():
    centres = np.eye(8)
    near = centres[np.arange(80) % 8] + np.random.default_rng(0).standard_normal((80, 8)) * 0.01
    _, cells = metric_join.Pivots(centres, math.sqrt(0.2)).cells(near)
    assert cells.sum() == 80
