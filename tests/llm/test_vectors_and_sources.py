"""Vector codes, exact search and the source audit against brute-force answers.

All rows are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import divergence, top_products, vector_codes
from tessera.llm.vectors import exact_products

SIZE = 32
VECTORS = "vec_id long, embedding array<double>, label int, codes string, id string, query int, doc string"
DOCS = "doc_id long, text string, lang string, source string, part string, term int, value long"


def whole(vector) -> bool:
    return bool(vector) and all(x is not None and np.isfinite(x) for x in vector)


def made_up_vectors() -> list[tuple]:
    """Clustered and scattered vectors with copies, ties, zeros and unusable ones."""
    dice = np.random.default_rng(5)
    centres = dice.normal(size=(4, SIZE))
    near = centres[dice.integers(0, 4, 160)] + dice.normal(size=(160, SIZE)) / 20
    rows = [near[i].tolist() for i in range(160)] + dice.normal(size=(60, SIZE)).tolist()
    rows += [rows[7]] * 45 + [[0.0] * SIZE] * 3 + [[-1 / 512] * SIZE, [300.0] + [0.0] * (SIZE - 1)]
    rows += [None, [], [None] + [1.0] * (SIZE - 1), [float("nan")] * SIZE, [float("-inf")] + [0.0] * (SIZE - 1)]
    ids = dice.permutation(len(rows)).tolist()
    return [(i, v, None if i % 5 == 0 else i % 3, "x", "y", 1, None) for i, v in zip(ids, rows)]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(made_up_vectors(), VECTORS).repartition(5, "vec_id")


def save(table, folder, name):
    table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def expected_codes(rows) -> set[tuple]:
    rows = sorted((i, [int(np.floor(256 * x)) for x in v], label) for i, v, label, *_ in rows if whole(v))
    parts = np.array([v for _, v, _ in rows]).reshape(len(rows), 16, -1)
    books = parts[:64].copy()

    def assign():
        far = ((parts[:, None] - books[None]) ** 2).sum(axis=3)
        return far.argmin(axis=1), far.min(axis=1)

    for _ in range(2):
        codes, _ = assign()
        for part in range(16):
            for entry in range(len(books)):
                own = parts[codes[:, part] == entry, part]
                if len(own):
                    books[entry, part] = own.sum(axis=0) // len(own)
    codes, far = assign()
    errors = far.sum(axis=1)
    by_label = Counter()
    for (_, _, label), error in zip(rows, errors.tolist()):
        by_label[label] += error
    digest = hashlib.sha256(",".join(str(x) for x in books.transpose(1, 0, 2).ravel().tolist()).encode()).hexdigest()
    return {
        (i, "".join(f"{c:02x}" for c in code), error, by_label[label], digest)
        for (i, _, label), code, error in zip(rows, codes.tolist(), errors.tolist())
    }


def test_vector_codes(spark, vectors, scratch_dir):
    found = vector_codes.embedding_codes(spark, save(vectors, scratch_dir, "embeddings"))
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, found.collect())) == sorted(expected_codes(made_up_vectors()))


def test_active_entries_give_what_a_full_search_gives():
    dice = np.random.default_rng(8)
    parts = dice.integers(-3, 4, size=(500, 2))  # few values, so ties are common
    for _ in range(50):
        old, new = dice.integers(-3, 4, size=(2, 16, 2))
        moved = dice.random(16) < dice.random()
        new[~moved] = old[~moved]
        found = vector_codes.nearest_again(parts, new, moved, *vector_codes.nearest(parts, old))
        assert all((a == b).all() for a, b in zip(found, vector_codes.nearest(parts, new)))


def test_few_and_no_vectors(spark, vectors, scratch_dir):
    few = made_up_vectors()[:3]
    found = vector_codes.embedding_codes(spark, save(spark.createDataFrame(few, VECTORS), f"{scratch_dir}/few", "embeddings"))
    assert set(map(tuple, found.collect())) == expected_codes(few)
    empty = save(vectors.limit(0), f"{scratch_dir}/none", "embeddings")
    assert vector_codes.embedding_codes(spark, empty).collect() == []
    assert top_products.embedding_neighbours(spark, empty).collect() == []


def expected_neighbours(rows, step, count) -> set[tuple]:
    rows = [(i, np.floor(64 * np.array(v)).astype(int)) for i, v, *_ in rows if whole(v)]
    out = set()
    for query, vector in rows:
        if query % step == 0:
            scores = sorted((-int(vector @ other), i) for i, other in rows if i != query)
            out |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:count], 1)}
    return out


@pytest.mark.parametrize("blocks", [1, 6])
def test_largest_products(spark, vectors, scratch_dir, monkeypatch, blocks):
    monkeypatch.setattr(top_products, "FIRST_LOOK", 64 // blocks)
    monkeypatch.setattr(top_products, "CHUNK_QUERIES", 7)
    monkeypatch.setattr(top_products, "HELD_RESULTS", 50)
    found = top_products.largest_products(vectors, F.col("vec_id") % 2 == 0, count=5).collect()
    assert sorted(map(tuple, found)) == sorted(expected_neighbours(made_up_vectors(), 2, 5))


def test_embedding_neighbours(spark, vectors, scratch_dir):
    found = top_products.embedding_neighbours(spark, save(vectors, scratch_dir, "embeddings"))
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(expected_neighbours(made_up_vectors(), 20, 20))


def test_fewer_vectors_than_asked_for_and_repeated_rows(spark):
    rows = [r for r in made_up_vectors() if whole(r[1])][:6]
    table = spark.createDataFrame(rows + rows[:2] + [(None, rows[0][1]) + rows[0][2:]], VECTORS)
    found = top_products.largest_products(table, F.lit(True)).collect()
    assert sorted(map(tuple, found)) == sorted(expected_neighbours(rows, 1, 20))


def test_products_of_large_numbers_are_exact():
    a = np.array([[(1 << 26) - 1, 3], [5, 7]])
    assert exact_products(a, a).astype(object).tolist() == (a.astype(object) @ a.T.astype(object)).tolist()


def test_vectors_of_different_sizes_are_refused(spark):
    table = spark.createDataFrame([(1, [1.0] * 16), (2, [1.0] * 32)], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="components"):
        vector_codes.compress_vectors(table)[0].collect()


def made_up_documents() -> list[tuple]:
    """Documents of several sources and languages; terms are words of a small made-up vocabulary."""
    dice = random.Random(9)
    vocabulary = ["ab", "Ab", "cd", "ef9gh", "école", "ÉCOLE", "слово", "字", "x-y", "don't", *(f"w{'abcdefghij'[i]}" for i in range(10))]
    rows = []
    for i in range(300):
        source = dice.choice(["web", "books", "", None, "éa", "Web"])
        favourite = vocabulary[len(source or "") :: 3]
        text = " ".join(dice.choices(vocabulary + favourite * 3, k=dice.randint(0, 40)))
        rows.append((i, text, dice.choice(["en", "en", None, "fr"]), source, "p", 1, 2))
    rows += [(i, "rare terms only here", "xx", s, "p", 1, 2) for i, s in ((400, "web"), (401, "books"))]
    rows += [(402, None, "en", "silent", None, None, None), (403, "12 ,. \n", "fr", "silent", "p", 1, 2), (404, "ab " * 90_000, "en", "web", "p", 1, 2)]
    return rows


def expected_audit(rows) -> list[tuple]:
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in term.findall(text or "")]
        groups[lang].add(source)
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    gap = lambda p, q: (p - q) ** 2 // (p + q)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= 10]

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        every = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            others = sorted((-sum(gap(own[s][t], own[o][t]) for t in kept), o.encode(), o) for o in sources - {s})
            typical = [(-gap(own[s][t], every[t]), t.encode(), t) for t in kept if counts[lang, s][t] and own[s][t] > every[t]]
            for part, items in (("pair", others), ("term", sorted(typical)[:10])):
                out += [(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)]
    return out


def test_source_divergence(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(divergence, "HELD_ENTRIES", 200)
    table = spark.createDataFrame(made_up_documents(), DOCS).repartition(4, "doc_id")
    found = divergence.source_divergence(spark, save(table, scratch_dir, "documents"))
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == sorted(expected_audit(made_up_documents()))
    assert divergence.source_divergence(spark, save(table.limit(0), f"{scratch_dir}/none", "documents")).collect() == []


def test_source_divergence_in_blocks_of_sources(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", 2)
    found = divergence.audit_sources(spark.createDataFrame(made_up_documents(), DOCS))
    assert sorted(map(tuple, found.collect())) == sorted(expected_audit(made_up_documents()))


def test_source_divergence_does_not_multiply_tasks_where_ranges_differ_in_size(spark):
    """Spark cuts large partitions of a join; with both sides cut, every piece of one meets every piece of the other."""
    rows = [(i, " ".join(f"{'abcdefghij'[i % 7]}{chr(0x4E00 + t)}" for t in range(200)), "en", f"s{i % 12}", "p", 1, 2) for i in range(240)]
    settings = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.files.maxPartitionBytes": "8k",
        "spark.sql.files.openCostInBytes": "8k",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    context = spark.sparkContext
    context.setJobGroup("source-tasks", "")
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = divergence.audit_sources(spark.createDataFrame(rows, DOCS)).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert sorted(map(tuple, found)) == sorted(expected_audit(rows))
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("source-tasks") for s in tracker.getJobInfo(j).stageIds]
    assert max(stage.numTasks for stage in stages if stage) <= 150, sorted(stage.numTasks for stage in stages if stage)[-5:]


def test_gallop_and_shares():
    dice = np.random.default_rng(2)
    terms = np.unique(dice.integers(0, 10**6, 50_000))
    for size in (0, 1, 3, 700, 40_000):
        wanted = np.unique(dice.integers(-5, 10**6 + 5, size))
        assert (divergence.gallop(terms, wanted) == np.searchsorted(terms, wanted)).all()
    assert divergence.gallop(terms[:0], terms[:5]).tolist() == [0] * 5
    for count, words, known in ((0, 0, 1), (10**12, 3 * 10**14, 10**7), (7, 10, 3)):
        expected = 1 + 10**9 * (count + 2) // (words + 2 * known)
        assert divergence.shares(np.array([count]), words, known).tolist() == [expected]
