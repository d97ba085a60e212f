"""Corpus operators against brute-force answers on small tables with odd rows."""

from __future__ import annotations

import gc
import itertools
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import (
    exact_dedup, language_id, line_dedup, mixing, near_duplicates, packing, quality, secrets, sharding, tables, url_filters,
)
from tessera.llm.vocabulary import ranked_words, tokenizer_json
from tessera.llm.wordhash import text_slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, rank int"


def made_up_texts() -> list[str | None]:
    """Texts made up for the tests: copies, near copies, repeats, empty and long ones."""
    dice = random.Random(7)
    word = lambda: "".join(dice.choice("abcdeéß") for _ in range(dice.randint(1, 6)))
    base = [" ".join(word() for _ in range(60)) for _ in range(6)]
    near = [f"{b} {word()}" for b in base] + [b.replace(b.split()[9], "x", 1) for b in base]
    passage = "\n".join(" ".join(word() for _ in range(20)) for _ in range(3))
    odd = [None, "", " \n\t ", "one", "One", "a b c d", "a\nb\n\na\nb", "İstanbul ÉCOLE école", "spam eggs " * 40, "y" * 3000]
    mixed = [f"{word()} {word()}\n{passage}\n{word()}" for _ in range(4)]
    return base + near + odd + mixed + [base[0].upper(), base[1], passage, " ".join(word() for _ in range(9000))]


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_up_texts()
    rows = [(i, t, "en" if i % 2 else None, [None, "a", "b"][i % 3], 0, "extra", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def texts_by_id():
    return dict(enumerate(made_up_texts()))


def test_exact_groups(docs):
    groups = defaultdict(list)
    for i, text in texts_by_id().items():
        groups[fold(text)].append(i)
    expected = {(i, max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    found = exact_dedup.equal_text_groups(docs).select("doc.doc_id", "keep_id", "group_size", "kept").collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_exact_dedup_keeps_one_of_fully_repeated_rows(docs):
    kept = exact_dedup.drop_copies(docs.unionAll(docs))
    assert kept.columns == docs.columns
    assert kept.count() == len({fold(t) for t in made_up_texts()})


def test_repetition_counts(docs):
    measured = {r.doc_id: r for r in quality.measure_repetition(docs, keep=["doc_id"]).collect()}
    for i, text in texts_by_id().items():
        words = WORD.findall(text or "")
        windows = Counter(zip(*(words[k:] for k in range(5))))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        row = measured[i]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_repeat_words, row.n_dup_lines) == (len(repeated), len(lines) - len(set(lines)))


def test_secrets():
    words = ranked_words()
    # All credentials here are made up for the test.
    text = 'é TOKEN = "0123456789abcdef0123456789abcdef" key AKIAABCDEFGHIJKL pwd: x7$kQ9!vLp pwd: password1 secret=short'
    found = [(kind, text[a:b]) for kind, a, b in secrets.find_spans(text, words)]
    assert found == [
        ("assign", 'TOKEN = "0123456789abcdef0123456789abcdef'),
        ("hex", "0123456789abcdef0123456789abcdef"),
        ("access", "AKIAABCDEFGHIJKL"),
        ("guess", "x7$kQ9!vLp"),
    ]
    cheap = [secrets.log_guesses(v, words) for v in ("", "qwertyuiop", "aaaaaaaaaaaa", "2024-01-31", "password")]
    assert max(cheap) < 6 < secrets.log_guesses("x7$kQ9!vLp", words)


def test_secrets_in_plain_sentences(spark):
    # The credential is made up for the test.
    names = ["password", "passwd", "Passphrase", "PWD", "secret", "token", "credential", "credentials", "api_key", "private-key"]
    texts = [f"my {name} {verb} x7$kQ9!vLp" for name in names for verb in ("is", "IS")]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.secrets] for r in secrets.scan_secrets(table, {}).collect()}
    assert found == {i: [("guess", "x7$kQ9!vLp")] for i in range(len(texts))}


def test_shards_keep_groups_and_balance(docs):
    rows = docs.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    found = sharding.assign_shards(rows, "text", "size", 3).collect()
    shards = defaultdict(set)
    for r in found:
        shards[r.text or ""].add(r.shard)
    assert len(found) == len(made_up_texts()) and all(len(s) == 1 for s in shards.values())
    for shard in range(3):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    placed = sharding.least_loaded({"a": 7, "b": 6, "c": 5, "d": 4, "e": 4}, 2)
    assert sorted(sum(s for i, s in zip("abcde", (7, 6, 5, 4, 4)) if placed[i] == k) for k in (0, 1)) == [11, 15]


def test_mix_meets_targets_and_repeats(spark):
    dice = random.Random(3)
    rows = [(i, [None, "a", "b", "c"][dice.randint(0, 3)], dice.randint(0, 300)) for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, source string, words long").coalesce(2)
    runs = [mixing.take_copies(table, F.col("words")).select("doc.*", "target", "copies").collect() for _ in range(2)]
    assert sorted(runs[0], key=str) == sorted(runs[1], key=str)
    taken, targets = Counter(), {}
    for r in runs[0]:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.words
        targets[r.source] = r.target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r[2] for r in rows))
    assert all(abs(taken[s] - t) <= 60 for s, t in targets.items())


def test_mix_is_the_same_in_any_layout(spark):
    dice = random.Random(4)
    ids = lambda i: None if i % 7 == 0 else i // 2  # most ids occur twice
    rows = [(ids(i), "ab"[i % 2], " ".join(dice.choices("xyz", k=dice.randint(1, 30)))) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    layouts = [table.coalesce(1), table.repartition(5, "text")]
    mixes = [Counter(map(tuple, mixing.mix_documents(x).collect())) for x in layouts]
    assert mixes[0] == mixes[1]


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json())
    pieces = packing.pack_documents(docs, keep_ids=True).collect()
    whole = defaultdict(dict)
    sequences = defaultdict(list)
    for r in pieces:
        whole[r.doc_id][r.start] = r.ids
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in texts_by_id().items():
        ids = [x for start in sorted(whole[i]) for x in whole[i][start]]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    for spans in sequences.values():
        ends = list(itertools.accumulate(length for _, length in sorted(spans)))
        assert [o for o, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= packing.SEQUENCE_TOKENS


def held_after(tokenizer, texts):
    """The bytes that a tokenizer holds on to after reading ``texts``."""
    gc.collect()
    tracemalloc.start()
    try:
        for text in texts:
            for part in text_slices(pa.array([text])):
                for _ in tokenizer.encode(part):
                    pass
        part = None
        gc.collect()
        return tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()


def test_remembered_words_take_little_memory():
    tokenizer = packing.DocumentTokenizer(tokenizer_json())
    held_after(tokenizer, ["first"])  # tables that do not grow with the words
    dice = random.Random(3)
    words = ["".join(dice.choices("abcdefghijklmnop", k=9)) for _ in range(60_000)]
    assert held_after(tokenizer, [" ".join(words)]) < 260 * len(words)


def test_long_words_do_not_pile_up(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_IDS", 50_000)
    tokenizer = packing.DocumentTokenizer(tokenizer_json())
    dice = random.Random(4)
    texts = ["".join(dice.choices("abcdefghijklmnop", k=20_000)) for _ in range(40)]  # no spaces
    held_after(tokenizer, texts[:10])
    assert held_after(tokenizer, texts[10:]) < 1_000_000
    [part] = text_slices(pa.array([texts[0], None, texts[0] + " b"]))
    ids = [found.tolist() for found in tokenizer.encode(part)]
    assert ids == [tokenizer.tokenizer.encode(t, add_special_tokens=False).ids for t in [texts[0], "", texts[0] + " b"]]


def test_first_fit_matches_plain_search():
    sizes = np.random.default_rng(5).integers(1, 100, 200)
    bins, offsets = packing.first_fit_decreasing(sizes, 100)
    free = []
    for i in np.argsort(-sizes, kind="stable"):
        fit = next((b for b, f in enumerate(free) if f >= sizes[i]), len(free))
        if fit == len(free):
            free.append(100)
        assert (bins[i], offsets[i]) == (fit, 100 - free[fit])
        free[fit] -= sizes[i]


@pytest.mark.parametrize("crowd", [near_duplicates.CROWD, 1])
def test_near_duplicate_components(docs, monkeypatch, crowd):
    monkeypatch.setattr(near_duplicates, "CROWD", crowd)
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 2)
    monkeypatch.setattr(near_duplicates, "STAR_ROUNDS", 2 if crowd > 1 else 0)
    sets = {}
    for i, text in texts_by_id().items():
        words = WORD.findall(fold(text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates.near_duplicate_groups(docs).select("id.doc", "n_shingles", "component_id").collect()
    assert {r.doc: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), root[i]) for i in sets}


@pytest.fixture()
def regrouped_files(spark, docs, scratch_dir, monkeypatch):
    """``docs`` in six files that scans group in another way after each stored table, as with other cores."""
    docs.repartition(6, "doc_id").write.parquet(f"{scratch_dir}/docs")
    turns, place = itertools.cycle([1, 6, 3]), tables.work_dir

    def work_dir(session, name):
        session.conf.set("spark.sql.files.minPartitionNum", next(turns))
        return place(session, name)

    monkeypatch.setattr(tables, "work_dir", work_dir)
    yield spark.read.schema(docs.schema).parquet(f"{scratch_dir}/docs")
    spark.conf.unset("spark.sql.files.minPartitionNum")


def test_near_duplicates_when_scans_change(docs, regrouped_files):
    groups = near_duplicates.near_duplicate_groups(docs).select("id.doc", "component_id").collect()
    found = near_duplicates.near_duplicate_groups(regrouped_files).select("id.doc", "component_id").collect()
    assert sorted(found) == sorted(groups)
    component = {r.doc: r.component_id for r in groups}
    kept = [component[r.doc_id] for r in near_duplicates.drop_near_duplicates(regrouped_files).collect()]
    assert sorted(kept) == sorted(set(component.values()))


def test_passages_when_scans_change(regrouped_files):
    passage = made_up_texts()[-2]
    found = line_dedup.delete_repeated_lines(regrouped_files).select("doc.text").collect()
    assert sum(passage in (r.text or "") for r in found) == 1


def test_mixed_words_when_scans_change(regrouped_files):
    words = lambda rows: sum(len(WORD.findall(r.text or "")) for r in rows)
    short = regrouped_files.filter("length(text) < 5000")
    assert words(mixing.mix_documents(short).collect()) == pytest.approx(1.5 * words(short.collect()), abs=100)


def test_common_shingle_counts():
    dice = np.random.default_rng(3)
    sets = [np.unique(dice.integers(0, 20000, n)).astype(np.uint32) for n in (1, 50, 9000, 15000, 15000)]
    expected = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    assert near_duplicates.common_counts(sets).tolist() == expected


def test_later_passages_are_deleted(spark):
    a, b = " ".join(["a"] * 30), " ".join(["b"] * 25)
    rows = [(1, f"x\n{a}\n\n{b}\ny"), (2, f"z\n{a}\n{b}\nw"), (3, f"{a}\nshort"), (4, None), (5, ""), (6, "short")]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = line_dedup.delete_repeated_lines(table).select("doc.*", "n_deleted").collect()
    assert {r.doc_id: (r.text, r.n_deleted) for r in found} == {i: (t, 0) for i, t in rows} | {2: ("z\nw", 2)}


def test_url_rules(spark):
    urls = {
        "http://A.Example.org/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12#top": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org": ("example.org", "", None, "allow"),
        "http://x.com/fr/a": ("x.com", "/fr/a", "com/fr/", "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "extra") for u in urls], "url string, host string")
    found = url_filters.filter_urls(pages).select("page.url", "host", "path", "rule", "verdict").collect()
    assert {r.url: tuple(r)[1:] for r in found} == urls


def test_unlabelled_urls_follow_their_template(spark):
    rows = [("h", f"/bad/{i}", True if i % 2 else None) for i in range(400)] + [("h", f"/good/{i}", False) for i in range(400)]
    judged = url_filters.judge_by_template(spark.createDataFrame(rows, "host string, path string, bad boolean")).collect()
    assert all((r.purity > 0.9) == r.path.startswith("/bad") for r in judged)


def test_small_sections_keep_their_verdict(spark):
    sections = {"de": (40, True), "fr": (200, False), "en": (760, None), "ads": (20, True)}
    rows = [("h", f"/{s}/{i}", bad) for s, (n, bad) in sections.items() for i in range(n)] + [("h", "/ads/new", None)]
    judged = url_filters.judge_by_template(spark.createDataFrame(rows, "host string, path string, bad boolean")).collect()
    assert len(judged) == len(rows)
    assert {r.path for r in judged if r.purity >= 0.9} == {p for _, p, _ in rows if p.startswith(("/de/", "/ads/"))}


def test_deep_segments_count(spark):
    deep = "/a/b/c/d/e/f"
    rows = [("h", f"{deep}/{kind}/{i}", None if i % 2 else kind == "bad") for kind in ("bad", "good") for i in range(100)]
    rows.append(("h", "/x" * 300, None))
    judged = url_filters.judge_by_template(spark.createDataFrame(rows, "host string, path string, bad boolean")).collect()
    assert {r.template for r in judged if r.purity >= 0.9} == {"h" + "/*" * 6 + "/bad/*"}
    assert all((r.purity >= 0.9) == ("/bad/" in r.path) for r in judged)
    assert all(r.template.count("/") == r.path.count("/") for r in judged)


def test_languages_of_unseen_texts(spark):
    english, german = "the of and to in is with that for was".split(), "der die und das mit nicht ist ein von zu".split()
    dice = random.Random(1)
    rows = [(i, " ".join(dice.choices((english, german)[i % 2], k=20)), ("en", "de")[i % 2]) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(table.filter("doc_id < 40"), language_id.vocabulary_pieces())
    odd = spark.createDataFrame([(100, None), (101, "12 !")], "doc_id long, text string")
    found = language_id.identify(table.filter("doc_id >= 40").select("doc_id", "text").unionAll(odd), model).collect()
    assert all(r.lang_pred == ("und" if r.doc_id >= 100 else ("en", "de")[r.doc_id % 2]) for r in found)


def test_stages_take_odd_and_empty_tables(spark, docs):
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, table, "").columns == docs.columns
        assert (corpus_pipeline.STAGES[-1][1](spark, table, "").count() == 0) == table.isEmpty()


def test_guess_costs_of_walks_and_repeats():
    # All values are made up for the test.
    words = ranked_words()
    cost = lambda value: secrets.log_guesses(value, words)
    assert max(map(cost, ["1qaz2wsx3edc", "zaq12wsx", "qazwsxedc", "poiuytrewq"])) < secrets.MIN_LOG_GUESSES
    assert cost("x7$kQ9!x7$kQ9!") == pytest.approx(cost("x7$kQ9!") + np.log10(2))
    assert cost("x7$kQ9!vLp") > secrets.MIN_LOG_GUESSES


def test_all_pieces_and_only_letters_count():
    pieces = language_id.vocabulary_pieces()
    assert pieces.longest > 12
    lattice = next(language_id.build_lattices(["internationalization"[: pieces.longest - 1]], pieces))
    assert len(lattice.fits) == pieces.longest
    assert not language_id._LETTERS.findall("½ ² Ⅷ 12 _ ,") and language_id._LETTERS.findall("a1é") == ["a", "é"]


def test_workers_drop_the_tokenizer_when_they_read_texts_for_another_stage(spark):
    texts = spark.createDataFrame([(i, f"some words {i}") for i in range(40)], "doc_id long, text string").repartition(4)
    assert packing.pack_documents(texts).count() == 40

    def tokenizers(batches):
        for batch in batches:
            read = sum(len(texts) for texts in text_slices(batch.column(1)))
            gc.collect()
            held = sum(type(o).__name__ == "DocumentTokenizer" for o in gc.get_objects())
            yield pa.RecordBatch.from_pydict({"read": [read], "held": [held]})

    found = texts.mapInArrow(tokenizers, "read long, held long").collect()
    assert sum(row.read for row in found) == 40
    assert [row.held for row in found] == [0] * len(found)
