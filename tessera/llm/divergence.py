"""How far the sources of each language differ in the terms they use.

Every source of a language gets a smoothed share for each of the language's common
terms, in parts per billion. Two sources are compared term by term: the squared
difference of their shares over its sum, added up over all terms. Few terms occur in
any one source, so each pair merges two sorted lists of the terms that do occur; terms
that only one of them has, or neither, are priced from the share of an absent term.

Terms are known by a 64-bit hash until the result names them. The hashes are cut into
ranges, and a task compares some sources with some others within one range, so neither a
large vocabulary nor a large source is ever held as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import written
from tessera.llm.wordhash import TextSlice, text_slices
from tessera.operators.joins import checked_broadcast
from tessera.sources.files import read_table

COMMON_DOCUMENTS = 10
TERMS_SHOWN = 10
RANGE_BYTES = 64 << 20
HELD_ENTRIES = 1 << 20
FILTER_BITS = 1 << 24
GALLOP = 256
# About so many sources of a language are compared with as many others in one task.
BLOCK_SOURCES = 64

# Terms are runs of ASCII letters and all characters beyond ASCII; other bytes separate.
_TERM_BYTES = np.full(256, 32, dtype=np.uint8)
_TERM_BYTES[97:123] = np.arange(97, 123)
_TERM_BYTES[65:91] = np.arange(97, 123)
_TERM_BYTES[128:] = np.arange(128, 256)

_ENTRY = np.dtype([("source", "<u4"), ("term", "<i8"), ("count", "<i8"), ("docs", "<i8")])


def _text(column: str, name: str) -> Column:
    return F.coalesce(F.col(f"`{column}`").cast("string"), F.lit("")).alias(name)


def _terms_of(texts: TextSlice) -> np.ndarray:
    return texts.span_hashes(texts.starts, texts.ends).view(np.int64)


def add_up(entries: np.ndarray) -> np.ndarray:
    """One entry for each source and term, in their order, with summed counts."""
    if not len(entries):
        return entries
    entries = entries[np.lexsort((entries["term"], entries["source"]))]
    new = np.ones(len(entries), dtype=bool)
    new[1:] = (entries["term"][1:] != entries["term"][:-1]) | (entries["source"][1:] != entries["source"][:-1])
    first = np.flatnonzero(new)
    found = entries[first]
    for name in ("count", "docs"):
        found[name] = np.add.reduceat(entries[name], first)
    return found


def _count_terms(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    """Entries of (lang, source, text) rows, dealt out by language and range of terms."""
    groups: dict[tuple[str, str], int] = {}

    def dealt(entries: np.ndarray) -> pa.RecordBatch:
        entries = add_up(entries)
        langs, sources = (np.array(column, dtype=object) for column in zip(*groups))
        names, lang_of = np.unique(langs, return_inverse=True)
        lang = lang_of[entries["source"]]
        part = (((entries["term"].view(np.uint64) >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)).astype(np.int64)
        place = lang * ranges + part
        order = np.argsort(place, kind="stable")
        entries, place = entries[order], place[order]
        bounds = np.append(np.flatnonzero(np.diff(place, prepend=-1)), len(place))
        rows = []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            used, own = np.unique(entries["source"][a:b], return_inverse=True)
            entries["source"][a:b] = own
            rows.append((names[place[a] // ranges], place[a] % ranges, sources[used].tolist(), entries[a:b].tobytes()))
        columns = zip(*rows) if rows else [[]] * 4
        kinds = [pa.string(), pa.int64(), pa.list_(pa.string()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "part", "sources", "data"])

    held: list[np.ndarray] = []
    for batch in batches:
        row = 0
        for texts in text_slices(batch.column(2), recode=_TERM_BYTES):
            keys = zip(*(batch.column(c).slice(row, len(texts)).to_pylist() for c in (0, 1)))
            group = np.array([groups.setdefault(key, len(groups)) for key in keys])
            row += len(texts)
            terms, place = np.unique(_terms_of(texts), return_inverse=True)
            found, times = np.unique(texts.word_texts() * len(terms) + place, return_counts=True)
            text, place = np.divmod(found, max(1, len(terms)))
            entries = np.empty(len(found), dtype=_ENTRY)
            entries["source"], entries["term"], entries["count"], entries["docs"] = group[text], terms[place], times, 1
            held.append(add_up(entries))
            if sum(map(len, held)) > HELD_ENTRIES:
                yield dealt(np.concatenate(held))
                held = []
    if held:
        yield dealt(np.concatenate(held))


def _common_terms(table: pa.Table) -> pa.Table:
    """The common terms of a language in one range: a list for each source, and one for all together."""
    sources: dict[str, int] = {}
    entries = []
    for names, data in zip(table["sources"].to_pylist(), table["data"]):
        numbers = np.array([sources.setdefault(name, len(sources)) for name in names], dtype=np.uint32)
        own = np.frombuffer(data.as_py(), dtype=_ENTRY).copy()
        own["source"] = numbers[own["source"]]
        entries.append(own)
    entries = add_up(np.concatenate(entries))
    together = entries.copy()
    together["source"] = len(sources)
    together = add_up(together)
    together = together[together["docs"] >= COMMON_DOCUMENTS]
    lists = np.concatenate([entries[np.isin(entries["term"], together["term"])], together])
    bounds = np.searchsorted(lists["source"], np.arange(len(sources) + 2))
    return pa.table({
        "lang": pa.array([table["lang"][0].as_py()] * (len(sources) + 1), pa.string()),
        "part": pa.array([table["part"][0].as_py()] * (len(sources) + 1), pa.int64()),
        "source": pa.array([*sources, None], pa.string()),
        "terms": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(lists["term"])),
        "counts": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(lists["count"])),
    })


def term_lists(texts: DataFrame, ranges: int) -> DataFrame:
    """Sorted ``terms`` and their ``counts`` by lang, source and ``part``, a range of terms.

    Only terms in at least ``COMMON_DOCUMENTS`` documents of the language are listed. The
    rows without a source hold the language's own counts.
    """
    counted = texts.select("lang", "source", "text").mapInArrow(
        lambda batches: _count_terms(batches, ranges), "lang string, part long, sources array<string>, data binary"
    )
    schema = "lang string, part long, source string, terms array<long>, counts array<long>"
    return counted.groupBy("lang", "part").applyInArrow(_common_terms, schema)


def shares(counts: np.ndarray, words: int, terms: int) -> np.ndarray:
    """1 + floor(10**9 * (count + 2) / (words + 2 * terms)), three digits at a time to stay within 64 bits."""
    total = words + 2 * terms
    share, rest = np.divmod(np.asarray(counts, dtype=np.int64) + 2, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        share = share * 1000 + digits
    return share + 1


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """How much two shares of a term differ."""
    return (p - q) * (p - q) // (p + q)


def gallop(terms: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each of ``wanted`` is, or would be, in ``terms``; both ascend.

    The search window starts at the last place found and doubles until it reaches far
    enough, so a short list skips over most of a long one.
    """
    places, start = np.empty(len(wanted), dtype=np.int64), 0
    for i in range(0, len(wanted), GALLOP):
        some, width = wanted[i : i + GALLOP], GALLOP
        while start + width < len(terms) and terms[start + width - 1] < some[-1]:
            width *= 2
        places[i : i + GALLOP] = start + np.searchsorted(terms[start : start + width], some)
        start = int(places[i + len(some) - 1])
    return places


def divergence(
    a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], absent: tuple[np.ndarray, np.ndarray], terms: int
) -> int:
    """The summed gaps of two sources over ``terms`` terms.

    Each source gives its sorted terms and their shares; ``absent`` holds both sources'
    shares for a term they lack.
    """
    if len(a[0]) < len(b[0]):
        a, b, absent = b, a, absent[::-1]
    (long, long_shares), (short, short_shares) = a, b
    place = gallop(long, short)
    shared = place < len(long)
    shared[shared] = long[place[shared]] == short[shared]
    only_long = np.ones(len(long), dtype=bool)
    only_long[place[shared]] = False
    neither = terms - len(long) - int((~shared).sum())
    gaps = [
        gap(long_shares[place[shared]], short_shares[shared]),
        gap(long_shares[only_long], absent[1]),
        gap(short_shares[~shared], absent[0]),
        gap(absent[0], absent[1]) * neither,
    ]
    return sum(int(g.sum()) for g in gaps)


def _compare_sources(table: pa.Table) -> pa.Table:
    """The divergence, within one range of terms, of all sources of one block from those of another.

    Both blocks may be the same one. Each source's terms are priced once for all its pairs.
    """
    blocks = list(zip(table["block"].to_pylist(), table["other"].to_pylist()))
    names, part_terms = table["source"].to_pylist(), table["part_terms"][0].as_py()
    lists, absent = [], []
    for row in range(table.num_rows):
        known = table["words"][row].as_py(), table["lang_terms"][row].as_py()
        lists.append((table["terms"][row].values.to_numpy(), shares(table["counts"][row].values.to_numpy(), *known)))
        absent.append(shares(np.zeros(1), *known))
    pairs = [(a, b) for a in range(len(names)) for b in range(a) if blocks[a] == blocks[b][::-1]]
    return pa.table({
        "lang": pa.array([table["lang"][0].as_py()] * len(pairs), pa.string()),
        "source_a": pa.array([names[a] for a, _ in pairs], pa.string()),
        "source_b": pa.array([names[b] for _, b in pairs], pa.string()),
        "value": pa.array([divergence(lists[a], lists[b], (absent[a], absent[b]), part_terms) for a, b in pairs], pa.int64()),
    })


def _typical_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terms of each list that may be among the source's first, ties included."""
    for batch in batches:
        rows, terms, values = [], [], []
        for row in range(batch.num_rows):
            get = lambda name: batch.column(name)[row]
            own, every = get("terms").values.to_numpy(), get("all_terms").values.to_numpy()
            p = shares(get("counts").values.to_numpy(), get("words").as_py(), get("lang_terms").as_py())
            q = shares(get("all_counts").values.to_numpy(), get("lang_words").as_py(), get("lang_terms").as_py())
            q = q[gallop(every, own)]
            own, value = own[p > q], gap(p, q)[p > q]
            if len(own) > TERMS_SHOWN:
                first = value >= np.partition(value, -TERMS_SHOWN)[-TERMS_SHOWN]
                own, value = own[first], value[first]
            rows += [row] * len(own)
            terms.append(own)
            values.append(value)
        columns = [batch.column(c).take(pa.array(rows, pa.int64())) for c in ("lang", "source")]
        columns += [pa.array(np.concatenate(c), pa.int64()) for c in (terms, values)]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "value"])


def term_names(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(term, item) for at least all hashes ``term`` in ``wanted``, found by reading the texts again.

    A bitmap of fixed size tells the tasks which terms to name, however many are wanted.
    """
    slot = F.pmod("term", F.lit(FILTER_BITS))
    bits = wanted.groupBy(F.shiftright(slot, 3).alias("byte")).agg(
        F.bit_or(F.expr(f"shiftleft(1, cast(pmod(term, {FILTER_BITS}) & 7 AS int))")).alias("bits")
    ).toPandas()
    bitmap = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    bitmap[bits["byte"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.uint8)
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slice_ in text_slices(batch.column(0), recode=_TERM_BYTES):
                terms = _terms_of(slice_)
                slots = terms % FILTER_BITS
                hit = np.flatnonzero((shared.value[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1)
                found, first = np.unique(terms[hit], return_index=True)
                columns = [pa.array(found), pa.array(slice_.words_at(hit[first]), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["term", "item"])

    return texts.select("text").mapInArrow(run, "term long, item string").distinct()


def audit_sources(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Each source against the others of its language, and the terms that set it apart.

    Returns lang, source, part, item, value and rank. In the part ``pair`` the items are
    all other sources of the language and their divergence. In the part ``term`` they are
    the ten terms that the source uses most above the language's own share. Higher values
    come first, equal ones by item. Only terms in at least ten documents of the language
    count, compared with A-Z lower-cased. Nulls are read as empty strings; a source without
    terms is compared like any other, and an empty table gives no rows.
    """
    texts = docs.select(_text(lang_col, "lang"), _text(source_col, "source"), _text(text_col, "text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    lists = written(term_lists(texts, max(16, size // RANGE_BYTES)), "term-lists")

    used = F.aggregate("counts", F.lit(0).cast("long"), lambda total, count: total + count)
    sizes = lists.groupBy("lang", "source").agg(F.sum(used).alias("words"), F.sum(F.size("terms")).alias("lang_terms"))
    langs = sizes.filter("source IS NULL").select("lang", F.col("words").alias("lang_words"), "lang_terms")
    sizes = sizes.filter("source IS NOT NULL").drop("lang_terms")
    groups = texts.select("lang", "source").distinct()
    groups = written(groups.join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0), "source-sizes")

    every = lists.filter("source IS NULL AND size(terms) > 0")
    every = every.select("lang", "part", F.col("terms").alias("all_terms"), F.col("counts").alias("all_counts"))
    own = lists.filter("source IS NOT NULL")
    known = checked_broadcast(groups)
    first = own.join(every, ["lang", "part"]).join(known, ["lang", "source"])
    first = first.mapInArrow(_typical_terms, "lang string, source string, term long, value long")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    first = written(first.withColumn("rank", F.rank().over(by_value)).filter(F.col("rank") <= TERMS_SHOWN), "typical-terms")
    terms = first.join(term_names(texts, first), "term").select("lang", "source", F.lit("term").alias("part"), "item", "value")

    # Sources without common terms in a range still differ there from those that have some.
    parts = every.select("lang", "part", F.size("all_terms").alias("part_terms")).join(known, "lang")
    none = F.array().cast("array<long>")
    full = parts.join(own, ["lang", "source", "part"], "left").withColumns({c: F.coalesce(c, none) for c in ("terms", "counts")})
    # Every two blocks of a language's sources meet once in each range. A join of the lists with
    # themselves would read both sources' terms again for each pair.
    blocks = checked_broadcast(groups.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SOURCES).alias("blocks")))
    dealt = full.join(blocks, "lang").withColumn("block", F.pmod(F.xxhash64("source"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    priced = dealt.groupBy("lang", "part", F.least("block", "other"), F.greatest("block", "other")).applyInArrow(
        _compare_sources, "lang string, source_a string, source_b string, value long"
    )
    both_ways = F.array(*[F.struct(F.col(a).alias("source"), F.col(b).alias("item"))
                          for a, b in (("source_a", "source_b"), ("source_b", "source_a"))])
    priced = priced.select("lang", "value", F.explode(both_ways).alias("pair")).select("lang", "pair.*", "value")
    # A language without common terms has no lists, yet its sources have their place in the result.
    names = groups.select("lang", "source")
    pairs = names.join(names.withColumnRenamed("source", "item"), "lang").filter("source != item")
    pairs = pairs.withColumn("value", F.lit(0).cast("long")).unionByName(priced)
    pairs = pairs.groupBy("lang", "source", F.lit("pair").alias("part"), "item").agg(F.sum("value").alias("value"))

    rank = F.row_number().over(by_value.orderBy(F.desc("value"), "item"))
    terms = terms.withColumn("rank", rank).filter(F.col("rank") <= TERMS_SHOWN)
    return pairs.withColumn("rank", rank).unionByName(terms)


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of the documents differ within each language."""
    return audit_sources(read_table(spark, tables_dir, "documents"))
