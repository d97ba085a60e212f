"""Similarity join of documents on the Jaccard similarity of their word shingles.

Two documents link when their sets of five-word shingles overlap by four fifths of
the union. The join finds every such link's component without comparing all pairs:

* Shingles have a global order: rare before frequent, then by hash. Similar sets must
  share a shingle near the beginning of that order, so a short prefix of each set is
  indexed by single shingles.
* Sets that consist of frequent shingles alone would meet in very large buckets. They
  are indexed by pairs of neighbouring shingles over a longer prefix instead.
* Sets that meet are compared exactly, first each with one set of its bucket, and then
  only across components that are still apart. Where very many sets meet, they are
  compared block by block, and only the links leave each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.tables import finished, numbered_rows, written
from tessera.llm.wordhash import TextSlice, mix, text_slices
from tessera.sources.files import read_table

SHINGLE_WORDS = 5
# A shingle in this many documents is frequent. The bound rises, in doublings, until
# the frequent ones fit into the table that every task gets. It changes the order of
# shingles and so the speed, never the result.
FREQUENT = 64
MOST_FREQUENT = 1 << 20
RANGE_DOCUMENTS = 4096
FILTER_BITS = 1 << 27
STAR_ROUNDS = 2
HELD_SHINGLES = 1 << 20
# More sets than this at one key are compared in blocks, not as rows of pairs. A block
# holds about so many sets, or fewer when they are long. Neither changes the result.
CROWD = 64
BLOCK_SETS = 1024
BLOCK_SHINGLES = 1 << 21


class ShingleSets:
    """The distinct shingles of each text of a slice, in ascending order of their hash."""

    def __init__(self, texts: TextSlice):
        words = texts.span_hashes(texts.starts, texts.ends)
        owner = texts.word_texts()
        first, grams = texts.ngrams(words, SHINGLE_WORDS)
        counts = np.diff(texts.word_bounds)
        for text in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):  # too short: all words are one shingle
            own = words[texts.word_bounds[text] : texts.word_bounds[text + 1]]
            whole = np.zeros(1, dtype=np.uint64)
            for word in own:
                whole = mix(whole + word)
            first, grams = np.append(first, texts.word_bounds[text]), np.append(grams, whole)
        owner = owner[first]
        order = np.lexsort((grams, owner))
        owner, grams = owner[order], grams[order]
        new = np.ones(len(grams), dtype=bool)
        new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
        self.owner, self.grams = owner[new], grams[new]
        self.bounds = np.searchsorted(self.owner, np.arange(len(texts) + 1))
        self.sizes = np.diff(self.bounds)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.grams), dtype=np.uint64)])
        digests = mix(sums[self.bounds[1:]] - sums[self.bounds[:-1]] + self.sizes.astype(np.uint64))
        self.set_ids = digests.view(np.int64)

    def keys(self, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The index entries of all sets, as key and text, and each text's number of single keys.

        With misses = size // 5, similar sets differ from each other by at most that
        many own shingles. Either they share a rare shingle, and then one among the
        first misses + 1 rare ones. Or all their rare shingles differ, which leaves so
        few differences that two shared frequent ones follow each other in both sets
        within the bound below.
        """
        short = (self.grams >> np.uint64(32)).astype(np.uint32)
        place = np.searchsorted(frequent, short)
        common = np.zeros(len(short), dtype=bool)
        inside = place < len(frequent)
        common[inside] = frequent[place[inside]] == short[inside]

        rare = np.concatenate([[0], np.cumsum(~common)])
        rare_before = rare[:-1] - rare[self.bounds[self.owner]]
        misses = self.sizes // 5
        single = ~common & (rare_before <= misses[self.owner])

        at = np.flatnonzero(common)
        at, after = at[:-1], at[1:]
        owner = self.owner[at]
        n_rare = np.diff(rare[self.bounds])
        rank = np.arange(len(at)) - np.searchsorted(np.flatnonzero(common), self.bounds[owner])
        reach = (self.sizes + 3 * misses) // 4 + 1 - 2 * n_rare
        pair = (self.owner[after] == owner) & (n_rare <= misses)[owner] & (rank <= reach[owner])
        at, after = at[pair], after[pair]
        pairs = mix(self.grams[at] * np.uint64(3) + self.grams[after])
        keys, owners = np.concatenate([self.grams[single], pairs]), np.concatenate([self.owner[single], self.owner[at]])
        return keys, owners, np.bincount(self.owner[single], minlength=len(self.sizes))


def _sets(column: pa.Array) -> Iterator[ShingleSets]:
    for texts in text_slices(column, lower=True):
        yield ShingleSets(texts)


def _in_ranges(values: np.ndarray, data: np.ndarray, ranges: int) -> pa.RecordBatch:
    """Rows of (range, bytes) that deal ``data`` out by the size of ``values``."""
    part = ((values >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(ranges + 1, dtype=np.uint64))
    data = data[order]
    filled = np.flatnonzero(np.diff(bounds))
    blobs = [data[bounds[i] : bounds[i + 1]].tobytes() for i in filled]
    return pa.RecordBatch.from_arrays([pa.array(filled, pa.int64()), pa.array(blobs, pa.binary())], ["part", "data"])


def frequent_shingles(texts: DataFrame, ranges: int) -> np.ndarray:
    """The upper 32 bits of the hashes of all frequent shingles, in order."""

    def dealt(held: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(held), return_counts=True)
        found = np.repeat(found, np.minimum(n, FREQUENT))  # more would change nothing
        return _in_ranges(found.astype(np.uint64) << np.uint64(32), found, ranges)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for sets in _sets(batch.column(1)):
                held.append((sets.grams >> np.uint64(32)).astype(np.uint32))
                if sum(map(len, held)) > HELD_SHINGLES:
                    yield dealt(held)
                    held = []
        if held:
            yield dealt(held)

    def merge(table: pa.Table) -> pa.Table:
        data = np.concatenate([np.frombuffer(b.as_py(), dtype=np.uint32) for b in table["data"]])
        found, n = np.unique(data, return_counts=True)
        often = n >= FREQUENT
        return pa.table({"gram": found[often].astype(np.int64), "n": n[often]})

    counted = texts.mapInArrow(count, "part long, data binary").groupBy("part").applyInArrow(merge, "gram long, n long")
    counted = written(counted, "frequent-shingles")
    bound = FREQUENT
    while counted.filter(F.col("n") >= bound).count() > MOST_FREQUENT:
        bound *= 2
    return np.sort(counted.filter(F.col("n") >= bound).select("gram").toPandas()["gram"].to_numpy(dtype=np.uint32))


def shared_keys(texts: DataFrame, frequent: Broadcast, ranges: int) -> DataFrame:
    """(key, set_id, size, singles) of all index entries whose key more than one distinct set has."""
    entry = np.dtype([("key", "<u8"), ("set_id", "<i8"), ("size", "<i4"), ("singles", "<i4")])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sets in _sets(batch.column(1)):
                _, once = np.unique(sets.set_ids, return_index=True)
                keys, owner, singles = sets.keys(frequent.value)
                own = np.isin(owner, once)
                owner = owner[own]
                rows = np.empty(len(owner), dtype=entry)
                rows["key"], rows["set_id"] = keys[own], sets.set_ids[owner]
                rows["size"], rows["singles"] = sets.sizes[owner], singles[owner]
                yield _in_ranges(rows["key"], rows, ranges)

    def merge(table: pa.Table) -> pa.Table:
        rows = np.concatenate([np.frombuffer(b.as_py(), dtype=entry) for b in table["data"]])
        rows = rows[np.lexsort((rows["set_id"], rows["key"]))]
        again = (rows["key"][1:] == rows["key"][:-1]) & (rows["set_id"][1:] == rows["set_id"][:-1])
        rows = rows[np.concatenate([[True], ~again])]
        same = rows["key"][1:] == rows["key"][:-1]
        rows = rows[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
        return pa.table({"key": rows["key"].view(np.int64)} | {c: rows[c] for c in ("set_id", "size", "singles")})

    indexed = texts.mapInArrow(index, "part long, data binary").groupBy("part")
    return indexed.applyInArrow(merge, "key long, set_id long, size int, singles int")


def _plausible() -> Column:
    """Whether sets a and b can be similar, given how many keys they share.

    Of the two, take the one whose single keys end first in the global order. Those of
    its single keys that are not shared are missing from the other set, and similar sets
    of these sizes may miss only so many.
    """
    n_a, n_b = F.col("size_a"), F.col("size_b")
    least_a = F.col("singles_a") - (n_a - 0.8 * n_b) / 1.8
    least_b = F.col("singles_b") - (n_b - 0.8 * n_a) / 1.8
    return (5 * F.least(n_a, n_b) >= 4 * F.greatest(n_a, n_b)) & (F.col("shared") + 1e-6 >= F.least(least_a, least_b))


def _slot(row: str) -> Column:
    return F.pmod(F.xxhash64(row), F.lit(FILTER_BITS))


def _row_filter(rows: DataFrame) -> np.ndarray:
    """A bitmap of 16 MB that tells which texts are surely not among ``rows``.

    However many there are, at most that much reaches the driver; when the map fills
    up, it only rules out less.
    """
    slots = rows.select(_slot("row").alias("slot"))
    words = slots.groupBy(F.floor(F.col("slot") / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 AS int))")).alias("bits")
    )
    found = words.toPandas()
    bitmap = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    bitmap[found["word"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64)
    return bitmap


def _members(texts: DataFrame) -> DataFrame:
    """(id, set_id, n_shingles) of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for sets in _sets(batch.column(1)):
                ids = batch.column(0).slice(row, len(sets.sizes))
                columns = [ids, pa.array(sets.set_ids), pa.array(sets.sizes.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "set_id", "n_shingles"])
                row += len(sets.sizes)

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {id_type}, set_id long, n_shingles long")


def _shingles_of(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """(set_id, grams) of the texts in ``rows`` and perhaps a few more."""
    wanted = texts.sparkSession.sparkContext.broadcast(_row_filter(rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column(0).to_numpy()
            hit = (wanted.value[slots // 64] >> (slots % 64)) & 1
            for sets in _sets(batch.column(1).filter(pa.array(hit == 1))):
                short = (sets.grams >> np.uint64(32)).astype(np.uint32)
                bounds = zip(sets.bounds[:-1].tolist(), sets.bounds[1:].tolist())
                grams = pa.array([np.sort(short[a:b]).tobytes() for a, b in bounds], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(sets.set_ids), grams], ["set_id", "grams"])

    return texts.select(_slot("id.row").alias("slot"), "text").mapInArrow(run, "set_id long, grams binary")


def _fetch_sets(wanted: DataFrame, texts: DataFrame, members: DataFrame) -> DataFrame:
    """(set_id, grams) of at least all sets in ``wanted``, each once."""
    rows = members.join(wanted.distinct(), "set_id").groupBy("set_id").agg(F.min("id.row").alias("row"))
    return written(_shingles_of(texts, rows), "compared-sets").dropDuplicates(["set_id"])


def _similar(pairs: DataFrame, texts: DataFrame, members: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets whose intersection is at least four fifths of their union."""
    pairs = written(pairs, "candidate-pairs")
    sets = _fetch_sets(pairs.select(F.col("a").alias("set_id")).unionAll(pairs.select("b")), texts, members)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = np.frombuffer(a.as_py(), np.uint32), np.frombuffer(b.as_py(), np.uint32)
                both = len(np.intersect1d(a, b, assume_unique=True))
                similar.append(100 * both >= 80 * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    left = sets.select(F.col("set_id").alias("a"), F.col("grams").alias("grams_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("grams").alias("grams_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "grams_a", "grams_b")
    return both.mapInArrow(compare, "a long, b long")


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of ``sets`` have in common, as a square matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    place, owner = (np.cumsum(shared) - 1)[place[shared[place]]], owner[shared[place]]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    common = np.diag([float(len(s)) for s in sets]).astype(np.float32)
    width = 4096
    for first in range(0, int(shared.sum()), width):
        own = slice(*np.searchsorted(place, [first, first + width]))
        has = np.zeros((len(sets), width), dtype=np.float32)
        has[owner[own], place[own] - first] = 1
        common += has @ has.T
    np.fill_diagonal(common, [len(s) for s in sets])
    return common


def _link_block(block: pa.Table) -> pa.Table:
    """Links every set of a block to the first one that it reaches through similar sets."""
    ids = block["set_id"].to_numpy()
    common = common_counts([np.frombuffer(g.as_py(), np.uint32) for g in block["grams"]])
    sizes = common.diagonal()
    similar = 100 * common >= 80 * (sizes[:, None] + sizes[None, :] - common)
    first, before = np.arange(len(ids)), None
    while before is None or (first != before).any():
        before = first
        first = np.where(similar, first[None, :], len(ids)).min(axis=1)
    moved = first != np.arange(len(ids))
    return pa.table({"a": ids[moved], "b": ids[first[moved]]})


def _similar_in_crowds(crowds: DataFrame, texts: DataFrame, members: DataFrame) -> DataFrame:
    """Links (a, b) that join all similar sets with a common key.

    ``crowds`` has the columns key, set_id, size, ``low`` (the same for keys with mostly
    the same sets) and ``n_sets`` of the key. Keys of the same ``low`` are taken together
    where that saves comparisons. Each crowd is dealt into blocks, and every two blocks
    meet in one task.
    """
    work = crowds.groupBy("low", "set_id").agg(F.sum("n_sets").alias("work"))
    work = work.groupBy("low").agg((F.count(F.lit(1)) * F.count(F.lit(1)) > F.sum("work")).alias("apart"))
    crowd = F.struct("low", F.when(F.col("apart"), F.col("key")).alias("key")).alias("crowd")
    placed = written(crowds.join(work, "low").select(crowd, "set_id", "size").distinct(), "crowds")
    needed = F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES)
    blocks = placed.groupBy("crowd").agg(F.ceil(needed).alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    # With several blocks, two different ones at a time also cover the pairs inside each.
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda x: (x != own) | (F.col("blocks") == 1))
    dealt = placed.join(blocks, "crowd").select("crowd", "set_id", own.alias("own"), F.explode(others).alias("other"))
    sets = _fetch_sets(placed.select("set_id"), texts, members)
    cells = dealt.join(sets, "set_id").groupBy("crowd", F.least("own", "other"), F.greatest("own", "other"))
    return cells.applyInArrow(_link_block, "a long, b long")


def similar_sets(entries: DataFrame, texts: DataFrame, members: DataFrame) -> DataFrame:
    """Maps sets to the ``root`` of their component, given all sets that share a key."""
    spark = entries.sparkSession
    links = spark.createDataFrame([], "a long, b long")
    roots = spark.createDataFrame([], "node long, root long")
    sizes = ["size", "singles"]
    for turn in range(STAR_ROUNDS + 1):
        placed = entries.join(roots, F.col("set_id") == F.col("node"), "left").select(
            "key", "set_id", *sizes, F.coalesce("root", "set_id").alias("root")
        )
        # Each key's sets meet one of them, another one each time. Keys within one component are done.
        order = F.xxhash64("set_id", F.lit(turn))
        hub = [F.min_by(c, order).alias(f"{c}_b") for c in ["set_id", *sizes, "root"]]
        spread = [F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("n_sets")]
        hubs = placed.groupBy("key").agg(*hub, *spread)
        apart = written(placed.join(hubs.filter("low != high").drop("high"), "key"), "sets-apart")
        entries = apart.select("key", "set_id", *sizes)
        renamed = {"set_id": "a", "root": "root_a"} | {c: f"{c}_a" for c in sizes}
        if turn < STAR_ROUNDS:
            met = apart.withColumnsRenamed(renamed | {"set_id_b": "b"}).filter("root_a != root_b")
        else:  # whatever is left is compared with all sets of other components that it meets
            few = apart.filter(F.col("n_sets") <= CROWD)
            one = few.select("key", *[F.col(c).alias(n) for c, n in renamed.items()])
            other = few.select("key", F.col("set_id").alias("b"), *[F.col(c).alias(f"{c}_b") for c in ["root", *sizes]])
            met = one.join(other, "key").filter("root_a < root_b")
        known = ["a", "b", "size_a", "size_b", "singles_a", "singles_b"]
        pairs = met.groupBy(*known).agg(F.count(F.lit(1)).alias("shared")).filter(_plausible())
        if turn < STAR_ROUNDS:
            pairs = pairs.groupBy("a").agg(F.max_by("b", "shared").alias("b"))

        def similar() -> DataFrame:
            found = _similar(pairs.select("a", "b"), texts, members)
            if turn < STAR_ROUNDS:
                return found
            return found.unionAll(_similar_in_crowds(apart.filter(F.col("n_sets") > CROWD), texts, members))

        found = finished(similar, "similar-sets")
        if not found.isEmpty():
            links = links.unionAll(found)
            roots = finished(lambda: connected_components(links), "components")
    return roots


def near_duplicate_groups(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The component of every row under links of at least 0.8 similarity.

    Returns one row per input row: ``id`` (a struct of ``doc`` and ``row``, the row's
    place in the input), ``n_shingles``, ``component_id`` (the smallest id in the
    component) and ``kept``, true for one row of each component. Words are compared
    with A-Z lower-cased. A text of one to four words is a single shingle. A text
    without words, or a null, links with nothing. The comparison relies on hashes of
    32 bits for each shingle, which may err by one shingle in thousands of long pairs.
    """
    return _groups(numbered_rows(docs.select(id_col, text_col)), text_col, id_col)


def _groups(rows: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """The groups of ``numbered_rows``, whose numbers they keep."""
    return finished(lambda: _find_groups(rows, text_col, id_col), "near-duplicate-groups")


def _find_groups(rows: DataFrame, text_col: str, id_col: str) -> DataFrame:
    doc = F.col("doc")
    texts = rows.select(
        F.struct(doc.getField(id_col).alias("doc"), "row").alias("id"),
        doc.getField(text_col).cast("string").alias("text"),
    )
    context = rows.sparkSession.sparkContext
    ranges = max(16, rows.count() // RANGE_DOCUMENTS)
    frequent = context.broadcast(frequent_shingles(texts, ranges))
    entries = written(shared_keys(texts, frequent, ranges), "shared-keys")
    members = written(_members(texts), "shingle-sets")
    roots = similar_sets(entries, texts, members)
    placed = members.join(roots, F.col("set_id") == F.col("node"), "left").select(
        "id", "n_shingles", F.coalesce("root", "set_id").alias("root")
    )
    rank = F.coalesce(F.col("id.doc"), F.lit(2**63 - 1))
    groups = placed.filter("n_shingles > 0").groupBy("root").agg(
        F.min("id.doc").alias("component_id"), F.min_by("id.row", rank).alias("first_row")
    )
    alone = F.col("n_shingles") == 0
    return placed.join(groups, "root", "left").select(
        "id", "n_shingles",
        F.when(alone, F.col("id.doc")).otherwise(F.col("component_id")).alias("component_id"),
        (alone | (F.col("id.row") == F.col("first_row"))).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row of each component of near-duplicates, with all its columns."""
    rows = numbered_rows(docs)
    dropped = _groups(rows, text_col, id_col).filter("NOT kept").select("id.row")
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select(F.col("id.doc").alias("doc_id"), "n_shingles", "component_id", "kept")
