"""Mixing sources to target weights by pivotal dependent rounding.

A source's target, divided by its size, says how often each of its documents should
be taken on average. The whole part is taken outright. The rest is a probability,
and rounding every document on its own would miss the target by chance. Instead,
pairs of documents trade words: a random amount moves from one to the other, just
enough that one of them is fully in or out, and the other goes on with what is left.
The words taken in total never change.

Pairs are formed inside small blocks, whose leftovers meet again in larger blocks,
so the reduction is a tree that no single source or task dominates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import finished, numbered_rows, written
from tessera.operators.ranking import dense_index
from tessera.sources.files import read_table

RANK_WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
BLOCK_BITS = 6

# Folds a block of documents, each with a key for the random choices, an id, its words
# and the probability p to be taken, into the settled documents and one leftover. ``rise`` moves words to the
# leftover, otherwise they move to the next document; p * words stays the same in sum.
_SETTLE_BLOCK = """
aggregate(
  slice(docs, 2, size(docs)),
  named_struct('key', docs[0].key, 'id', docs[0].id, 'words', docs[0].words, 'p', docs[0].p,
               'done', cast(array() AS array<struct<id: bigint, taken: int>>)),
  (rest, doc) -> transform(
    transform(
      array(named_struct(
        'up', least((1 - rest.p) * rest.words, doc.p * doc.words),
        'down', least(rest.p * rest.words, (1 - doc.p) * doc.words))),
      m -> named_struct('up', m.up, 'down', m.down,
        'rise', pmod(xxhash64(rest.key, doc.key), 1048576) / 1048576D * (m.up + m.down) < m.down)),
    m -> CASE WHEN IF(m.rise, (1 - rest.p) * rest.words <= doc.p * doc.words,
                              rest.p * rest.words <= (1 - doc.p) * doc.words)
      THEN named_struct('key', doc.key, 'id', doc.id, 'words', doc.words,
        'p', doc.p + IF(m.rise, -m.up, m.down) / doc.words,
        'done', array_append(rest.done, named_struct('id', rest.id, 'taken', IF(m.rise, 1, 0))))
      ELSE named_struct('key', rest.key, 'id', rest.id, 'words', rest.words,
        'p', rest.p + IF(m.rise, m.up, -m.down) / rest.words,
        'done', array_append(rest.done, named_struct('id', doc.id, 'taken', IF(m.rise, 0, 1))))
      END)[0])
"""

# Decides on the last few documents of a source, from the longest to the shortest:
# one is taken if its words are still needed, or if leaving it out would miss by more.
_SETTLE_LAST = """
aggregate(
  docs,
  named_struct('need', aggregate(docs, 0D, (sum, d) -> sum + d.p * d.words),
               'left', aggregate(docs, 0D, (sum, d) -> sum + d.words),
               'done', cast(array() AS array<struct<id: bigint, taken: int>>)),
  (rest, doc) -> transform(
    array(rest.need >= doc.words OR doc.words - rest.need < rest.need - (rest.left - doc.words)),
    take -> named_struct('need', rest.need - IF(take, doc.words, 0), 'left', rest.left - doc.words,
      'done', array_append(rest.done, named_struct('id', doc.id, 'taken', IF(take, 1, 0)))))[0])
"""


def source_targets(sources: DataFrame, total_share: float, most_repeats: float) -> DataFrame:
    """Adds ``target`` to rows of (source_size, weight).

    Targets are in proportion to the weights and add up to ``total_share`` of all
    sizes, but none exceeds ``most_repeats`` times its source's size: what such a
    source cannot take goes to the others, again by weight.
    """
    most = F.col("source_size") * float(most_repeats)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0  # words for each unit of weight
    while True:
        full = F.col("weight") * level >= most
        taken, weight = sources.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        raised = (total * total_share - (taken or 0.0)) / weight if weight else level
        if raised <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), most))
        level = raised


def take_copies(
    docs: DataFrame,
    size: Column,
    source_col: str = "source",
    rank_weights: tuple[float, ...] = RANK_WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_repeats: float = MOST_REPEATS,
    id_col: str = "doc_id",
    content: Column | None = None,
) -> DataFrame:
    """How often the mix takes each row.

    Sources in code point order, null last, weigh ``rank_weights`` in turn. Returns
    one row per input row: ``doc`` (a struct of its columns), ``size``,
    ``source_size``, ``target`` of the source and the number of ``copies``. Words
    taken from a source come within a short document of its target. Rows without
    words never matter for it and get the whole part of the average.

    The choices follow from ``id_col``, so the same rows in any order and layout give
    the same result. Rows that share an id, or have none, are told apart by source,
    size and ``content``, by default a hash of all columns.
    """
    source = F.col(f"`{source_col}`").cast("string")
    rows = written(
        docs.select(
            F.struct("*").alias("doc"),
            F.monotonically_increasing_id().alias("_id"),
            F.when(source.isNull(), "1").otherwise(F.concat(F.lit("0"), source)).alias("_source"),
            size.cast("long").alias("size"),
            F.col(f"`{id_col}`").cast("string").alias("_name"),
            (F.xxhash64(F.struct("*").cast("string")) if content is None else content).alias("_content"),
        ),
        "mix-rows",
    )
    sizes = rows.groupBy("_source").agg(F.sum("size").alias("source_size"))
    ranked = dense_index(sizes, "_source", "_rank")
    turn = F.pmod("_rank", F.lit(len(rank_weights))) + 1
    weight = F.element_at(F.array([F.lit(float(w)) for w in rank_weights]), turn.cast("int"))
    sources = source_targets(written(ranked.withColumn("weight", weight), "mix-sources"), total_share, most_repeats)
    average = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(average + 1e-9)
    sources = sources.select("_source", "source_size", "target", whole.alias("_whole"),
                             F.greatest(average - whole, F.lit(0.0)).alias("_p"))

    # Documents of similar length trade first, so that few long ones are left at the end.
    same = ["_name", "_source", "size"]
    repeat = F.row_number().over(Window.partitionBy(*same).orderBy("_content", "_id"))
    keyed = rows.filter("size > 0").withColumn("_key", F.xxhash64(*same, repeat))
    left = keyed.join(sources.filter("_p > 0"), "_source").select(
        "_source",
        F.floor(F.log2("size")).cast("int").alias("_class"),
        F.struct(
            F.col("_key").alias("key"), F.col("_id").alias("id"), F.col("size").cast("double").alias("words"), F.col("_p").alias("p")
        ).alias("_doc"),
    )
    largest = left.groupBy("_source", "_class").count().agg(F.max("count")).first()[0] or 0
    bits = max(0, math.ceil(math.log2(max(1, largest / 2**BLOCK_BITS))))
    settled = []
    while True:
        block = F.shiftrightunsigned(F.xxhash64("_doc.key"), 64 - bits) if bits else F.lit(0)
        blocks = left.groupBy("_source", "_class", block.alias("_block")).agg(F.sort_array(F.collect_list("_doc")).alias("docs"))
        folded = written(blocks.select("_source", "_class", F.expr(_SETTLE_BLOCK).alias("_rest")), "mix-blocks")
        settled.append(folded.select(F.inline("_rest.done")))
        left = folded.select("_source", "_class", F.struct("_rest.key", "_rest.id", "_rest.words", "_rest.p").alias("_doc"))
        if not bits:
            break
        bits = max(0, bits - BLOCK_BITS)
    by_length = F.reverse(F.array_sort(F.collect_list(F.struct("_doc.words", "_doc.key", "_doc.id", "_doc.p"))))
    last = left.groupBy("_source").agg(by_length.alias("docs")).select(F.expr(_SETTLE_LAST).alias("_rest"))
    settled.append(last.select(F.inline("_rest.done")))
    chosen = settled[0]
    for more in settled[1:]:
        chosen = chosen.unionAll(more)
    chosen = chosen.filter("taken = 1").select(F.col("id").alias("_id"), "taken")
    return (
        rows.join(sources, "_source")
        .join(chosen, "_id", "left")
        .select("doc", "size", "source_size", "target", (F.col("_whole") + F.coalesce("taken", F.lit(0))).alias("copies"))
    )


def count_words(text: Column) -> Column:
    """Runs of characters other than space and the ASCII controls 9 to 13."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def mix_documents(
    docs: DataFrame, text_col: str = "text", source_col: str = "source", id_col: str = "doc_id"
) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the mix takes it."""
    rows = numbered_rows(docs)
    text, source = F.col("doc").getField(text_col), F.col("doc").getField(source_col)
    sized = rows.select(
        "row", F.col("doc").getField(id_col).alias("doc_id"), source.alias("source"), count_words(text).alias("words"),
        F.xxhash64(F.col("doc").cast("string")).alias("content"),
    )
    # Stored first, so that Spark knows its size and need not shuffle the texts to a small table.
    copies = finished(
        lambda: take_copies(sized, F.col("words"), content=F.col("content")).filter("copies > 0").select("doc.row", "copies"),
        "mix-copies",
    )
    repeated = rows.join(copies, "row").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select("doc.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that the mix takes of every document, repeats counted."""
    docs = read_table(spark, tables_dir, "documents")
    docs = docs.select("doc_id", "source", count_words(F.col("text")).alias("words"))
    taken = take_copies(docs, F.col("words"))
    return taken.select(
        "doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )
