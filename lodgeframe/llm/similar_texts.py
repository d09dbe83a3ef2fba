"""Near-duplicate texts: an exact Jaccard join on word n-grams by vertical partitioning.

All n-grams get one global order, rare ones first. Two sets can only be similar
if they share an n-gram among the first few of each, so only those beginnings are
compared to find candidates. A bitmap of the parity of n-grams per class bounds how
much two sets can share and drops most candidates at little cost, none of them
similar. To verify the others, the n-grams are cut into fragments; each fragment
counts its part of a pair's overlap separately and the parts are summed per pair.

Copies would make a number of pairs that grows with the square of their number.
Texts with equal sets are therefore one node, each n-gram first links its
texts to one centre, and after that only pairs between different components are
compared. The components are those of all similar pairs: a pair that is left
out lies inside one component already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeframe.llm.shingles import mix, shingle_sets
from lodgeframe.session import checkpoint_root, new_work_path

_COUNTER_BITS = 22
_COUNTER_PARTS = 64
_FRAGMENT_BITS = 3
_MEMBER_BITS = 24


def similar_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id.

    Two texts link when they share at least ``percent`` of the union of their
    shingles. ``component_id`` is the smallest id reachable by links, itself
    included. Texts without words have no shingles and link with nothing; texts
    with fewer words than a shingle have one shingle of all words. Rows with
    a null id take part in no link and have a null component. Other columns of
    ``docs`` are not read.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    levels = spark.sparkContext.broadcast(_frequency_levels(chosen, shingle_words))
    work = new_work_path(spark, "similar-texts")
    chosen.mapInArrow(_beginnings(levels, shingle_words, percent),
                      "doc_id long, n long, sum long, xor long, parity array<long>, first array<long>").write.parquet(f"{work}/sets")
    levels.unpersist()
    sets = spark.read.parquet(f"{work}/sets")

    # Equal sets are one node, named by the smallest id.
    signature = ["n", "sum", "xor"]
    nodes = sets.filter((F.col("n") > 0) & F.col("doc_id").isNotNull()).groupBy(*signature).agg(F.min("doc_id").alias("node"))
    has_place = (F.col("n") > 0) & F.col("doc_id").isNotNull()
    copies = sets.filter(has_place).select("doc_id", *signature).join(nodes, signature).filter("doc_id != node").drop("node")
    single = sets.filter(has_place).join(copies, ["doc_id", *signature], "left_anti")
    postings = single.select("doc_id", "n", F.posexplode("first").alias("at", "gram"))

    # Around each n-gram, the text with the fewest rarer n-grams is the centre. One exchange serves both the
    # minimum and the join; an n-gram has one row per text at most, so none outweighs the others by much.
    postings = postings.repartition("gram")
    centres = postings.groupBy("gram").agg(F.count(F.lit(1)).alias("texts"), F.min(F.struct("at", "n", "doc_id")).alias("centre"))
    postings.join(centres.filter("texts > 1"), "gram").select(
        "gram", "at", "n", "doc_id", *[F.col(f"centre.{c}").alias(f"centre_{c}") for c in ("at", "n", "doc_id")]
    ).write.parquet(f"{work}/around")
    around = spark.read.parquet(f"{work}/around")
    tried = _possible(_pairs(around, "centre_", percent), sets, percent).checkpoint()
    links = _verified(chosen, tried, shingle_words, percent).checkpoint()
    labels = components(links)

    # What is still apart is compared across components: texts outside their centre's component with all others.
    def labelled(rows: DataFrame, column: str, name: str) -> DataFrame:
        own = labels.select(F.col("node").alias(column), F.col("component").alias(name))
        return rows.join(own, column, "left").withColumn(name, F.coalesce(name, column))

    placed = labelled(around, "doc_id", "component")
    outside = (labelled(placed, "centre_doc_id", "centre_component").filter("component != centre_component")
               .select("gram", *[F.col(c).alias(f"other_{c}") for c in ("at", "n", "doc_id", "component")]))
    across = placed.join(outside, "gram").filter("component != other_component")
    untried = _pairs(across, "other_", percent).join(tried, ["a", "b"], "left_anti")
    more = _verified(chosen, _possible(untried, sets, percent).checkpoint(), shingle_words, percent)
    final = components(links.unionByName(more).checkpoint())

    grouped = nodes.join(final, "node", "left").select(*signature, F.coalesce("component", "node").alias("component"))
    placed = sets.filter(has_place).select("doc_id", *signature).join(grouped, signature)
    alone = sets.filter(~has_place).select("doc_id", "n", F.col("doc_id").alias("component"))
    return placed.select("doc_id", "n", "component").unionByName(alone).select(
        "doc_id", F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


def without_similar(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row of each group of similar texts, with all its columns: the one with the smallest id, null ids last.

    Every row is judged by its own text, so repeated and null ids neither hide a copy nor drop another text.
    """
    spark = docs.sparkSession
    work = new_work_path(spark, "numbered-texts")
    # Saved, because numbers given again after a lost task could differ.
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")
    texts = rows.select("row", F.col("doc")[text_column].alias("text"))
    similar_groups(texts, shingle_words, percent, "row", "text").select(F.col("doc_id").alias("row"), "component_id").write.parquet(f"{work}/groups")
    own = spark.read.parquet(f"{work}/groups").join(rows.select("row", F.col("doc")[id_column].alias("id")), "row")
    first = own.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "row")).alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select("doc.*")


def _frequency_levels(texts: DataFrame, words: int) -> np.ndarray:
    """For each of 4 million classes of n-grams, the rounded logarithm of how often they occur in all texts.

    The table has a fixed size at any corpus size. It only orders n-grams, any
    fixed order gives the same result; a good one makes fewer candidates.
    """
    size = 1 << _COUNTER_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, dtype=np.uint32)
        for batch in batches:
            for grams in shingle_sets(batch.column(0), words):
                np.add.at(counts, grams >> np.uint64(64 - _COUNTER_BITS), np.uint32(1))
        if counts.any():
            yield _parts(counts.reshape(_COUNTER_PARTS, -1))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                numbers = np.frombuffer(counts.as_py(), dtype="<u4").astype(np.int64)
                total[part] = total[part] + numbers if part in total else numbers
        for part, numbers in total.items():
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([_levels(numbers).tobytes()], pa.binary())],
                                  names=["part", "counts"])

    schema = "part int, counts binary"
    rows = texts.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect()
    levels = np.zeros((_COUNTER_PARTS, size // _COUNTER_PARTS), dtype=np.uint8)
    for part, numbers in rows:
        levels[part] = np.frombuffer(numbers, dtype=np.uint8)
    return levels.ravel()


def _parts(counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(range(len(counts)), pa.int32()),
                            pa.array([part.astype("<u4").tobytes() for part in counts], pa.binary())], names=["part", "counts"])


def _levels(counts: np.ndarray) -> np.ndarray:
    return np.floor(np.log2(np.maximum(counts, 1))).astype(np.uint8)


def _beginnings(levels, words: int, percent: int):
    """Per text: the size, signature and parities of its set, and as many of its first n-grams as a similar set must meet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = levels.value
        for batch in _few_rows(batches):
            sizes, sums, xors, parities, firsts = [], [], [], [], []
            for grams in shingle_sets(batch.column(1), words):
                n = len(grams)
                keep = n - -(-percent * n // 100) + 1 if n else 0
                order = table[(grams >> np.uint64(64 - _COUNTER_BITS)).astype(np.int64)]
                chosen = grams[np.argsort(order, kind="stable")[:keep]]  # n-grams come sorted, so ties are in hash order
                sizes.append(n)
                sums.append(grams.sum(dtype=np.uint64))
                xors.append(np.bitwise_xor.reduce(mix(grams)) if n else np.uint64(0))
                parities.append(_parity(grams))
                firsts.append(chosen.view(np.int64))
            signed = [pa.array(np.array(x, dtype=np.uint64).view(np.int64)) for x in (sums, xors)]
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), *signed, _lists(parities), _lists(firsts)],
                                  names=["doc_id", "n", "sum", "xor", "parity", "first"])

    return run


def _few_rows(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Smaller batches: n-grams take several times the memory of their texts."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(rows) if rows else [], pa.int64()))


def _parity(grams: np.ndarray) -> np.ndarray:
    """One bit per class of n-grams, set if the text has an odd number of them; one to two bits per n-gram, in 64-bit words."""
    bits = 64
    while bits < len(grams):
        bits *= 2
    odd = np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view("<i8")


def _pairs(found: DataFrame, other: str, percent: int) -> DataFrame:
    """Distinct pairs (a < b) whose sizes, and places of the shared n-gram, leave room for enough overlap."""
    n, m = F.col("n"), F.col(f"{other}n")
    most = F.least(n - F.col("at"), m - F.col(f"{other}at"))
    chosen = found.filter((F.col("doc_id") != F.col(f"{other}doc_id")) & _similar(most, n, m, percent))
    first = F.col("doc_id") < F.col(f"{other}doc_id")
    return chosen.select(F.least("doc_id", f"{other}doc_id").alias("a"), F.greatest("doc_id", f"{other}doc_id").alias("b"),
                         F.when(first, n).otherwise(m).alias("n_a"), F.when(first, m).otherwise(n).alias("n_b")).distinct()


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that their parities leave room for; no similar pair is lost.

    Every bit in which two bitmaps differ stands for an n-gram at least that only
    one of the texts has. Of bitmaps of two lengths the longer one is folded once;
    pairs that differ more in length are kept.
    """
    for side in ("a", "b"):
        own = sets.select(F.col("doc_id").alias(side), F.col("n").alias(f"n_{side}"), F.col("parity").alias(f"parity_{side}"))
        pairs = pairs.join(own, [side, f"n_{side}"])
    size = F.least(F.size("parity_a"), F.size("parity_b"))

    def folded(name: str) -> Column:
        halves = F.slice(name, F.lit(1), size), F.slice(name, size + 1, size)
        return F.when(F.size(name) == 2 * size, F.zip_with(*halves, lambda x, y: x.bitwiseXOR(y))).otherwise(F.col(name))

    differing = F.zip_with(folded("parity_a"), folded("parity_b"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(differing, F.lit(0), lambda total, bits: total + bits)
    n, m = F.col("n_a"), F.col("n_b")
    room = F.coalesce(_similar(F.floor((n + m - apart) / 2), n, m, percent), F.lit(True))
    return pairs.filter(room).select("a", "b", "n_a", "n_b").distinct()


def _similar(overlap: Column, n: Column, m: Column, percent: int) -> Column:
    return 100 * overlap >= percent * (n + m - overlap)


def _verified(texts: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar, from overlaps counted per fragment of the n-gram order."""
    members = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct()
    place = F.pmod(F.xxhash64("id"), F.lit(1 << _MEMBER_BITS))
    marks = members.groupBy(F.shiftright(place, 5).cast("int").alias("word")).agg(
        F.bit_or(F.pow(F.lit(2), place.bitwiseAND(31)).cast("long")).alias("bits")).toArrow()
    wanted = np.zeros(1 << (_MEMBER_BITS - 5), dtype=np.int64)  # fixed size; lets through every member and few others
    wanted[marks["word"].to_numpy()] = marks["bits"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(wanted)
    some = texts.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(1 << _MEMBER_BITS)).alias("place"))

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = (np.arange(1, 1 << _FRAGMENT_BITS, dtype=np.uint64) << np.uint64(64 - _FRAGMENT_BITS))
        for batch in _few_rows(batches):
            at = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((shared.value[at >> 5] >> (at & 31)) & 1 == 1))
            ids, numbers, grams = [], [], []
            for doc, own in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), words)):
                for number, part in enumerate(np.split(own, np.searchsorted(own, cuts))):
                    if len(part):
                        ids.append(doc)
                        numbers.append(number)
                        grams.append(part.view(np.int64))
            if ids:
                ends = np.cumsum([0, *map(len, grams)])
                yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(numbers, pa.int32()),
                                       pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(grams)))],
                                      names=["id", "fragment", "grams"])

    parts = some.mapInArrow(fragments, "id long, fragment int, grams array<long>")
    parts = parts.checkpoint()
    shared.unpersist()
    # Both joins use the same key, so one exchange of the fragments serves them.
    each = pairs.withColumn("fragment", F.explode(F.sequence(F.lit(0), F.lit((1 << _FRAGMENT_BITS) - 1))))
    left = parts.select(F.col("id").alias("a"), "fragment", F.col("grams").alias("grams_a"))
    right = parts.select(F.col("id").alias("b"), "fragment", F.col("grams").alias("grams_b"))
    overlaps = each.join(left, ["a", "fragment"]).join(right, ["b", "fragment"]).select(
        "a", "b", "n_a", "n_b", "fragment", F.size(F.array_intersect("grams_a", "grams_b")).alias("shared"))
    # Repeated rows of a document give a fragment twice; it counts once.
    counted = overlaps.groupBy("a", "b", "n_a", "n_b", "fragment").agg(F.max("shared").alias("shared"))
    summed = counted.groupBy("a", "b", "n_a", "n_b").agg(F.sum("shared").alias("shared"))
    return summed.filter(_similar(F.col("shared"), F.col("n_a"), F.col("n_b"), percent)).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node; a component is named by its smallest node.

    Alternates two steps until only stars are left: every node's larger
    neighbours, then its smaller ones, are linked to its smallest neighbour.
    Each step needs a minimum per node and a join, so no task holds a component.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).filter("node != to").distinct().checkpoint()
    while not _only_stars(edges):
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("least")).select("node", F.least("least", "node").alias("least"))
        larger = (both.filter("to > node").join(least, "node")
                  .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "node")
        edges = (smaller.select(F.col("to").alias("node"), F.col("least").alias("to"))
                 .unionByName(smaller.select("node", F.col("least").alias("to"))).filter("node != to").distinct().checkpoint())
    found = edges.select("node", F.col("to").alias("component"))
    return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node has one edge and leads to a node that has none: then that is its component."""
    ends = edges.select(F.inline(F.array(F.struct(F.col("node").alias("id"), F.lit(1).alias("out"), F.lit(0).alias("in")),
                                         F.struct(F.col("to").alias("id"), F.lit(0).alias("out"), F.lit(1).alias("in")))))
    used = ends.groupBy("id").agg(F.sum("out").alias("out"), F.max("in").alias("in"))
    return used.filter((F.col("out") > 1) | (F.col("out") == 1) & (F.col("in") == 1)).isEmpty()
