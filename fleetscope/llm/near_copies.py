"""Linking documents whose sets of word shingles are nearly the same, missing none.

Two sets of similar size and Jaccard similarity s differ in few shingles. PartEnum
signatures turn that into equality: for every band of sizes the shingles' hashes are
split into so many partitions that at least one of them has no more than one difference,
and that one is split into three parts. Any two of the parts make a signature, and one of
the three pairs must be free of differences: so similar sets share a signature.

There are some partitions more than that needs, so similar sets share signatures in several.
Each set leaves out its smallest and most common signatures, from as many partitions as it can spare.
A set with small signatures in more partitions than that leaves out none but small ones, as similar
sets may have left out all of theirs. The rarest signature that two similar sets share is then never
left out. Lines and passages that many texts have in common no longer bring those texts together.

Equal sets are one node from the start. Within a group of nodes that share a signature,
the first few are compared with all others, round after round, until every node of the
group is in one component or has been compared with the rest. No group is paired out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .components import connected_components
from .tables import corpus_table, stored
from .word_arrays import SLICE_TEXT_BITS, Texts, mix, slices, word_bounds, words

BAND = 1.4
LARGEST_SET = 1 << 40
HASH_BITS = np.uint64(64 - SLICE_TEXT_BITS)
SKETCH_BITS = 512
# A signature of fewer shingles says little. It is left out where a set has others to spare.
LEAST_SHINGLES = 2
# How many nodes of a group are compared with all others at first, and by how much that grows from round to round.
# Most groups are one component after the first round. A round has a dozen small jobs, so there should be few.
HUBS = 1
HUB_GROWTH = 16
# The low bits of a signature tell its partition, the next one whether its band's number is odd,
# and the one after that whether it has fewer than LEAST_SHINGLES.
PARTITION_BITS = 15
# Sets with more copies than one in so many rows sign once, so there are never more of them than this.
MANY_COPIES = 10_000


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as sorted hashes of 50 bits, and where each text's begin.

    A text with fewer than ``size`` words has one shingle, all of its words; one without words has none.
    """
    found = words(texts)
    bounds = word_bounds(found, len(texts))
    counts = np.diff(bounds)
    own = np.maximum(counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(texts)), own)
    start = np.arange(len(text)) - np.repeat(np.cumsum(own) - own, own) + bounds[text]
    hashes = np.zeros(len(text), dtype=np.uint64)
    for k in range(size):
        there = start + k < bounds[text + 1]
        hashes = mix(hashes + np.where(there, found.hashes[np.minimum(start + k, max(0, len(found) - 1))], np.uint64(k)) if len(found) else hashes)
    keys = np.sort((text.astype(np.uint64) << HASH_BITS) | (hashes >> np.uint64(64 - HASH_BITS)))
    keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << HASH_BITS)
    return keys & np.uint64((1 << int(HASH_BITS)) - 1), bounds


def sketches(hashes: np.ndarray, bounds: np.ndarray, bits: np.ndarray) -> pa.ListArray:
    """``bits`` bits (a power of two) for each set: whether an odd number of its shingles falls into each class.

    Every difference between two sets changes one bit at most, so the bits in which two
    sketches differ are never more than the differences.
    """
    text = np.repeat(np.arange(len(bits)), np.diff(bounds))
    ends = np.append(0, np.cumsum(bits))
    at = ends[text] + (hashes & (bits[text] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.zeros(ends[-1] // 8, dtype=np.uint8)
    np.bitwise_xor.at(odd, at >> 3, (1 << (at & 7)).astype(np.uint8))
    return pa.ListArray.from_arrays(pa.array((ends // 64).astype(np.int32)), pa.array(odd.view(np.int64)))


def wide_bits(sizes: np.ndarray) -> np.ndarray:
    """Two to four bits for every shingle: enough to tell most sets that are not similar."""
    return np.maximum(SKETCH_BITS, 1 << np.ceil(np.log2(np.maximum(2 * sizes, 1))).astype(np.int64))


def set_hashes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each whole set."""
    sums = np.append(np.uint64(0), np.cumsum(mix(hashes)))
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


@dataclass(frozen=True)
class Bands:
    """Size bands, and for each the number of partitions that similar sets need."""

    percent: int

    def __post_init__(self) -> None:
        lows = [1]
        while lows[-1] < LARGEST_SET:
            lows.append(max(lows[-1] + 1, int(lows[-1] * BAND)))
        object.__setattr__(self, "lows", np.array(lows))
        # |x - y| + |y - x| <= (|x| + |y|) (1 - s) / (1 + s), with both sizes below the next band.
        most = 2 * (self.lows[1:] - 1) * (100 - self.percent) // (100 + self.percent)
        needed = most // 2 + 1
        object.__setattr__(self, "differences", most)
        object.__setattr__(self, "spare", np.where(needed > 4, 2 + needed // 8, 0))
        object.__setattr__(self, "partitions", needed + self.spare)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.lows, sizes, "right") - 1

    def signatures(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All signatures of some sets, the sets that they belong to, and how many partitions each can still spare.

        That number is negative where a set can spare small signatures only.
        A set also signs in the band above if a similar set can lie there. Bands whose sets
        can't differ at all need no signature.
        """
        sizes = np.diff(bounds)
        band = self.of(np.maximum(sizes, 1))
        above = np.flatnonzero((sizes > 0) & (100 * sizes >= self.percent * self.lows[band + 1]))
        inside = np.flatnonzero(sizes > 0)
        sets, bands = np.concatenate([inside, above]), np.concatenate([band[inside], band[above] + 1])
        some = self.differences[bands] > 0
        sets, bands = sets[some], bands[some]
        if not len(sets):
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        parts = 3 * self.partitions[bands]
        first = np.cumsum(parts) - parts
        lengths = sizes[sets]
        item = np.repeat(np.arange(len(sets)), lengths)
        at = np.arange(len(item)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + bounds[sets][item]
        own = hashes[at]
        part = first[item] + (((own >> (HASH_BITS - np.uint64(32))) * parts[item].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        counts = np.bincount(part, minlength=int(parts.sum()))
        sums = np.append(np.uint64(0), np.cumsum(mix(own)))
        ends = np.cumsum(counts)
        sums = (sums[ends] - sums[ends - counts]).reshape(-1, 3)
        counts = counts.reshape(-1, 3)
        of_partition = np.repeat(np.arange(len(sets)), parts // 3)
        partition = (np.arange(len(sums)) - first[of_partition] // 3).astype(np.uint64)
        salt = mix((bands[of_partition].astype(np.uint64) << np.uint64(40)) + partition)
        slot = ((bands[of_partition] & 1).astype(np.uint64) << np.uint64(PARTITION_BITS)) | (partition & np.uint64((1 << PARTITION_BITS) - 1))
        found, small = [], []
        for a, b in ((0, 1), (0, 2), (1, 2)):
            content = mix(salt + np.uint64(a + b) + mix(sums[:, a] + mix(sums[:, b])))
            small.append(counts[:, a] + counts[:, b] < LEAST_SHINGLES)
            found.append((content << np.uint64(PARTITION_BITS + 2)) | (small[-1].astype(np.uint64) << np.uint64(PARTITION_BITS + 1)) | slot)
        found, small = np.stack(found, axis=1), np.stack(small, axis=1)
        # Similar sets share a signature in more than ``spare`` partitions. If at most that many
        # partitions of a set have a small signature, it is found by a larger one.
        weak = np.bincount(of_partition[small.any(axis=1)], minlength=len(sets))
        spare = self.spare[bands]
        kept = ~small | (weak > spare)[of_partition][:, None]
        # Otherwise it keeps all larger ones: a similar set may have left out every small one.
        left = np.where(weak > spare, -spare, spare - weak)
        # Where partitions outnumber what a signature can tell, two could pass for one.
        left[self.partitions[bands] > 1 << PARTITION_BITS] = 0
        return found[kept], np.repeat(sets[of_partition], 3).reshape(-1, 3)[kept], np.repeat(left[of_partition], 3).reshape(-1, 3)[kept]


def _described(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``key``, ``n_shingles``, ``node`` (a hash of the set; null if empty), ``sketch`` and ``wide_sketch`` of every row."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, "text"):
                hashes, bounds = shingle_sets(texts, size)
                sizes = np.diff(bounds)
                bits = [sketches(hashes, bounds, b) for b in (np.full(len(sizes), SKETCH_BITS), wide_bits(sizes))]
                columns = [pa.array(sizes.astype(np.int64)), pa.array(set_hashes(hashes, bounds), mask=sizes == 0)]
                yield pa.record_batch([rows.column(0), rows.column(1), *columns, *bits], names=[f.name for f in returned])

    returned = T.StructType(
        [
            docs.schema["doc_id"],
            T.StructField("key", T.LongType()),
            T.StructField("n_shingles", T.LongType()),
            T.StructField("node", T.LongType()),
            T.StructField("sketch", T.ArrayType(T.LongType())),
            T.StructField("wide_sketch", T.ArrayType(T.LongType())),
        ]
    )
    return docs.select("doc_id", _row_key().alias("key"), "text").mapInArrow(describe, returned)


def _row_key() -> Column:
    """Tells rows apart that have the same id but not the same text."""
    return F.xxhash64("doc_id", "text")


def _signatures(docs: DataFrame, copied: dict[int, object], size: int, percent: int) -> DataFrame:
    """``node``, ``signature`` and ``spare``, the partitions that the node can leave out in the signature's band.

    Copies of a set may repeat its rows, but for the nodes in ``copied`` only the document
    named there signs. Signatures outweigh the texts, so they go straight to the shuffle
    and are not stored.
    """
    often, signers = np.array(sorted(copied), dtype=np.int64), set(copied.values())

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(percent)
        for batch in batches:
            for rows, texts in slices(batch, "text"):
                hashes, bounds = shingle_sets(texts, size)
                nodes = set_hashes(hashes, bounds)
                found, owner, spare = bands.signatures(hashes, bounds)
                signs = np.zeros(len(nodes), dtype=bool)
                signs[np.unique(nodes, return_index=True)[1]] = True
                for i in np.flatnonzero(np.isin(nodes, often)):
                    signs[i] = rows.column(0)[int(i)].as_py() in signers
                chosen = signs[owner]
                columns = [nodes[owner[chosen]], found[chosen].view(np.int64), spare[chosen].astype(np.int32)]
                yield pa.record_batch([pa.array(c) for c in columns], names=["node", "signature", "spare"])

    return docs.select("doc_id", "text").mapInArrow(sign, "node long, signature long, spare int")


def _signature_groups(signed: DataFrame) -> DataFrame:
    """``signature``, ``node`` and ``weight`` (the node's number of shared signatures), where several nodes share one.

    Every node first leaves out its smallest and then its most common signatures, as far as it
    can spare their partitions. All nodes go by the same order, so of the signatures that two
    similar nodes share, which lie in more partitions than either can spare, the last one stays.
    Where ``spare`` is negative, only small signatures are left out.
    """
    by_signature = Window.partitionBy("signature")

    def shared(rows: DataFrame) -> DataFrame:
        ends = rows.withColumn("_least", F.min("node").over(by_signature)).withColumn("_most", F.max("node").over(by_signature))
        return ends.where("_least < _most").drop("_least", "_most")

    slot = F.col("signature").bitwiseAND(F.lit((1 << (PARTITION_BITS + 1)) - 1))
    in_order = [F.desc("small"), F.desc("common"), "signature"]
    ranked = (
        shared(signed.withColumn("common", F.count("*").over(by_signature)))
        .distinct()
        .withColumn("slot", slot)
        .withColumn("band", F.shiftright("slot", PARTITION_BITS))
        .withColumn("small", F.shiftright("signature", PARTITION_BITS + 1).bitwiseAND(F.lit(1)))
        .repartition("node")
        .withColumn("new", (F.row_number().over(Window.partitionBy("node", "band", "slot").orderBy(*in_order)) == 1).cast("int"))
        .withColumn("partitions", F.sum("new").over(Window.partitionBy("node", "band").orderBy(*in_order)))
        .where("partitions > abs(spare) or (spare < 0 and small = 0)")
        .withColumn("weight", F.count("*").over(Window.partitionBy("node")))
    )
    return shared(ranked.select("signature", "node", "weight"))


def _sets_of(docs: DataFrame, chosen: DataFrame, size: int) -> DataFrame:
    """``node`` and its ``shingles``, for the documents in ``chosen``."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch, "text"):
                hashes, bounds = shingle_sets(texts, size)
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes.view(np.int64)))
                yield pa.record_batch([pa.array(set_hashes(hashes, bounds)), lists], names=["node", "shingles"])

    texts = docs.join(chosen.select(F.col("doc_id").alias("_id")), F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi").select("text")
    return texts.mapInArrow(collect, "node long, shingles array<long>").join(chosen.select("node"), "node", "left_semi")


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Shingles are runs of ``size`` words between white space, A to Z lower-cased. Documents
    are linked when 100 * |common shingles| >= ``percent`` * |all shingles|; the component
    id is the smallest doc_id reachable by links. Null, empty and blank texts have no
    shingles and are linked with nothing. Rows that repeat a doc_id are judged one by one.
    """
    return _judged(docs, size, percent).select("doc_id", "n_shingles", "component_id")


def _judged(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """What ``near_copies`` returns, with each row's ``key`` and the key of the row that ``stays`` of its component.

    That is a row with the smallest doc_id, null being the largest.
    """
    described = stored(_described(docs, size).withColumn("_row", F.monotonically_increasing_id()), "described-sets")
    nodes = (
        described.where("node is not null")
        .groupBy("node")
        .agg(
            F.min("_row").alias("_row"),
            F.min("doc_id").alias("first_id"),
            F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")).alias("first"),
            F.count("*").alias("copies"),
        )
    )
    nodes = stored(nodes, "distinct-sets")
    by_signature = Window.partitionBy("signature")
    many = nodes.where(F.col("copies") > described.count() // MANY_COPIES + 1).where("first_id is not null")
    copied = {row.node: row.first_id for row in many.select("node", "first_id").collect()}
    groups = stored(_signature_groups(_signatures(docs, copied, size, percent)).withColumn("component", F.col("node")), "signature-groups")
    sketched = described.join(nodes.select("_row"), "_row", "left_semi").select("node", "doc_id", "n_shingles", "sketch", "wide_sketch")
    chosen = stored(sketched.join(groups.select("node").distinct(), "node", "left_semi"), "compared-sets")
    links = chosen.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    components = links.toDF("node", "component")
    known = chosen.select("node", "n_shingles", "sketch")
    hubs = HUBS
    while not groups.isEmpty():
        placed = groups.withColumn("_place", F.row_number().over(by_signature.orderBy(F.desc("weight"), "node")))
        others = placed.withColumnsRenamed({"node": "b", "component": "_other", "n_shingles": "n_b", "sketch": "p_b"})
        first = placed.where(F.col("_place") <= hubs).drop("weight")
        first = first.withColumnsRenamed({"node": "a", "component": "_own", "_place": "_hub", "n_shingles": "n_a", "sketch": "p_a"})
        pairs = others.join(first, "signature").where("_place > _hub and _other <> _own")
        if hubs == HUBS:
            # All groups are here still: their pairs are few for each node, but a sketch in every row would be much.
            pairs = pairs.select("a", "b").distinct().join(known.toDF("a", "n_a", "p_a"), "a").join(known.toDF("b", "n_b", "p_b"), "b")
        near = pairs.where(_may_be_similar(percent)).select("a", "n_a", "b", "n_b").distinct()
        near = stored(near, "near-sets")
        new = near if near.isEmpty() else stored(_linked(docs, near, chosen, size, percent), "similar-sets")
        if not new.isEmpty():
            links = links.union(new)
            components = stored(connected_components(links), "set-components")
        left = placed.where(F.col("_place") > hubs).select("signature", "node", "weight")
        left = left.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
        left = (
            left.withColumn("_least", F.min("component").over(by_signature))
            .withColumn("_most", F.max("component").over(by_signature))
            .where("_least < _most")
            .select("signature", "node", "weight", "component")
        )
        groups = stored(left.join(known, "node"), "signature-groups")
        hubs *= HUB_GROWTH
    named = nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    ids = named.groupBy("component").agg(F.min("first_id").alias("component_id"), F.min("first")["key"].alias("stays"))
    found = named.join(ids, "component").select("node", "component_id", "stays")
    return described.join(found, "node", "left").select("doc_id", "key", "stays", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _may_be_similar(percent: int) -> Column:
    """Whether two sets could be similar, by their sizes and the bits in which their sketches differ."""
    differing = sum(F.bit_count(F.col("p_a")[i].bitwiseXOR(F.col("p_b")[i])) for i in range(SKETCH_BITS // 64))
    sizes = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    return sizes & _few_enough(differing, percent)


def _few_enough(differing: Column, percent: int) -> Column:
    """Whether similar sets of ``n_a`` and ``n_b`` shingles can have so many differences."""
    return (100 + percent) * differing <= (100 - percent) * (F.col("n_a") + F.col("n_b"))


def _wide_difference() -> Column:
    """The bits in which the sketches ``w_a`` and ``w_b`` differ, the longer one folded to the length of the other."""
    length = F.least(F.size("w_a"), F.size("w_b"))

    def folded(name: str, i: Column) -> Column:
        at = F.sequence(i, F.size(name) - 1, length)
        return F.aggregate(at, F.lit(0).cast("long"), lambda bits, j: bits.bitwiseXOR(F.col(name)[j]))

    words = F.sequence(F.lit(0), length - 1)
    return F.aggregate(words, F.lit(0), lambda n, i: n + F.bit_count(folded("w_a", i).bitwiseXOR(folded("w_b", i))))


def _linked(docs: DataFrame, near: DataFrame, chosen: DataFrame, size: int, percent: int) -> DataFrame:
    """Those pairs of ``near`` whose sets are similar. Shingles are built only where wide sketches leave it open."""
    wide = chosen.select("node", "wide_sketch")
    open_pairs = near.join(wide.toDF("a", "w_a"), "a").join(wide.toDF("b", "w_b"), "b").where(_few_enough(_wide_difference(), percent))
    near = stored(open_pairs.select(*near.columns), "nearer-sets")
    ends = near.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    # Stored, so that Spark knows their size: while they are few it need not shuffle the texts to find theirs.
    owners = stored(chosen.join(ends, "node", "left_semi").select("doc_id", "node"), "compared-documents")
    sets = stored(_sets_of(docs, owners, size).dropDuplicates(["node"]), "compared-shingles")
    common = F.size(F.array_intersect("s_a", "s_b"))
    return (
        near.join(sets.toDF("a", "s_a"), "a")
        .join(sets.toDF("b", "s_b"), "b")
        .where(100 * common >= percent * (F.col("n_a") + F.col("n_b") - common))
        .select("a", "b")
    )


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near copies: of each component one row with the smallest doc_id stays."""
    found = stored(_judged(docs, size, percent).where("stays is not null").select("key", "stays"), "judged-rows")
    keyed = docs.withColumn("_key", _row_key())
    copies = found.where("key <> stays").select(F.col("key").alias("_key")).distinct()
    # Rows that agree in id and text have one key, so of these one is picked.
    repeated = found.where("key = stays").groupBy(F.col("key").alias("_key")).count().where("count > 1").select("_key")
    single = keyed.join(copies.union(repeated), "_key", "left_anti")
    return single.unionByName(keyed.join(repeated, "_key", "left_semi").dropDuplicates(["_key"])).select(*docs.columns)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return near_copies(corpus_table(spark, tables_dir, "documents"), size=3, percent=90)
