"""Near-duplicate documents: an LSH forest finds groups that may be similar, full shingle sets confirm the links."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.llm.components import components, stored
from lakelayers.llm.textarrays import byte_chunks, mix, shingle_hashes, with_results, word_hashes

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75

# The forest: each tree sorts the documents by LEVELS of the SIGNATURE min-hashes in an order of its own.
SIGNATURE, TREES, LEVELS = 128, 40, 8
# Neighbours share at least this many levels; more in large corpora, and where more than DENSE documents share them.
LEAST_LEVELS, DENSE = 4, 32
# Shingles of one block of a group; larger groups are taken apart, and what stays larger is compared block by block.
BLOCK_SHINGLES = 2_000_000
# How rare a shingle is among the documents of large groups shows in counts by this many bits of its hash.
RARITY_BITS = 22
# Size of the filter for documents in groups, and of the parts in which Spark builds it.
FILTER_BITS, PART_BITS = 1 << 26, 1 << 15

_random = np.random.default_rng(7)
_MASKS = _random.integers(0, 1 << 32, SIGNATURE, np.uint32)
_FACTORS = _random.integers(0, 1 << 32, SIGNATURE, np.uint32) | np.uint32(1)
_ORDERS = np.stack([_random.permutation(SIGNATURE)[:LEVELS] for _ in range(TREES)])

# Words lie between white space; A-Z count as a-z.
_CODES = np.arange(1, 257, dtype=np.uint64)
_CODES[ord("A"):ord("Z") + 1] += 32
_CODES[[0x20, *range(0x09, 0x0E)]] = 0


def _shingles(column: pa.Array):
    """(first row, shingle hashes, bounds of the texts in them), by chunks of a text column."""
    for row, data, bounds in byte_chunks(column):
        yield row, *shingle_hashes(*word_hashes(data, bounds, _CODES), SHINGLE_WORDS)


def _signatures(batch: pa.RecordBatch) -> list:
    rows = batch.num_rows
    size, key = np.zeros(rows, np.int64), np.zeros((2, rows), np.uint64)
    labels = np.zeros((rows, TREES), np.uint64)
    for row, shingles, bounds in _shingles(batch.column("text")):
        full = np.flatnonzero(np.diff(bounds))
        if not len(full):
            continue
        for k in full:
            own = np.unique(shingles[bounds[k]:bounds[k + 1]])
            size[row + k], key[0, row + k], key[1, row + k] = len(own), own.sum(), np.bitwise_xor.reduce(mix(own))
        short, starts = (shingles >> np.uint64(32)).astype(np.uint32), bounds[full]
        least = np.empty((SIGNATURE, len(full)), np.uint32)
        for k in range(SIGNATURE):
            least[k] = np.minimum.reduceat((short ^ _MASKS[k]) * _FACTORS[k], starts)
        level = mix(least.astype(np.uint64)) & np.uint64(255)
        for tree, order in enumerate(_ORDERS):
            label = np.zeros(len(full), np.uint64)
            for k in order:
                label = (label << np.uint64(8)) | level[k]
            labels[row + full, tree] = label
    trees = pa.ListArray.from_arrays(np.arange(0, rows * TREES + 1, TREES, dtype=np.int32), pa.array(labels.view(np.int64).ravel()))
    return [size, *key.view(np.int64), trees]


def _neighbours(batches, least: int):
    """Links of documents that share a prefix of at least so many levels in a tree; the rows come sorted by tree and label."""
    last = None
    for batch in batches:
        tree, label, doc = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(3))
        if last is not None:
            tree, label, doc = (np.concatenate([x[None], y]) for x, y in zip(last, (tree, label, doc)))
        last = tree[-1], label[-1], doc[-1]
        differ = label.view(np.uint64)[1:] ^ label.view(np.uint64)[:-1]
        common = np.zeros(len(doc), np.int8)  # levels shared with the row before
        for level in range(1, LEVELS + 1):
            common[1:] += differ >> np.uint64(64 - 8 * level) == 0
        common[1:][tree[1:] != tree[:-1]] = 0
        head = np.full(len(doc), -1)
        for level in range(least, LEVELS + 1):
            starts = np.flatnonzero(common < level)
            run = np.diff(np.append(starts, len(doc)))
            fits = np.repeat((run > 1) & ((run <= DENSE) | (level == LEVELS)), run) & (head < 0)
            head[fits] = np.repeat(starts, run)[fits]
        linked = np.flatnonzero((head >= 0) & (head != np.arange(len(doc))))
        pairs = np.unique(np.stack([doc[linked], doc[head[linked]]]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])


def _prefixes(rank: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Where the rarest shingles of each set are, given the ranks of all sets' shingles, one set after the other.

    Two sets that are similar enough have one of these in common, whatever the order of the ranks.
    """
    order = np.lexsort((rank, np.repeat(np.arange(len(size)), size)))
    place = np.arange(len(rank)) - np.repeat(np.cumsum(size) - size, size)
    return order[place <= np.repeat(size - -(-SIMILARITY_PERCENT * size // 100), size)]


def _within(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _confirmed(group: pa.Table) -> pa.Table:
    """(a, b): each document of the group that is linked with others, and one document for all that it reaches.

    Only documents with a rare shingle in common are compared, so pages that share no more than a
    template cost next to nothing.
    """
    docs = group.column("doc").to_numpy()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("shingles").combine_chunks()]
    size = np.array([len(x) for x in sets])
    starts, owner = np.cumsum(size) - size, np.repeat(np.arange(len(sets)), size)
    _, at, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rarity = np.empty(len(shared), np.int64)
    rarity[np.argsort(shared, kind="stable")] = np.arange(len(shared))
    rare = _prefixes(rarity[at], size)
    rare = rare[shared[at[rare]] > 1]
    own, own_ends = at[rare], np.searchsorted(owner[rare], np.arange(len(sets) + 1))
    order = np.argsort(own, kind="stable")
    holders, holder_ends = owner[rare][order], np.searchsorted(own[order], np.arange(len(shared) + 1))
    part, members, held = np.arange(len(sets)), [[k] for k in range(len(sets))], np.zeros(len(shared), bool)

    def compare(k: int) -> None:
        """Merge the parts of all documents linked with document k into its own."""
        tokens = own[own_ends[k]:own_ends[k + 1]]
        near = holders[_within(holder_ends[tokens], holder_ends[tokens + 1] - holder_ends[tokens])]
        near = np.unique(near[part[near] != part[k]])
        near = near[100 * np.minimum(size[near], size[k]) >= SIMILARITY_PERCENT * np.maximum(size[near], size[k])]
        if not len(near):
            return
        held[at[starts[k]:starts[k] + size[k]]] = True
        both = np.add.reduceat(held[at[_within(starts[near], size[near])]], np.cumsum(size[near]) - size[near], dtype=np.int64)
        held[at[starts[k]:starts[k] + size[k]]] = False
        linked = near[100 * both >= SIMILARITY_PERCENT * (size[near] + size[k] - both)]
        parts = {int(part[k]), *part[linked].tolist()}
        largest = max(parts, key=lambda x: len(members[x]))
        for other in parts - {largest}:
            part[members[other]] = largest
            members[largest] += members[other]

    # The most typical document first. Members of the largest part wait: all others meet them.
    waiting, most = [], 1
    for k in np.argsort(-np.add.reduceat(shared[at], starts) / size, kind="stable").tolist():
        if 1 < most <= len(members[part[k]]):
            waiting.append(k)
        else:
            compare(k)
            most = max(most, len(members[part[k]]))
    largest = max(waiting, key=lambda k: len(members[part[k]]), default=0)
    for k in waiting:
        if part[k] != part[largest]:
            compare(k)
    moved = np.flatnonzero(part != np.arange(len(sets)))
    return pa.table({"a": docs[moved], "b": docs[part[moved]]})


def _taken_apart(sets: DataFrame) -> DataFrame:
    """(node, component): smaller groups of documents (doc_id, shingles) that hold all links between them.

    Documents stay together only if they share one of their rarest shingles, as any two similar ones do.
    """
    place = lambda tokens: (mix(tokens) >> np.uint64(64 - RARITY_BITS)).astype(np.int64)

    def count(batches):
        total = np.zeros(1 << RARITY_BITS, np.int64)
        for batch in batches:
            for x in batch.column("shingles"):
                np.add.at(total, place(np.frombuffer(x.as_buffer(), np.uint64)), 1)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["place", "n"])

    counts = sets.select("shingles").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(1 << RARITY_BITS, np.int64)
    total[counts.column("place").to_numpy()] = counts.column("n").to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(total)

    def rarest(batches):
        for batch in batches:
            for some in (batch.slice(k, 256) for k in range(0, batch.num_rows, 256)):
                tokens = [np.frombuffer(x.as_buffer(), np.uint64) for x in some.column("shingles")]
                size, tokens = np.array([len(x) for x in tokens]), np.concatenate(tokens)
                order = np.lexsort((tokens, shared.value[place(tokens)]))
                rank = np.empty(len(tokens), np.int64)
                rank[order] = np.arange(len(tokens))
                rare = _prefixes(rank, size)
                doc = np.repeat(some.column("doc_id").to_numpy(), size)
                yield pa.RecordBatch.from_arrays([pa.array(doc[rare]), pa.array(tokens[rare].view(np.int64))], names=["a", "token"])

    rare = stored(sets.mapInArrow(rarest, "a long, token long"), "rare")
    first = rare.groupBy("token").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last").select("token", "b")
    return components(rare.join(first, "token").select("a", "b"))


def _sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, shingles) of the documents whose doc_id is a node of wanted, and of a few others.

    A bit map of fixed size tells most others apart before anything is hashed or shuffled.
    """
    bit = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_BITS))
    parts = (wanted.select(bit("node").alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).toArrow())
    bits = {int(part): np.frombuffer(data.as_buffer(), np.uint8) for part, data in zip(parts.column("part").to_numpy(), parts.column("bits"))}
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches):
        empty = np.zeros(PART_BITS // 8, np.uint8)
        for batch in batches:
            part, at = (batch.column(k).to_numpy() for k in ("part", "at"))
            held = [shared.value.get(p, empty)[a >> 3] >> (a & 7) & 1 for p, a in zip(part.tolist(), at.tolist())]
            batch = batch.filter(pa.array(np.array(held, bool)))
            out = [np.unique(shingles[a:b]).tobytes() for _, shingles, bounds in _shingles(batch.column("text")) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, pa.binary())], names=["doc_id", "shingles"])

    placed = docs.where("doc_id is not null").withColumn("bit", bit("doc_id"))
    return (placed.select("doc_id", "text", F.bitmap_bucket_number("bit").alias("part"), F.bitmap_bit_position("bit").alias("at"))
            .mapInArrow(run, "doc_id long, shingles binary"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row of docs (doc_id, text).

    A document is the set of its distinct five-word shingles (lower-cased; with fewer words, the
    whole text is one). Two are linked if their sets' intersection is at least 75 % of their union;
    component_id is the smallest doc_id reachable over links, and kept marks that document.
    Documents without words, null texts among them, are linked with nothing. Rows that repeat a
    doc_id each get a row; a null doc_id is never linked.

    Equal sets are first reduced to one document. Each tree of the forest sorts these by another
    order of their min-hashes; documents that share a prefix are neighbours, and the prefix asked
    for is longer where many share it. Whatever hangs together through neighbours is one group, in
    which full sets are compared. A large group, such as pages with one template, is taken apart
    first: only documents that share one of their rarest shingles stay together.
    """
    docs = docs.select("doc_id", "text")
    signed = stored(with_results(docs, _signatures, "n_shingles long, key_a long, key_b long, trees array<long>", drop=("text",)), "signatures")
    key = ["n_shingles", "key_a", "key_b"]
    full = signed.where("n_shingles > 0 and doc_id is not null")
    first = stored(full.groupBy(*key).agg(F.min(F.struct("doc_id", "trees")).alias("first")).select(*key, "first.*"), "distinct")

    leaves = first.select(F.posexplode("trees").alias("tree", "label"), F.col("doc_id").alias("doc"))
    # Unrelated documents share a prefix by chance; in so many levels, fewer than one in three does.
    least = min(LEVELS, max(LEAST_LEVELS, (first.count().bit_length() + 14) // 8))
    near = (leaves.repartition("tree", F.shiftright("label", 64 - 8 * least))
            .sortWithinPartitions("tree", "label", "doc").mapInArrow(lambda batches: _neighbours(batches, least), "a long, b long"))
    sizes = first.select(F.col("doc_id").alias("node"), "n_shingles")
    in_blocks = lambda groups: groups.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    groups = stored(components(near).join(sizes, "node"), "groups")
    blocks = in_blocks(groups)
    large = stored(groups.join(blocks.where("blocks > 1"), "component").select("node"), "large")
    if not large.isEmpty():
        sets = stored(_sets(docs, large).join(large, F.col("doc_id") == F.col("node"), "left_semi"), "large_sets")
        groups = stored(groups.join(large, "node", "left_anti").select("node", "component", "n_shingles")
                        .unionByName(_taken_apart(sets).join(sizes, "node")), "groups")
        blocks = in_blocks(groups)
    placed = (groups.join(blocks, "component")
              .select("node", F.col("component").alias("grp"), "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("block")))

    members = _sets(docs, placed).join(placed, F.col("doc_id") == F.col("node")).select(F.col("node").alias("doc"), "grp", "blocks", "block", "shingles")
    # A block meets each other block of its group once.
    other = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda x: x != F.col("block")))
    pairs = (members.select("doc", "grp", "block", "shingles", F.explode(other).alias("other"))
             .select("doc", "shingles", "grp", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")))
    links = pairs.groupBy("grp", "one", "two").applyInArrow(_confirmed, "a long, b long")

    found = components(links)
    same = first.select(*key, F.col("doc_id").alias("node")).join(found, "node", "left").select(*key, F.coalesce("component", "node").alias("component"))
    return (signed.drop("trees").join(same, key, "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
