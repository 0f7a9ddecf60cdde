"""Documents that share most of their word n-grams, and the groups they form.

A document is a set of hashed n-grams.  Hashing these into groups and counting each gives a point
with one coordinate for each group; two sets cannot share more than the sum of the smaller
coordinates.  Documents are first brought together by exact content: sets this similar share at least
one of the rarest n-grams of both.  Within these blocks a packed R-tree over the points discards
pairs whose bound is too small, first by sums of neighbouring groups and then by every group, and the
rest are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.frames import lists, stored
from tidewater.llm.words import SPACED_FOLDED, Words, column_bytes, mix, slices, window_keys, words

#: Groups that the n-grams of a document are counted in, and sums of them that the tree is built on.
GROUPS = 1024
_SUMS = 64
#: A count is kept in a byte, whose largest value stands for any number from there on.
_MANY = 255
_UNBOUNDED = 1 << 40
#: So many n-grams are known as common, in order to be looked at last; the order changes no result.
COMMON = 100_000
#: Documents of a block that are compared at once with as many others; each has a point of 1 KB.
PART = 4096
_LEAF = 32
#: Natural logarithm of the chance, at most, that a link is overlooked because the hashes of the
#: n-grams that differ are nearly all among the lowest; about one in 10**12, as for equal hashes.
_LUCK = -27.6
#: Rare n-grams by which a document is looked for; more where most of its n-grams are common.
SKETCH = 48


def _shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all n-grams and the text of each; a text of fewer words is one n-gram."""
    counts = np.diff(found.bounds)
    windows = window_keys(found.keys, width)
    keep = np.zeros(len(found.keys) + 1, np.int64)
    long = counts >= width
    np.add.at(keep, found.bounds[:-1][long], 1)
    np.add.at(keep, found.bounds[1:][long] - width + 1, -1)
    at = np.flatnonzero(np.cumsum(keep)[:-1])
    keys, owners = windows[at], np.searchsorted(found.bounds, at, "right") - 1
    short = np.flatnonzero((counts > 0) & ~long)
    whole = [int(mix(window_keys(found.keys[a:a + n], n) + np.uint64(n))[0])
             for a, n in zip(found.bounds[short], counts[short])]
    return np.concatenate([keys, np.array(whole, np.uint64)]), np.concatenate([owners, short])


def _distinct(keys: np.ndarray, owners: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct keys, texts in turn and keys by order."""
    by = np.lexsort((keys, order, owners))
    keys, owners = keys[by], owners[by]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
    return keys[new], owners[new]


def _common_shingles(docs: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams that several documents near each other share, and their places when sorted by frequency."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in slices(batch.column(0)):
                keys, owners = _shingles(words(part, SPACED_FOLDED), width)
                found, counts = np.unique(_distinct(keys, owners, keys)[0], return_counts=True)
                often = counts >= 4
                yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(counts[often])],
                                                 names=["shingle", "n"])

    rows = docs.select("text").mapInArrow(counted, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = rows.orderBy(F.desc("n"), "shingle").limit(COMMON).toPandas()
    keys = top["shingle"].to_numpy(np.int64).view(np.uint64)
    by = np.argsort(keys)
    return keys[by], (len(keys) - by).astype(np.uint64)


def _sketch_sizes(sizes: np.ndarray, common: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many of its rare n-grams each document is looked for by, how many of them any link shares,
    and among how many of the first ones is one that it shares.

    A linked document lacks fewer than a known number of a document's n-grams.  One more than these always
    suffice.  But the rare ones are those with the lowest hashes apart from the common ones, so what is
    lacking is spread over them by chance: far fewer contain a shared one, and Chernoff's bound says how
    many are shared at least.
    """
    lacking = sizes - -(-sizes * percent // 100)
    missed = np.clip(lacking / np.maximum(sizes - common, 1), 1e-9, 1 - 1e-9)
    enough = np.ceil(_LUCK / np.log(missed))
    rare, first = (np.where(sizes > 0, np.minimum(lacking + 1, n), 0).astype(np.int64) for n in (np.maximum(SKETCH, enough), enough))
    met, share = 1 - missed[:, None], np.arange(64) / 64
    with np.errstate(divide="ignore", invalid="ignore"):
        bits = np.where(share > 0, share * np.log(share / met), 0) + (1 - share) * np.log((1 - share) / (1 - met))
    unlikely = (share < met) & (-bits * rare[:, None] <= _LUCK)
    return rare, np.where(unlikely.any(axis=1), (unlikely.sum(axis=1) - 1) * rare // 64 + 1, 1), first


def _features(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Set size, rarest n-grams, group counts and two hashes of the whole set of each document."""
    common, places = _common_shingles(docs, width)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in slices(batch.column("text")):
                keys, owners = _shingles(words(part, SPACED_FOLDED), width)
                order = keys >> np.uint64(1)
                known = np.zeros(len(keys), bool)
                if len(common):
                    at = np.minimum(np.searchsorted(common, keys), len(common) - 1)
                    known = common[at] == keys
                    order = np.where(known, places[at] + np.uint64(1 << 63), order)
                often = np.bincount(_distinct(keys[known], owners[known], order[known])[1], minlength=len(part))
                keys, owners = _distinct(keys, owners, order)
                sizes = np.bincount(owners, minlength=len(part))
                rank = np.arange(len(keys)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                rare, fewest_met, first = _sketch_sizes(sizes, often, percent)
                groups = np.bincount(owners * GROUPS + (keys & np.uint64(GROUPS - 1)).astype(np.int64),
                                     minlength=len(part) * GROUPS)
                ends = np.cumsum(sizes)
                sums = [np.append(np.uint64(0), np.cumsum(mix(keys ^ np.uint64(n)), dtype=np.uint64)) for n in (0, 1 << 62)]
                contents = [(x[ends] - x[ends - sizes]).view(np.int64) for x in sums]
                points = np.minimum(groups, _MANY).astype(np.uint8).reshape(-1, GROUPS)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(part)), pa.array(sizes),
                     pa.array(fewest_met), pa.array(first),
                     lists(keys[rank < np.repeat(rare, sizes)].view(np.int64), rare, pa.int64()),
                     pa.array([x.tobytes() for x in points], pa.binary()), *map(pa.array, contents)],
                    names=["doc_id", "n_shingles", "fewest_met", "first", "rare", "point", "content", "content2"])

    return docs.mapInArrow(
        described, "doc_id long, n_shingles long, fewest_met long, first long, rare array<long>, point binary, "
                   "content long, content2 long")


def _verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets are similar enough, compared over their whole texts."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sets(texts: pa.Array) -> Iterator[np.ndarray]:
            for _, part in slices(texts):
                keys, owners = _shingles(words(part, SPACED_FOLDED), width)
                keys, owners = _distinct(keys, owners, keys)
                yield from np.split(keys, np.searchsorted(owners, np.arange(1, len(part))))

        for batch in batches:
            linked = []
            for one, other in zip(sets(batch.column("text_a")), sets(batch.column("text_b"))):
                merged = np.sort(np.concatenate([one, other]))
                same = int((merged[1:] == merged[:-1]).sum())
                linked.append(100 * same >= percent * (len(merged) - same))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a") \
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compared, "a long, b long")


def _similar_sizes(one: str, other: str, percent: int) -> F.Column:
    return F.expr(f"100 * least({one}, {other}) >= {percent} * greatest({one}, {other})")


def near_copy_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """For each document the size of its n-gram set and the smallest doc_id that links reach.

    Words are separated by ASCII white space, A-Z in lower case.  A set holds the distinct runs of width
    words, or all words as one run where there are fewer.  Two documents link when they share at
    least percent of all n-grams of both.  Returns doc_id, n_shingles and component_id, one row per row
    of docs.  Texts without words and rows without an id link with nothing; rows with one id count
    as one document, linked when any of them is.  Other columns are ignored.

    Documents with equal sets are compared as one.  Documents that meet too few of their rare n-grams elsewhere can have no link and are left aside
    first.  Large groups are not compared pair by pair: in two rounds each document of a block is compared with
    one other of it, and after that only pairs not yet connected, in parts of bounded size.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    features = stored(_features(docs, width, percent), "features")
    in_block = Window.partitionBy("shingle")
    content = ["n_shingles", "content", "content2"]
    known = features.where("doc_id is not null and n_shingles > 0")
    equal = known.groupBy(content).agg(F.min("doc_id").alias("low"), F.count("*").alias("n")).where("n > 1")
    copies = stored(known.select("doc_id", *content).join(equal, content).where("doc_id <> low").select("doc_id", "low", *content), "copies")
    blocks = stored(
        known.join(copies.select("doc_id", *content), ["doc_id", *content], "left_anti")
        .select("doc_id", "n_shingles", "fewest_met", "first", F.size("rare").alias("rare"), F.posexplode("rare").alias("place", "shingle"))
        .withColumn("members", F.count("*").over(in_block)).where("members > 1")
        .withColumn("met", F.count("*").over(Window.partitionBy("doc_id"))).where("met >= fewest_met")
        .select("doc_id", "n_shingles", "shingle", (F.col("place") < F.col("first")).alias("early"), (1 - F.col("met") / F.col("rare")).alias("own")), "blocks")
    texts = stored(docs.join(blocks.select("doc_id").distinct(), "doc_id", "left_semi"), "texts")

    links, groups = None, None
    # What copies have in common is mostly their source, which has the least that is found nowhere else.
    for first in (F.col("own"), F.xxhash64("doc_id")):
        met = _with_group(blocks, groups)
        pivot = F.min(F.struct(first, F.xxhash64("doc_id"), "doc_id", "n_shingles", "group")).over(in_block)
        votes = met.withColumn("pivot", pivot) \
            .where((F.col("group") != F.col("pivot.group")) & _similar_sizes("n_shingles", "pivot.n_shingles", percent)) \
            .groupBy(F.col("doc_id").alias("a"), F.col("pivot.doc_id").alias("b")).count()
        pairs = votes.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
        found = stored(_verified(pairs, texts, width, percent), "similar")
        links = found if links is None else links.unionByName(found)
        groups = components(links)

    # The rarest n-gram that two linked documents share is among the first of both.
    apart = _with_group(blocks.where("early"), groups).withColumn("low", F.min("group").over(in_block)) \
        .withColumn("high", F.max("group").over(in_block)).where("low < high")
    rest = in_parts(apart.select("shingle", "doc_id", "group")) \
        .join(features.select("doc_id", "n_shingles", "point"), "doc_id") \
        .repartition("shingle").sortWithinPartitions("shingle") \
        .mapInArrow(lambda batches: _pairs_apart(batches, percent), "a long, b long").distinct()
    links = links.unionByName(_verified(rest, texts, width, percent))
    groups = components(links.unionByName(copies.select(F.col("doc_id").alias("a"), F.col("low").alias("b"))))
    return features.select("doc_id", "n_shingles").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _with_group(blocks: DataFrame, groups: DataFrame | None) -> DataFrame:
    if groups is None:
        return blocks.withColumn("group", F.col("doc_id"))
    return blocks.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left") \
        .select("shingle", "doc_id", "n_shingles", "own", F.coalesce("component_id", "doc_id").alias("group"))


def in_parts(rows: DataFrame, part: int = PART) -> DataFrame:
    """Rows of blocks (shingle, doc_id, group) dealt into smaller blocks of about twice part rows at most.

    Any two rows of different groups still meet.  Rows of a block's largest group, which need not meet each
    other, only go where other rows are, so few rows outside it do not multiply it.
    """
    in_block = Window.partitionBy("shingle")
    sized = rows.withColumn("n", F.count("*").over(Window.partitionBy("shingle", "group"))) \
        .withColumn("largest", F.max(F.struct("n", "group")).over(in_block)).withColumn("all", F.count("*").over(in_block)) \
        .withColumn("inside", F.col("group") == F.col("largest.group")) \
        .withColumn("parts", F.ceil(F.col("largest.n") / part).cast("int")) \
        .withColumn("others", F.greatest(F.ceil((F.col("all") - F.col("largest.n")) / part), F.lit(1)).cast("int")) \
        .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.when(F.col("inside"), F.col("parts")).otherwise(F.col("others"))).cast("int"))

    def numbers(n: str) -> F.Column:
        return F.sequence(F.lit(0), F.col(n) - 1)

    with_largest = F.transform(numbers("parts"), lambda i: F.xxhash64("shingle", F.lit(0), "own", i))
    among_others = F.transform(F.filter(numbers("others"), lambda i: i != F.col("own")),
                               lambda i: F.xxhash64("shingle", F.lit(1), F.least("own", i), F.greatest("own", i)))
    places = F.when(F.col("inside"), F.transform(numbers("others"), lambda i: F.xxhash64("shingle", F.lit(0), i, "own"))) \
        .otherwise(F.concat(with_largest, among_others))
    return sized.select(F.explode(places).alias("shingle"), "doc_id", "group")


def _pairs_apart(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of each block that are not connected yet and may be similar by their points."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            keys = batch.column("shingle").to_numpy()
            whole = int(np.searchsorted(keys, keys[-1]))  # rows of the last block may go on
            if whole:
                yield _block_pairs([*held, batch.slice(0, whole)], percent)
                held = []
            held.append(batch.slice(whole))
    if held:
        yield _block_pairs(held, percent)


def _block_pairs(batches: list[pa.RecordBatch], percent: int) -> pa.RecordBatch:
    rows = pa.concat_batches(batches)
    keys, ids, sizes, groups = (rows.column(c).to_numpy() for c in ("shingle", "doc_id", "n_shingles", "group"))
    points = column_bytes(rows.column("point"))[0].reshape(-1, GROUPS)
    edges = np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys))
    pairs = [np.zeros((0, 2), np.int64)]
    for start, stop in zip(edges[:-1], edges[1:]):
        block = slice(start, stop)
        for one, other in tree_pairs(points[block], sizes[block], groups[block], percent):
            pairs.append(np.stack([ids[one + start], ids[other + start]], axis=1))
    found = np.unique(np.sort(np.concatenate(pairs), axis=1), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])


def tree_pairs(points: np.ndarray, sizes: np.ndarray, groups: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of different groups whose sets may share percent of their union, by a packed R-tree of the points.

    Points are packed into leaves by size and then by their strongest group.  What two boxes can share
    is at most the sum of the smaller of their upper corners; box pairs below the bound are left out.
    """
    sums = points.reshape(len(points), -1, _SUMS)
    sums = np.where((sums == _MANY).any(axis=1), _UNBOUNDED, sums.sum(axis=1, dtype=np.int64))
    order = np.lexsort((sums.argmax(axis=1), sizes))
    leaves = [order[i:i + _LEAF] for i in range(0, len(order), _LEAF)]
    upper = np.array([sums[x].max(axis=0) for x in leaves])
    least = np.array([sizes[x].min() for x in leaves])
    # overlap >= percent * union  <=>  (100 + percent) * overlap >= percent * (size + size)
    for i, leaf in enumerate(leaves):
        shared = np.minimum(upper[i], upper[i:]).sum(axis=1)
        for j in np.flatnonzero((100 + percent) * shared >= percent * (least[i] + least[i:])) + i:
            other = leaves[j]
            bound = np.minimum(sums[leaf][:, None], sums[other][None]).sum(axis=2)
            near = (100 + percent) * bound >= percent * (sizes[leaf][:, None] + sizes[other][None])
            near &= groups[leaf][:, None] != groups[other][None]
            one, two = np.nonzero(np.triu(near, 1) if i == j else near)
            one, two = leaf[one], other[two]
            common = np.minimum(points[one], points[two])
            bound = np.where((common == _MANY).any(axis=1), _UNBOUNDED, common.sum(axis=1, dtype=np.int64))
            near = (100 + percent) * bound >= percent * (sizes[one] + sizes[two])
            yield one[near], two[near]
