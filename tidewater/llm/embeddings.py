"""Near copies among embeddings, found by refining a neighbour graph."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.frames import stored, whole_groups

#: Neighbours kept for each vector, and as many that do not link; random splits for the first graph; least
#: rounds of refinement.
NEIGHBOURS, SPLITS, ROUNDS = 8, 6, 2
_BLOCK = 256
_GRAPH = "a long, b long, cosine double, joined boolean"


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit_vectors(vectors: DataFrame) -> DataFrame:
    """Ids and unit vectors of the rows that can link, one for each id."""
    usable = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("v")) \
        .where("id is not null and v is not null and size(v) > 0") \
        .where(~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("v", lambda x: x != 0))
    largest = F.array_max(F.transform("v", F.abs))
    scaled = usable.dropDuplicates(["id"]).select("id", F.transform("v", lambda x: x / largest).alias("v"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    return scaled.select("id", F.transform("v", lambda x: x / length).alias("v"))


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows of each length of the vectors v, and these as a matrix."""
    lengths = pc.list_value_length(batch.column("v"))
    for n in pc.unique(lengths):
        rows = batch.filter(pc.equal(lengths, n))
        yield rows, _matrix(rows.column("v"))


def _first_reached(linked: np.ndarray) -> np.ndarray:
    """For each row the first one that links reach."""
    low = np.arange(len(linked))
    while True:
        new = np.minimum(low, np.where(linked, low[None], len(low)).min(axis=1))
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _nearest(ids: np.ndarray, points: np.ndarray, least: float) -> Iterator[pa.RecordBatch]:
    """For each point its nearest others among these, its nearest that do not link, and one that links join it to."""
    cosine = points @ points.T
    cosine[ids[:, None] == ids[None]] = -2
    k = min(NEIGHBOURS, len(ids) - 1)
    linked = cosine >= least
    if k > 0:
        # As many links as there may be would fill any list, so they do not count for the second one.
        for kept in [cosine, np.where(linked, -2, cosine)] if linked.any() else [cosine]:
            near = np.argpartition(-kept, k - 1, axis=1)[:, :k]
            found = np.take_along_axis(kept, near, 1).ravel()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, k)), pa.array(ids[near].ravel()), pa.array(found), pa.array(np.zeros(len(found), bool))],
                names=["a", "b", "cosine", "joined"]).filter(pa.array(found > -2))
    if linked.any():
        first = _first_reached(linked)
        own = np.flatnonzero(first != np.arange(len(ids)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[own]), pa.array(ids[first[own]]), pa.array(cosine[own, first[own]]), pa.array(np.ones(len(own), bool))],
            names=["a", "b", "cosine", "joined"])


def _compared(rows: DataFrame, least: float) -> DataFrame:
    """Nearest others within blocks of rows with one place (columns place, id and v)."""
    nth = F.row_number().over(Window.partitionBy("place").orderBy("along", "id"))
    blocks = rows.withColumn("block", F.xxhash64("place", F.floor(nth / F.lit(_BLOCK)))).select("block", "id", "v")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "block"):
            yield from _nearest(group.column("id").to_numpy(), _matrix(group.column("v")), least)

    return blocks.repartition("block").sortWithinPartitions("block").mapInArrow(run, _GRAPH)


def _best(graph: DataFrame, least: float) -> DataFrame:
    """The nearest neighbours of each vector and its nearest that do not link, once each, and all that links join."""
    once = graph.groupBy("a", "b", "joined").agg(F.max("cosine").alias("cosine"))
    nearest = Window.partitionBy("a", "joined").orderBy(F.desc("cosine"), "b")
    links = F.count(F.when(F.col("cosine") >= least, 1)).over(Window.partitionBy("a", "joined"))
    nth = F.row_number().over(nearest)
    return once.withColumn("nth", nth).withColumn("links", links) \
        .where("joined or nth <= {0} or nth > links and nth <= links + {0}".format(NEIGHBOURS)).drop("nth", "links")


def _first_graph(points: DataFrame, total: int, least: float) -> DataFrame:
    """Neighbours within the parts into which random hyperplanes split the vectors, for several sets of planes.

    Vectors of different lengths are in different parts, and so they never meet later either.
    """
    depth = max(1, int(np.log2(max(total, 1) / (_BLOCK / 4))) if total > _BLOCK else 1)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data in _by_length(batch):
                planes = np.random.default_rng(7).standard_normal((data.shape[1], SPLITS * (depth + 1)))
                for k, sides in enumerate(np.split(data @ planes, SPLITS, axis=1)):
                    place = (sides[:, :depth] > 0) @ (1 << np.arange(depth)) * SPLITS + k + (data.shape[1] << 40)
                    yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sides[:, depth]), *rows.columns],
                                                     names=["place", "along", "id", "v"])

    return _best(_compared(points.mapInArrow(split, "place long, along double, id long, v array<double>"), least), least)


def _refined(graph: DataFrame, points: DataFrame, least: float) -> DataFrame:
    """The graph after every vector's neighbours, in both directions, met each other."""
    near = graph.where("not joined")
    meeting = near.select(F.col("a").alias("place"), F.col("b").alias("id")) \
        .unionByName(near.select(F.col("b").alias("place"), F.col("a").alias("id"))) \
        .unionByName(points.select(F.col("id").alias("place"), "id")).distinct()
    return _best(graph.unionByName(_compared(meeting.join(points, "id").withColumn("along", F.xxhash64("id")), least)), least)


def _counted(members: DataFrame, least: float) -> DataFrame:
    """Links of each vector to rows of other vectors of its component, all of which are compared in blocks."""
    size = F.count("*").over(Window.partitionBy("component_id"))
    blocks = F.ceil(size / F.lit(4 * _BLOCK)).cast("int")
    dealt = members.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select(F.xxhash64("component_id", F.least("own", "other"), F.greatest("own", "other")).alias("block"),
                (F.col("own") <= F.col("other")).alias("low"), (F.col("own") >= F.col("other")).alias("high"), "id", "v", "copies")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "block"):
            ids, data = group.column("id").to_numpy(), _matrix(group.column("v"))
            low, high = (group.column(c).to_numpy(zero_copy_only=False) for c in ("low", "high"))
            linked = (data[low] @ data[high].T >= least) & (ids[low][:, None] != ids[high][None])
            copies = group.column("copies").to_numpy()
            found = [(ids[low], linked @ copies[high])] + ([] if low.all() and high.all() else [(ids[high], copies[low] @ linked)])
            for own, counts in found:
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(counts)], names=["id", "n"])

    return dealt.repartition("block").sortWithinPartitions("block").mapInArrow(run, "id long, n long") \
        .groupBy("id").agg(F.sum("n").alias("n_links"))


def _without_copies(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The smallest id of each different vector with its number of rows (copies), and every id with that one (first)."""
    # Two hashes stand for a vector, so that only these are dealt out.
    hashed = points.select("id", F.xxhash64("v").alias("h"), F.xxhash64(F.lit(1), "v").alias("k"))
    different = stored(hashed.groupBy("h", "k").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "different")
    firsts = hashed.join(different, ["h", "k"]).select("id", "first")
    return points.join(different.select(F.col("first").alias("id"), "copies"), "id"), firsts


def near_copy_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """For each vector its links, the smallest vec_id that links reach, and whether it is that one.

    Vectors link at a cosine of least or more, in double precision; equal ones always do and are compared
    as one.  Random hyperplanes give each vector some first neighbours; then neighbours of neighbours are
    compared and the nearest kept, until a round joins no more vectors.  Every link seen on the way joins
    its vectors, and a list goes on behind its links, so that many near copies hide no others.  In the end
    all members of a component are compared.  A pair is missed only where neither way brings it or its
    component together; exact_links tells how many are.

    Returns vec_id, n_links, component_id and kept, one row per row of vectors.  Vectors of
    different lengths never link.  Null or zero vectors, ones with null or non-finite components, and rows
    without an id link with nothing.  Rows with one id count as one vector.  Other columns are ignored.
    """
    every = stored(_unit_vectors(vectors), "points")
    points, firsts = _without_copies(every)
    points = stored(points, "points")
    graph = stored(_first_graph(points.select("id", "v"), points.count(), least), "neighbours")
    joined = 0
    for turn in count(1):
        graph = stored(_refined(graph, points.select("id", "v"), least), "neighbours")
        groups = stored(components(graph.where("joined")), "groups")
        before, joined = joined, groups.where("id <> component_id").count()
        if turn >= ROUNDS and joined == before:
            break
    counts = _counted(groups.join(points, "id"), least)
    of_firsts = points.select("id", "copies").join(groups, "id", "left").join(counts, "id", "left").select(
        F.col("id").alias("first"), F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = firsts.join(of_firsts, "first").select(F.col("id").alias("vec_id"), "component_id", "n_links")
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id")).join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))


def exact_links(vectors: DataFrame, ids: list[int], least: float = 0.95) -> DataFrame:
    """vec_id and n_links of the vectors with these ids, each compared with all rows.

    Set against the n_links of near_copy_vectors this gives the share of links found there.  The vectors asked
    for are sent to every task, so they should be some thousands at most; ones that cannot link are left out.
    """
    points = stored(_unit_vectors(vectors), "points")
    asked = points.where(F.col("id").isin(ids)).select("id", "v").toArrow().combine_chunks()
    asked_by_length = {data.shape[1]: (rows.column("id").to_numpy(), data)
                       for batch in asked.to_batches() for rows, data in _by_length(batch)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, others in _by_length(batch):
                if others.shape[1] in asked_by_length:
                    own, data = asked_by_length[others.shape[1]]
                    linked = (data @ others.T >= least) & (own[:, None] != rows.column("id").to_numpy()[None])
                    yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(linked.sum(axis=1))], names=["vec_id", "n_links"])

    return points.select("id", "v").mapInArrow(run, "vec_id long, n_links long").groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
