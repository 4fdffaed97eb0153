"""k-means on counts that are held as rows of (who, what, count), most of them zero and not stored.

Centres are rows too: ``k``, ``cluster``, ``what``, ``value``. A squared distance is the length of the
counts plus that of the centre less twice what they share, so a row's zeros cost nothing. The rows are dealt out
by ``who`` once and stay where they are. Each pass sends the centres to them and only sums per centre
come back, so what passes through the driver grows with the centres and not with the rows. All wanted values
of ``k`` are fitted in the same passes."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.hashing import hash_unit
from courtside.session import materialize

# Functions of this module run in Python workers, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Centres(NamedTuple):
    """The centres of each k: a row per item and one of zeros for unknown items, a column per cluster."""

    items: pa.Array
    values: dict[int, np.ndarray]

    def places(self, what: pa.ChunkedArray) -> np.ndarray:
        return pc.fill_null(pc.index_in(what, value_set=self.items.cast(what.type)), len(self.items)).to_numpy()


def centres_of(rows: DataFrame) -> Centres:
    table = rows.select("k", "cluster", "what", "value").toArrow()
    centres = Centres(table["what"].unique(), {})
    k, cluster, value = (table[c].to_numpy() for c in ("k", "cluster", "value"))
    places = centres.places(table["what"])
    for one in np.unique(k).tolist():
        mine = k == one
        centres.values[one] = np.zeros((len(centres.items) + 1, cluster[mine].max() + 1))
        centres.values[one][places[mine], cluster[mine]] = value[mine]
    return centres


def by_who(counts: DataFrame) -> DataFrame:
    """The rows of each ``who`` next to each other in one task."""
    return counts.select("who", "what", F.col("count").cast("double").alias("count")).repartition("who").sortWithinPartitions("who")


def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that split no ``who``, with the first row of each."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        if table.num_rows:
            codes = table["who"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
            starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
            if len(starts) > 1:
                yield table.slice(0, starts[-1]), starts[:-1]
            rest = table.slice(starts[-1])
    if rest is not None:
        yield rest, np.array([0])


def placed(table: pa.Table, starts: np.ndarray, centres: Centres) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each k the nearest cluster of each ``who``, ties to the lower number, and the squared distance."""
    count, places = table["count"].to_numpy(), centres.places(table["what"])
    own = np.add.reduceat(count * count, starts)
    for k, values in centres.values.items():
        shared = np.add.reduceat(count[:, None] * values[places], starts)
        # A number without any value is no centre.
        lengths = np.where(values.any(axis=0), (values * values).sum(axis=0), np.inf) - 2 * shared
        yield k, lengths.argmin(axis=1), np.maximum(own + lengths.min(axis=1), 0)


def nearest(counts: DataFrame, centres: DataFrame) -> DataFrame:
    """For each ``who`` and ``k`` the nearest ``cluster``, ties to the lower number, and ``sq_distance``."""
    return nearest_in(by_who(counts), centres_of(centres))


def nearest_in(rows: DataFrame, centres: Centres) -> DataFrame:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole(batches):
            who = table["who"].combine_chunks().take(pa.array(starts))
            for k, cluster, distance in placed(table, starts, centres):
                columns = [who, pa.array(np.full(len(who), k, "int32")), pa.array(cluster.astype("int32")), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, ["who", "k", "cluster", "sq_distance"])

    return rows.mapInArrow(place, f"who {rows.schema['who'].dataType.simpleString()}, k int, cluster int, sq_distance double")


def means(rows: DataFrame, centres: Centres) -> Centres:
    """The mean counts of each cluster's members. A centre without members stays where it is."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {k: np.zeros(values.shape) for k, values in centres.values.items()}  # the last row counts members
        for table, starts in whole(batches):
            places, sizes = centres.places(table["what"]), np.diff(np.append(starts, table.num_rows))
            for k, cluster, _ in placed(table, starts, centres):
                np.add.at(sums[k], (places, np.repeat(cluster, sizes)), table["count"].to_numpy())
                sums[k][-1] += np.bincount(cluster, minlength=sums[k].shape[1])
        for k, found in sums.items():
            place, cluster = found.nonzero()
            columns = [np.full(len(place), k), cluster, place, found[place, cluster]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["k", "cluster", "place", "sum"])

    parts = rows.mapInArrow(add, "k long, cluster long, place long, sum double")
    total = parts.groupBy("k", "cluster", "place").agg(F.sum("sum").alias("sum")).toArrow()
    k, cluster, place, value = (total[c].to_numpy() for c in ("k", "cluster", "place", "sum"))
    moved = {}
    for one, values in centres.values.items():
        mine, sums = k == one, np.zeros(values.shape)
        sums[place[mine], cluster[mine]] = value[mine]
        members = sums[-1].copy()
        sums[-1] = 0
        moved[one] = np.where(members > 0, sums / np.maximum(members, 1), values)
    return Centres(centres.items, moved)


def first_centres(rows: DataFrame, ks: list[int], seed: int, rounds: int = 2) -> Centres:
    """Starting centres by k-means||: rows far from all candidates so far are likely to become
    candidates, about twice the largest k in each round. Weighted by how many rows are nearest to them, the
    candidates then yield k centres far apart. Only the candidates' own counts reach the driver."""
    spark, most = rows.sparkSession, max(ks)
    who = rows.schema["who"].dataType.simpleString()
    items = rows.select("what").distinct().orderBy("what").toArrow()["what"].combine_chunks()
    candidates = [r.who for r in rows.select("who").distinct().orderBy(hash_unit(seed, "who"), "who").limit(1).collect()]

    def vectors() -> Centres:
        numbered = spark.createDataFrame(list(enumerate(candidates)), f"cluster int, who {who}")
        chosen = rows.join(F.broadcast(numbered), "who").select("cluster", "what", "count").toArrow()
        found = Centres(items, {0: np.zeros((len(items) + 1, len(candidates)))})
        np.add.at(found.values[0], (found.places(chosen["what"]), chosen["cluster"].to_numpy()), chosen["count"].to_numpy())
        return found

    for turn in range(1, rounds + 1):
        far = materialize(nearest_in(rows, vectors()))
        cost = far.agg(F.sum("sq_distance")).first()[0]
        if not cost:
            break
        chance = F.col("sq_distance") * (2 * most / cost)
        candidates += [r.who for r in far.filter(hash_unit(f"{seed}-{turn}", "who") < chance).select("who").orderBy("who").collect()]
    found = vectors()
    weights = np.zeros(len(candidates))
    for r in nearest_in(rows, found).groupBy("cluster").count().collect():
        weights[r.cluster] = r["count"]
    values = found.values[0]
    shared = values.T @ values
    lengths = np.diag(shared)
    distances = np.maximum(lengths[:, None] + lengths - 2 * shared, 0)
    return Centres(items, {k: values[:, spread_out(distances, weights, k, seed)] for k in ks})


def spread_out(distances: np.ndarray, weights: np.ndarray, k: int, seed: int) -> list[int]:
    """Up to ``k`` of the candidates, each drawn by weight and squared distance from those before."""
    random, nearest_pick, picks = np.random.default_rng(seed), np.ones(len(weights)), []
    while len(picks) < min(k, len(weights)):
        chances = weights * nearest_pick
        if not chances.sum():
            break
        picks.append(int(random.choice(len(weights), p=chances / chances.sum())))
        nearest_pick = distances[picks].min(axis=0)
    return picks


def fit(counts: DataFrame, ks: list[int], max_iter: int = 20, seed: int = 11, tolerance: float = 1e-4) -> DataFrame:
    """Centres for each ``k``. Stops when no centre moves further than ``tolerance``. Fewer distinct
    rows than k give as many centres as there are rows; no rows give none."""
    schema = f"k int, cluster int, what {counts.schema['what'].dataType.simpleString()}, value double"
    if counts.isEmpty():
        return counts.sparkSession.createDataFrame([], schema)
    rows = materialize(by_who(counts))
    centres = first_centres(rows, ks, seed)
    for _ in range(max_iter):
        before, centres = centres, means(rows, centres)
        if max(((centres.values[k] - before.values[k]) ** 2).sum(axis=0).max() for k in ks) <= tolerance**2:
            break
    tables = []
    for k, values in centres.values.items():
        place, cluster = values.nonzero()
        columns = [np.full(len(place), k, "int32"), cluster.astype("int32"), centres.items.take(pa.array(place)), values[place, cluster]]
        tables.append(pa.table(columns, ["k", "cluster", "what", "value"]))
    return counts.sparkSession.createDataFrame(pa.concat_tables(tables), schema)
