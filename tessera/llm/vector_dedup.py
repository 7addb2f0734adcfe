"""Near-duplicate vectors through an inverted multi-index.

Unit vectors are cut into two halves with a codebook each; a pair of codes is a cell.
Every vector lives in one cell and visits the cells nearest to it in both halves, in
the order of their summed distances.  How many cells that takes is measured: enough to
meet the target share of neighbours at the threshold.  Where a visitor meets residents,
exact cosines decide.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components, ensure_checkpoint_dir

THRESHOLD = 0.9
RECALL = 0.99
SAMPLE = 8192
CELL_VECTORS = 400
GROUP = 1024


@dataclass
class Index:
    """Codebooks of the two halves and the number of cells that each vector visits."""

    left: np.ndarray
    right: np.ndarray
    visits: int


def _distances(x: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.maximum((x ** 2).sum(1)[:, None] - 2 * x @ codes.T + (codes ** 2).sum(1), 0)


def _codebook(x: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    codes = x[rng.choice(len(x), size, replace=len(x) < size)]
    for _ in range(12):
        near = _distances(x, codes).argmin(1)
        count = np.bincount(near, minlength=size)
        sums = np.stack([np.bincount(near, column, size) for column in x.T], axis=1)
        codes = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], codes)
    return codes


def nearest_cells(first: np.ndarray, second: np.ndarray, visits: int) -> list[int]:
    """The ``visits`` cells with the smallest sums of one distance from each half (multi-sequence order)."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    queue, seen, out = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}, []
    while queue and len(out) < visits:
        _, i, j = heapq.heappop(queue)
        out.append(int(a[i]) * len(b) + int(b[j]))
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(queue, (first[a[x]] + second[b[y]], x, y))
    return out


def fit_index(sample: np.ndarray, cells: int, threshold: float = THRESHOLD, recall: float = RECALL,
              seed: int = 5) -> Index:
    """Fit codebooks on sampled unit vectors, and the number of visits on neighbours made from them.

    Each made neighbour lies at the threshold itself, in a random direction: the hardest
    link that has to be found.
    """
    rng = np.random.default_rng(seed)
    half, size = sample.shape[1] // 2, max(1, int(np.ceil(np.sqrt(cells))))
    left, right = _codebook(sample[:, :half], size, rng), _codebook(sample[:, half:], size, rng)
    x = sample[:1000]
    side = rng.normal(size=x.shape)
    side -= (side * x).sum(1, keepdims=True) * x
    norm = np.linalg.norm(side, axis=1, keepdims=True)
    y = threshold * x + np.sqrt(1 - threshold ** 2) * np.divide(side, norm, out=np.zeros_like(side), where=norm > 1e-12)
    sums = _distances(x[:, :half], left)[:, :, None] + _distances(x[:, half:], right)[:, None, :]
    home = _distances(y[:, :half], left).argmin(1), _distances(y[:, half:], right).argmin(1)
    rank = (sums < sums[np.arange(len(x)), home[0], home[1]][:, None, None]).sum((1, 2))
    return Index(left, right, int(np.quantile(rank, recall, method="higher")) + 1)


def _units(batches):
    """Unit vectors as bytes; vectors that cannot link are left out."""
    for batch in batches:
        ids, rows = [], []
        for id_, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if not vector or None in vector:
                continue
            x = np.array(vector, np.float64)
            top = np.abs(x).max()
            if np.isfinite(top) and top > 0:
                x = x / top
                ids.append(id_)
                rows.append((x / np.linalg.norm(x)).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(rows, pa.binary())], ["id", "unit"])


def _matrix(column) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.float64).reshape(len(rows), -1)


def _place(batches, index: Index):
    """A row for the home cell and one for every other visit; ``visits`` holds all cells of the vector as bytes."""
    half = index.left.shape[1]
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            if not part.num_rows:
                continue
            x = _matrix(part.column(1))
            first, second = _distances(x[:, :half], index.left), _distances(x[:, half:], index.right)
            cells = [nearest_cells(a, b, index.visits) for a, b in zip(first, second)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), part.column(2), pa.array([c[0] for c in cells], pa.int64()),
                 pa.array([sorted(c) for c in cells], pa.list_(pa.int64()))], ["id", "unit", "n", "home", "cells"])


def _spanning(linked: np.ndarray) -> np.ndarray:
    """Few (row, column) links that connect whatever ``linked`` connects."""
    rows, columns = np.nonzero(linked)
    n = linked.shape[0]
    label = np.arange(n + linked.shape[1])
    used = []
    a, b = rows, columns + n
    while True:
        low = np.minimum(label[a], label[b])
        high = np.maximum(label[a], label[b])
        open_ = np.flatnonzero(low != high)
        if not open_.size:
            break
        # each higher label hooks on to one lower label, over one link
        order = open_[np.lexsort((low[open_], high[open_]))]
        pick = order[np.concatenate(([True], high[order][1:] != high[order][:-1]))]
        used.append(pick)
        parent = np.arange(label.size)
        parent[high[pick]] = low[pick]
        while (parent[parent] != parent).any():
            parent = parent[parent]
        label = parent[label]
    pick = np.concatenate(used) if used else np.empty(0, int)
    return np.stack((rows[pick], columns[pick]), axis=1)


def _meet(group: pa.Table, threshold: float) -> pa.Table:
    """Links between the residents and the visitors of one part of a cell, counted for each vector."""
    visitor = group["visitor"].to_numpy().astype(bool)
    live, call = group.filter(pa.array(~visitor)), group.filter(pa.array(visitor))
    out = {"id": [], "links": [], "other": []}
    if live.num_rows and call.num_rows:
        r, v = live["id"].to_numpy(), call["id"].to_numpy()
        close = _matrix(live["unit"]) @ _matrix(call["unit"]).T >= threshold
        close &= r[:, None] != v[None, :]
        if close.any():
            # a resident counts the visitor here only if it does not visit the visitor's home itself
            rows, columns = np.nonzero(close)
            home, cells = call["home"].to_numpy(), live["cells"].to_pylist()
            returns = np.zeros(close.shape, bool)
            for i in np.unique(rows).tolist():
                returns[i] = np.isin(home, cells[i])
            to_v = live["n"].to_numpy() @ close
            to_r = (close & ~returns) @ call["n"].to_numpy()
            edges = _spanning(close)
            out = {"id": np.concatenate((v, r, r[edges[:, 0]])),
                   "links": np.concatenate((to_v, to_r, np.zeros(len(edges), np.int64))),
                   "other": np.concatenate((v, r, v[edges[:, 1]]))}
    return pa.table({k: pa.array(x, pa.int64()) for k, x in out.items()}).filter(
        pa.compute.or_(pa.compute.greater(pa.array(out["links"], pa.int64()), 0),
                       pa.compute.not_equal(pa.array(out["id"], pa.int64()), pa.array(out["other"], pa.int64()))))


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """Link vectors with a cosine of at least ``threshold`` and group what is linked.

    Returns one row per distinct id: ``id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable) and ``kept`` (true where both ids are equal).
    Every reported link is exact; about ``recall`` of those at the threshold are found, and
    nearly all closer ones.  Equal vectors are one class that is compared once and counted
    in full.  Null, empty and zero vectors and those with null or non-finite components link
    with nothing.  All vectors that can link must have one length.  The codebooks are fitted
    on at most ``SAMPLE`` vectors; every vector is indexed.  Full cells are cut into groups
    of about ``GROUP`` vectors that meet pair by pair, in any task.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where("id is not null")
    units = rows.mapInArrow(_units, "id long, unit binary").checkpoint()
    classes = (units.groupBy("unit").agg(F.min("id").alias("class_id"), F.countDistinct("id").alias("n")).checkpoint())
    size = classes.count()
    sample = classes.orderBy(F.xxhash64("unit"), "class_id").limit(SAMPLE).select("unit").toArrow()
    if not size:
        return rows.select("id").distinct().select("id", F.lit(0).cast("long").alias("n_links"),
                                                   F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    index = fit_index(_matrix(sample["unit"]), -(-size // CELL_VECTORS), threshold, recall)
    placed = (classes.select(F.col("class_id").alias("id"), "unit", "n")
              .mapInArrow(lambda batches: _place(batches, index),
                          "id long, unit binary, n long, home long, cells array<long>").checkpoint())
    calls = placed.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.count("*").alias("callers"))
    full = (placed.groupBy(F.col("home").alias("cell")).agg(F.count("*").alias("residents")).join(calls, "cell")
            .select("cell", F.ceil(F.col("residents") / GROUP).cast("int").alias("r_parts"),
                    F.ceil(F.col("callers") / GROUP).cast("int").alias("v_parts")))
    own = F.pmod(F.xxhash64("id"), F.when(F.col("visitor"), F.col("v_parts")).otherwise(F.col("r_parts"))).cast("int")
    other = F.when(F.col("visitor"), F.col("r_parts")).otherwise(F.col("v_parts"))
    columns = ["id", "unit", "n", "home"]
    sides = (placed.select(*columns, "cells", F.col("home").alias("cell"), F.lit(False).alias("visitor"))
             .unionByName(placed.select(*columns, F.array().cast("array<long>").alias("cells"),
                                        F.explode("cells").alias("cell"), F.lit(True).alias("visitor"))))
    dealt = (sides.join(full, "cell").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), other - 1)))
             .withColumn("r_part", F.when(F.col("visitor"), F.col("other")).otherwise(F.col("own")))
             .withColumn("v_part", F.when(F.col("visitor"), F.col("own")).otherwise(F.col("other"))))
    met = (dealt.groupBy("cell", "r_part", "v_part")
           .applyInArrow(lambda group: _meet(group, threshold), "id long, links long, other long").checkpoint())
    counts = met.groupBy("id").agg(F.sum("links").alias("links"))
    merged = connected_components(met.select(F.col("id").alias("a"), F.col("other").alias("b")))
    result = (units.join(classes, "unit").select("id", "class_id", "n").distinct()
              .join(counts.withColumnRenamed("id", "class_id"), "class_id", "left")
              .join(merged.withColumnRenamed("id", "class_id"), "class_id", "left")
              .select("id", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                      F.coalesce("component", "class_id").alias("component_id")))
    return (rows.select("id").distinct().join(result, "id", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("id") == F.col("component_id")))
