"""Patch statistics that take in new images without reading the earlier ones again.

The mean patch and the scatter matrix around it cannot be added up, since every new image moves
the mean.  What is stored instead can: the number of images, the sum of their patches and the
sum of the patches' products, all taken relative to a fixed patch close to the mean, so that
nothing is lost to cancellation.  The matrices follow from these on reading.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schema
from tessera.functions import arrowio, kernels
from tessera.operators import patches
from tessera.sources import manifest, matrix

_SUMS = "size int, grid array<int>, sigma double, images long, origin array<double>, excess array<double>"
_CELLS = "matrix string, row int, col int, value double"


def run_patch_covariance_update_job(bundle: DataFrame, store: str, size: int = patches.PATCH_SIZE, grid=patches.GRID,
                                    sigma: float = patches.SIGMA) -> int:
    """Add the bundle's images to the statistics in folder ``store``, and return how many were new.

    Images that were counted before add nothing, whatever they hold now.  The new state is
    published in one step at the end: a run that fails leaves the old one, and can be repeated.
    Patch size, grid and sigma must stay those of the first run.
    """
    spark = bundle.sparkSession
    bundle = schema.check_schema(bundle, schema.FLOAT_BUNDLE, "bundle")
    state = manifest.current(spark, store)
    old = None
    if state.version:
        old = spark.read.parquet(*state.parts["sums"]).first()
        if (old.size, tuple(old.grid), old.sigma) != (size, tuple(grid), float(sigma)):
            raise ValueError(f"the statistics in {store} were made with size {old.size}, grid {old.grid}, sigma {old.sigma}")
        bundle = bundle.join(spark.read.parquet(*state.parts["images"]), "image_id", "left_anti")
    kept = patches.kept_images(bundle, size)
    work = f"{store}/{uuid.uuid4().hex}"
    kept.select("image_id").write.parquet(f"{work}/images")
    images = spark.read.parquet(f"{work}/images").count()
    if not images:
        return 0
    mean = np.array(patches.mean_patch(kept, size, grid).first().patch)
    origin = np.array(old.origin) if old else mean
    excess = images * (mean - origin) + (np.array(old.excess) if old else 0)
    shift = spark.createDataFrame([(origin.tolist(),)], "patch array<double>")
    products = patches.scatter_matrix(kept, shift, size, grid, sigma)
    if old:
        earlier = matrix.read_matrix(spark, state.parts["products"][0]).withColumnRenamed("values", "earlier")
        products = products.join(earlier, "row").select("row", F.zip_with("values", "earlier", lambda a, b: a + b).alias("values"))
    matrix.write_matrix(products, f"{work}/products")
    sums = (size, list(grid), float(sigma), images + (old.images if old else 0), origin.tolist(), excess.tolist())
    spark.createDataFrame([sums], _SUMS).coalesce(1).write.parquet(f"{work}/sums")
    manifest.publish(spark, store, {"sums": [f"{work}/sums"], "products": [f"{work}/products"],
                                    "images": [*state.parts.get("images", []), f"{work}/images"]}, state)
    return images


def read_patch_statistics(spark: SparkSession, store: str) -> DataFrame:
    """The mean patch and the scatter matrix around it as (matrix, row, col, value), matrix 'mean' or 'scatter'.

    No images give no rows.
    """
    state = manifest.current(spark, store)
    if not state.version:
        return spark.createDataFrame([], _CELLS)
    sums = spark.read.parquet(*state.parts["sums"]).first()
    offset = np.array(sums.excess) / sums.images
    mean = spark.createDataFrame([((np.array(sums.origin) + offset).tolist(),)], "patch array<double>")
    weighted = offset * kernels.gaussian_window(sums.size, sums.sigma)
    count = sums.images * int(np.prod(sums.grid))

    def centre(batches):
        # Σ(p−m)(p−m)ᵀ = Σ(p−o)(p−o)ᵀ − n(m−o)(m−o)ᵀ for any fixed patch o
        for batch in batches:
            rows = batch.column("row")
            values = [v - count * weighted[r] * weighted
                      for r, v in zip(rows.to_pylist(), arrowio.double_list_views(batch.column("values")))]
            yield pa.RecordBatch.from_arrays([rows, arrowio.double_list_array(values)], names=["row", "values"])

    scatter = matrix.read_matrix(spark, state.parts["products"][0]).mapInArrow(centre, "row int, values array<double>")
    return (matrix.rows_to_cells(patches.patch_matrix_rows(mean, sums.size)).select(F.lit("mean").alias("matrix"), "row", "col", "value")
            .unionByName(matrix.rows_to_cells(scatter).select(F.lit("scatter").alias("matrix"), "row", "col", "value")))
