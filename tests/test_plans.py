"""Physical plans: filters do not shuffle, the mean is broadcast, counting stays in the JVM."""

import os

from tessera.functions import image as imgf
from tessera.operators import images, words
from tessera.plans import tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_have_no_exchange(spark, sf001):
    frames = spark.read.parquet(os.path.join(sf001, "image_frames.parquet"))
    distinct = images.decoded_images(frames)
    plan = _plan(distinct.select(imgf.median_filter("image", 3), imgf.edge_map("image"),
                                 imgf.sobel_gradients("image"), imgf.to_gray("image")))
    assert "Exchange" not in plan
    assert "ArrowEvalPython" in plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    lines = tables.head_lines(spark, sf001)
    plan = _plan(lines)
    assert "PushedFilters: [IsNotNull(path), EqualTo(path," in plan
    glob = _plan(tables.select_files_by_glob(spark, sf001))
    assert "content" not in glob.split("ReadSchema:")[1].split("\n")[0]


def test_word_count_has_no_python_and_combines_per_task(spark, sf001):
    counts = words.word_count(spark.read.parquet(os.path.join(sf001, "text_lines.parquet")))
    plan = _plan(counts)
    assert "Python" not in plan
    assert plan.count("HashAggregate") >= 2


def test_results_do_not_depend_on_partitioning(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "text_lines.parquet"))
    frames = spark.read.parquet(os.path.join(sf001, "image_frames.parquet"))
    base_words = sorted(words.word_count(lines).collect())
    base_sums = sorted(images.image_checksums(frames).collect())
    base_tiles = sorted((r.image_id, r.data) for r in tables.assemble_tiles(spark, sf001).collect())
    for n in (1, 3, 13):
        assert sorted(words.word_count(lines.repartition(n)).collect()) == base_words
        assert sorted(images.image_checksums(frames.repartition(n)).collect()) == base_sums
    from tessera.operators import tiles as T

    tiles = T.split_tiles(images.distinct_images(frames), blocks=8)
    again = sorted((r.image_id, r.data) for r in T.assemble_tiles(tiles.repartition(5)).collect())
    assert again == base_tiles


def test_tiled_jobs_shuffle_once_after_the_version_choice(spark, sf001):
    from tessera.plans import landing

    files = spark.read.parquet(os.path.join(sf001, "image_files.parquet"))
    for df in (landing.median_tiled_images(files, 13, 8, True), landing.edges_tiled_images(files, 3, 50, 8, True),
               landing.median_images(files, 3)):
        plan = _plan(df)
        exchanges = plan.count("Exchange hashpartitioning")
        assert exchanges == (1 if "assemble" not in plan else 2), plan
        assert plan.count("MapInArrow") == 1
