"""Pixel operators against plain-Python definitions on small made-up images."""

import pytest
from pyspark.sql import functions as F

from tessera.functions import image as imgf
from tessera.operators import images as ops
from tessera.operators import tiles as T
from tessera.plans import landing

import brute
from images import SIZES, frames


@pytest.fixture(scope="module")
def made(spark):
    return frames(spark)


def _by_id(rows):
    return {k: v for k, v in rows if v is not None and v[1] >= 1}


def test_median_matches_definition(spark, made):
    df, rows = made
    got = {r.image_id: r for r in ops.median_images(df, 3).collect()}
    src = _by_id(rows)
    assert set(got) == set(src)
    for key, (_, h, w, c, _, data) in src.items():
        assert got[key].data == brute.median(data, h, w, c, 3)
        assert (got[key].height, got[key].width, got[key].nChannels) == (h, w, c)


def test_median_13_matches_definition(spark, made):
    df, rows = made
    got = {r.image_id: r.data for r in ops.median_images(df, 13).collect()}
    for key, (_, h, w, c, _, data) in _by_id(rows).items():
        assert got[key] == brute.median(data, h, w, c, 13)


@pytest.mark.parametrize("k", [3, 5, 7])
def test_sobel_matches_definition(spark, made, k):
    df, rows = made
    got = {r.image_id: r for r in ops.sobel_images(df, k).collect()}
    for key, (_, h, w, c, _, data) in _by_id(rows).items():
        g = brute.gray(data, h, w, c)
        gx, gy = brute.sobel(g, h, w, k)
        assert got[key].gx == gx and got[key].gy == gy


def test_edges_and_gray_match_definition(spark, made):
    df, rows = made
    got = {r.image_id: r.edges for r in ops.edge_images(df, 3, 50).collect()}
    grey = {r.image_id: r.gray for r in ops.gray_images(df).collect()}
    for key, (_, h, w, c, _, data) in _by_id(rows).items():
        g = brute.gray(data, h, w, c)
        assert grey[key] == g
        assert got[key] == brute.edges(g, h, w, 3, 50)


def test_to_raster_reverses_channels(spark, made):
    df, rows = made
    got = {r.image_id: r for r in ops.raster_images(df).collect()}
    for key, (_, h, w, c, _, data) in _by_id(rows).items():
        exp = []
        for i in range(h * w):
            if c == 1:
                exp += [data[i] / 255] * 3
            else:
                b, g, r = data[i * c:i * c + 3]
                exp += [r / 255, g / 255, b / 255]
        assert got[key].values == pytest.approx(exp, rel=1e-12)


def test_box_blur_matches_definition(spark):
    raster = [0.1 * (i % 7) for i in range(5 * 4 * 3)]
    df = spark.createDataFrame([((5, 4, 3, raster),), ((1, 3, 1, [0.2, 0.4, 0.9]),)],
                               "r struct<height:int,width:int,nChannels:int,values:array<double>>")
    got = [r.v for r in df.select(imgf.box_blur("r", 5, 5).alias("v")).collect()]
    assert got[0] == pytest.approx(brute.blur(raster, 5, 4, 3, 5, 5), rel=1e-12)
    assert got[1] == pytest.approx(brute.blur([0.2, 0.4, 0.9], 1, 3, 1, 5, 5), rel=1e-12)


def test_literal_grey_case(spark):
    # The 4×4 grey case worked out by hand.
    data = bytes([10, 10, 80, 80, 10, 255, 80, 80, 10, 10, 80, 0, 10, 10, 80, 80])
    df = spark.createDataFrame([(1, ("x", 4, 4, 1, 0, data))], "image_id bigint, image " +
                               "struct<origin:string,height:int,width:int,nChannels:int,mode:int,data:binary>")
    r = df.select(imgf.median_filter("image", 3).alias("m"), imgf.sobel_gradients("image", 3).alias("s"),
                  imgf.edge_map("image", 3, 50).alias("e")).first()
    assert list(r.m) == [10, 10, 80, 80] * 4
    assert list(r.s.gx) == [0, 255, 0, 0] * 3 + [0, 255, 120, 0]
    assert set(r.s.gy) == {0}
    assert list(r.e) == [255, 0, 255, 255] * 3 + [255, 0, 0, 255]
    tiles = T.split_tiles(df, blocks=2)
    edged = T.map_tiles(tiles, lambda img: imgf.edge_map(img, 3, 50)).drop(
        "pad_top", "pad_bottom", "pad_left", "pad_right")
    assert set(T.assemble_tiles(edged).first().data) == {255}


def test_gray_weights_literal(spark):
    data = bytes([255, 0, 0, 0, 255, 0, 0, 0, 255, 255, 255, 255, 30, 20, 10])
    df = spark.createDataFrame([(("x", 1, 5, 3, 16, data),)], "image struct<origin:string,height:int," +
                               "width:int,nChannels:int,mode:int,data:binary>")
    assert list(df.select(imgf.to_gray("image").alias("g")).first().g) == [29, 150, 76, 255, 18]


def test_split_then_assemble_restores_images_in_any_order(spark, made):
    df, rows = made
    tiles = T.split_tiles(ops.distinct_images(df), blocks=8).drop(
        "pad_top", "pad_bottom", "pad_left", "pad_right")
    shuffled = tiles.orderBy(F.rand(3)).repartition(5)
    got = {r.image_id: r for r in T.assemble_tiles(shuffled).collect()}
    for key, (_, h, w, c, _, data) in _by_id(rows).items():
        assert (got[key].height, got[key].width, got[key].nChannels, got[key].data) == (h, w, c, data)


def test_tile_geometry(spark, made):
    df, rows = made
    tiles = T.split_tiles(ops.distinct_images(df), blocks=8, halo=6).collect()
    src = _by_id(rows)
    for t in tiles:
        _, h, w, c, _, data = src[t.image_id]
        assert t.pad_top == min(6, t.y0) and t.pad_left == min(6, t.x0)
        assert t.pad_bottom == min(6, h - t.y0 - t.height) and t.pad_right == min(6, w - t.x0 - t.width)
        exp = brute.crop(data, w, c, t.y0 - t.pad_top, t.y0 + t.height + t.pad_bottom,
                         t.x0 - t.pad_left, t.x0 + t.width + t.pad_right)
        assert t.data == exp
    count = {}
    for t in tiles:
        count[t.image_id] = count.get(t.image_id, 0) + 1
    for key, (_, h, w, c, _, _) in src.items():
        assert count[key] == len(brute.cuts(h, 8)) * len(brute.cuts(w, 8))


def test_halo_tiling_equals_whole_image(spark, made):
    df, rows = made
    distinct = ops.distinct_images(df)
    tiled = {r.image_id: r.data for r in landing.tiled_filter(
        distinct, lambda img: imgf.median_filter(img, 5), 8, 2, key="image_id").collect()}
    whole = {r.image_id: r.data for r in ops.median_images(df, 5).collect()}
    assert tiled == whole
    grey = landing.gray_frames(distinct, key="image_id")
    e_tiled = {r.image_id: r.data for r in landing.tiled_filter(
        grey, lambda img: imgf.edge_map(img, 3, 50), 8, 1, key="image_id").collect()}
    e_whole = {r.image_id: r.edges for r in ops.edge_images(df, 3, 50).collect()}
    assert e_tiled == e_whole


def test_tiles_without_halo_match_tile_by_tile_definition(spark, made):
    df, rows = made
    got = {r.image_id: r.data for r in landing.tiled_filter(
        ops.distinct_images(df), lambda img: imgf.median_filter(img, 3), 4, 0, key="image_id").collect()}
    for key, (_, h, w, c, _, data) in _by_id(rows).items():
        exp = brute.tiled(data, h, w, c, 4, lambda t, th, tw: brute.median(t, th, tw, c, 3))
        assert got[key] == exp


def test_assemble_fails_on_missing_or_repeated_tile(spark, made):
    df, _ = made
    tiles = T.split_tiles(ops.distinct_images(df), blocks=4).drop(
        "pad_top", "pad_bottom", "pad_left", "pad_right")
    for lost in ("tile_row = 3", "tile_col = 3", "tile_row = 3 and tile_col = 3"):
        with pytest.raises(Exception, match="missing or repeated"):
            T.assemble_tiles(tiles.where(f"not ({lost})")).collect()
    with pytest.raises(Exception, match="missing or repeated"):
        T.assemble_tiles(tiles.where(~((F.col("tile_row") == 1) & (F.col("tile_col") == 1)))).collect()
    with pytest.raises(Exception, match="missing or repeated"):
        T.assemble_tiles(tiles.unionAll(tiles.where(F.col("tile_row") == 0))).collect()


def test_checksums_and_profile(spark, made):
    df, rows = made
    got = {r.image_id: r for r in ops.image_checksums(df).collect()}
    for key, (_, h, w, c, _, data) in _by_id(rows).items():
        assert got[key].samples == len(data)
        assert got[key].sum_v == sum(data)
        assert got[key].sum_weighted == sum(v * (o + 1) for o, v in enumerate(data))
    prof = {r.mode: r for r in ops.frames_profile(df).collect()}
    assert prof[None].images == 1 and prof[None].min_height is None
    assert prof[-1].min_height == -1
    assert sum(r.images for r in prof.values()) == len(SIZES) + 2


def test_seam_diffs_match_definition(spark, made):
    df, rows = made
    frames = ops.distinct_images(df)
    got = {r.image_id: r for r in frames.select(
        "image_id", imgf.seam_differences("image", "median", 13).alias("differing")).collect()}
    for key, (_, h, w, c, _, data) in _by_id(rows).items():
        a = brute.median(data, h, w, c, 13)
        b = brute.tiled(data, h, w, c, 8, lambda t, th, tw: brute.median(t, th, tw, c, 13))
        assert got[key].differing == sum(x != y for x, y in zip(a, b))
    got = {r.image_id: r.differing for r in frames.select(
        "image_id", imgf.seam_differences("image", "edges", 7, 250).alias("differing")).collect()}
    for key, (_, h, w, c, _, data) in _by_id(rows).items():
        g = brute.gray(data, h, w, c)
        a = brute.edges(g, h, w, 7, 250)
        b = brute.tiled(g, h, w, 1, 8, lambda t, th, tw: brute.edges(t, th, tw, 7, 250))
        assert got[key] == sum(x != y for x, y in zip(a, b))


def test_edge_density_by_folder(spark, made):
    df, rows = made
    got = {r.folder: r for r in ops.edge_density_by_folder(df).collect()}
    src = _by_id(rows)
    edges = sum(brute.edges(brute.gray(d, h, w, c), h, w, 3, 50).count(0) for _, h, w, c, _, d in src.values())
    pixels = sum(h * w for _, h, w, c, _, d in src.values())
    assert set(got) == {"file:///made/up"}
    r = got["file:///made/up"]
    assert (r.images, r.pixels, r.edge_pixels) == (len(src), pixels, edges)
    assert r.edge_fraction == edges / pixels


def test_core_only_halo_filters_equal_whole_image(spark, made):
    df, rows = made
    distinct = ops.distinct_images(df)
    tiled = {r.image_id: r.data for r in landing.tiled_filter(
        distinct, None, 8, 6, key="image_id", core_fn=lambda t: imgf.median_filter_core(t, 13)).collect()}
    assert tiled == {r.image_id: r.data for r in ops.median_images(df, 13).collect()}
    grey = landing.gray_frames(distinct, key="image_id")
    e_tiled = {r.image_id: r.data for r in landing.tiled_filter(
        grey, None, 8, 1, key="image_id", core_fn=lambda t: imgf.edge_map_core(t, 3, 50)).collect()}
    assert e_tiled == {r.image_id: r.edges for r in ops.edge_images(df, 3, 50).collect()}
