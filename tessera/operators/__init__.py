"""DataFrame operators: image selection, tiling, patches, statistics and words."""
