"""tessera: image-collection analytics on Spark.

Loads image collections, float image bundles and text into DataFrames and
computes colour statistics, box blur, median and Sobel edge filters,
seamless tiled processing, patch statistics (mean patch, scatter matrix,
principal components) and word counts.  Pixel kernels are NumPy inside
Arrow-batched UDFs; everything else is Spark SQL built-ins.
"""

__version__ = "0.1.0"
