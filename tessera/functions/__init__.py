"""Column functions: pixel kernels, colour conversions, text and formatting."""
