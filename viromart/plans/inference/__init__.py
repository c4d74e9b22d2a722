"""Statistical comparisons of cases and controls.

The sample-by-vOTU matrix is sparse. These jobs count the zeros instead of materializing them, so
their cost scales with the number of fact rows rather than the size of the dense matrix.
"""
