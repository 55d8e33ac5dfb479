"""seam: recommendation, annotation, detection, camera, tabular-model and image
data jobs written on Spark's DataFrame, MLlib and Structured Streaming APIs.

Every job is a function from DataFrames (or a data folder) to a lazy DataFrame,
so Catalyst plans each one as a whole and nothing large passes through the
Spark driver.
"""

__version__ = "0.1.0"
