"""cadenza: enrichment and segmentation of tagged entities on Spark.

Ranked name lists are resolved against a catalog fetch log, tags are taken
from catalog records and stored encyclopedia pages and mapped to a taxonomy,
and the resolved entities are featurised, clustered with k-means, profiled
and linked by shared tags.  Every operator takes and returns DataFrames.
"""

__all__ = ["session"]
