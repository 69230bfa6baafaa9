"""chartwise: Spark jobs that profile daily music-chart exports.

The library reads chart exports (parsed records or raw export lines), cleans
them, computes per-country audio-feature profiles, writes reports, and merges
and re-shards export files.  Every job is a lazy DataFrame plan built from
Spark's built-in functions, so Catalyst prunes columns, pushes filters into the
scan and runs the aggregations with map-side partial aggregation.
"""

__version__ = "0.1.0"
