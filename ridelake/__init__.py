"""ridelake: station-based trip analytics on Spark.

Trips between stations, the riders who take them and the events devices report
along the way, held as flat tables, nested documents and a property graph, all
as Spark DataFrames. Subpackages:

- ``functions``: column expressions shared by many queries (durations, version picking).
- ``sources``: declared schemas, readers and writers for tables, documents, graphs and CSV.
- ``operators``: DataFrame-to-DataFrame queries (reports, documents, graph, algorithms,
  integrity checks, approximate statistics, synthetic data).
- ``plans``: end-to-end jobs that read a folder of tables, run operators and write results.
- ``streaming``: Structured Streaming jobs over the trip change feed and the event feed.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
