"""tripmart: a Spark-native trip-analytics warehouse.

Raw trip files, hourly weather payloads, a zone lookup and landed road-advisory
pages are loaded, cleaned, modelled into a star schema, reported on and scored
for data quality, all as DataFrame jobs that Catalyst plans and executors run.

Layout:
    sources    reading and landing the four sources, lineage, guards, sinks
    functions  column expressions (dates in prose, street segments, keys, HTML tokens)
    operators  DataFrame -> DataFrame building blocks (loads, cleaning, joins, checks)
    plans      the named jobs, each composed from the operators over table paths
    streaming  Structured Streaming variants of the loads and the history
"""

__version__ = "0.1.0"
