"""fleetpulse: server telemetry analytics on Apache Spark.

A fleet of servers reports CPU, memory, network and disk samples. This
package lands those samples from message topics, computes sliding-window
statistics per server and produces stress reports, all as DataFrame
transformations that Catalyst plans and Spark runs at cluster scale.

Subpackages:

- ``functions``: column-level rules (number and clock parsing, id
  normalisation, rounding, alert labels).
- ``sources``: reading the raw tables, typed scans, the topic log and
  report sinks.
- ``operators``: reusable DataFrame operators (window assignment, window
  grid, exact-key pairing, warm-up trimming, run-length episodes, gaps).
- ``plans``: the queries, each a function of input DataFrames plus a
  wrapper that reads a data folder.
- ``streaming``: Structured Streaming consumers and live reports.
"""

__version__ = "0.1.0"
