"""logweave: web access-log analytics on Spark DataFrames.

Raw log lines become a typed request table once; status-code, client, URL and
latency tables and text reports are aggregations over it, written with
built-in Spark SQL expressions so the same code runs on a laptop or a cluster.

Subpackages:

* ``sources``: line tables and log files, path selection, line de-duplication.
* ``functions``: column expressions for field extraction and report text.
* ``operators``: parsing, per-job input rows and the aggregations.
* ``plans``: reports, end-to-end jobs, ingest checks, incremental stores.
* ``sinks``: text report writers.
* ``streaming``: the same aggregations kept current over a stream of lines.
"""

__version__ = "0.1.0"
