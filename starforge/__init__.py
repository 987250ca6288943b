"""starforge: dimensional-warehouse jobs on Spark DataFrames.

Raw files go in; conformed fact and dimension tables, quality reports and
ranking reports come out.  Every transformation is a Spark DataFrame plan, so
the same code runs on a laptop and on a cluster.

Sub-packages:

* ``sources``   - readers for raw inputs (JSON trees, CSV, SAS, code lists).
* ``functions`` - column expressions: cleaning, calendar parts, keys.
* ``operators`` - table operators: first-per-key, merges, decoding, checks, sinks.
* ``models``    - the music-streaming and border-arrivals star builders.
* ``plans``     - runnable queries and end-to-end jobs over a folder of raw tables.
* ``streaming`` - restartable incremental loads on Structured Streaming.
"""

__version__ = "0.1.0"
