"""barsmith: market time-series pipelines as Spark DataFrame operators.

The package rolls trades up to daily bars, parses vendor REST responses and
Kafka bar messages, conforms and de-duplicates price history, computes
cumulative moving averages in batch and on streams, prepares time-ordered
training data and fits one LSTM close-price forecaster per ticker.

Every operator is keyed by ``ticker`` with an explicit time order, so the work
partitions by ticker and scales with the number of series.

Layout:

* ``functions`` - column expressions (time conversions, JSON payloads).
* ``operators`` - ``DataFrame -> DataFrame`` transformations.
* ``sources``   - readers and writers (Parquet, JDBC, Kafka, REST, quotes).
* ``streaming`` - Structured Streaming versions of the bar operators.
* ``plans``     - end-to-end jobs over a folder of input tables.

Any job runs from the command line too: ``python -m barsmith <job> <input
folder> <output path> [key=value ...]``.
"""

__version__ = "0.1.0"
