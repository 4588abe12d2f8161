"""keyfeed: Spark jobs that turn landed profile-API responses into a keyed users table.

The library has two halves that meet at a message topic:

* ingest: landed HTTP responses -> validated, flattened wire records -> topic
* load: topic messages -> decoded, key-checked rows -> keyed table (latest row per id)

Around them sit monitoring and analytics jobs over the same landed tables
(runs, responses, topic, stored table, stream progress).  Every transform is a
plain ``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst plans it and it runs on batch and streaming input alike.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
