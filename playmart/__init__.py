"""playmart: a Spark-native star-schema pipeline for music listening logs.

Raw JSON listening logs and song metadata are loaded into typed staging
tables, turned into a star schema (one ``songplays`` fact and the ``users``,
``songs``, ``artists`` and ``time`` dimensions), checked for data quality,
stored as bucketed and sorted Parquet, and analysed with DataFrame and SQL
queries.  Everything runs as ordinary Spark jobs; nothing is collected to
the driver except bounded metadata such as per-partition row counts.
"""

from playmart.session import DataQualityError, checkpoint_dir, scratch_location

__all__ = ["DataQualityError", "checkpoint_dir", "scratch_location"]
