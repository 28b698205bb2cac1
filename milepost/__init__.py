"""milepost: versioned metadata of highway detector stations, on Spark.

The package turns dated snapshot tables of detector metadata into a yearly
history of each detector's distinct configurations, nests that history into
one JSON document per detector, and merges the documents into an exported
document store without disturbing fields that other jobs wrote there.  It
also derives the roster of detectors still in service and a set of data
quality reports over the same tables.

Layout:

* ``milepost.sources``   -- declared schemas, table and store readers, landing.
* ``milepost.functions`` -- column expressions (dates, GeoJSON, postmiles, JSON).
* ``milepost.operators`` -- reusable DataFrame -> DataFrame building blocks.
* ``milepost.plans``     -- the batch jobs, each a function of (spark, tables_dir).
* ``milepost.sinks``     -- snapshot writers and batch delivery.
* ``milepost.streaming`` -- Structured Streaming versions of the main jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "sinks", "streaming"]
