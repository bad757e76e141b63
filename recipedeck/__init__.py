"""recipedeck: plan and track batch compute jobs as Spark DataFrames.

The library reads YAML recipe manifests, expands them into run matrices,
resolves resources, paths and runners for each launch request, and folds
submission records and status updates into the current state of every
tracked job.  Every operator is a ``DataFrame -> DataFrame`` function, so
they compose with ``DataFrame.transform`` and run unchanged from a laptop to
a large cluster.  Nothing here submits or runs jobs.
"""

__version__ = "0.1.0"
