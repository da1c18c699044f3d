"""confsearch: configuration search over large tables, expressed as Spark DataFrame jobs.

Candidate configurations, trial logs, surrogate scores and split statistics are all plain
DataFrames.  The sub-packages are:

* ``sources``   -- readers and cleaners for the input tables (libsvm lines, labelled rows,
  the trial log).
* ``functions`` -- Column-valued building blocks: keyed random numbers, the normal
  distribution, unit-cube transforms, acquisition functions and kernels.
* ``operators`` -- table operators: search-space checks, history, candidates, metrics,
  binning and split search, surrogate scoring.
* ``plans``     -- end-to-end study recipes (random, grid, halving, forest, GP).
* ``streaming`` -- Structured Streaming jobs over the trial log.
"""

__all__ = ["session"]


def _ship_by_value() -> None:
    """Pickle this package's functions by value when Spark sends them to Python workers, so
    grouped-map and batch functions run on executors that do not have the package installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:  # Spark is not installed; nothing to ship
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
