"""Serialization support for the NumPy helpers that run inside Spark tasks."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so they ship with the tasks that call them.

    Executors then do not need this package installed, provided those functions do not depend on its
    other modules.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
