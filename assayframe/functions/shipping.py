"""Ship Python helper modules to executors with the UDFs that use them.

UDF code in this package is pickled by value, so executors run it
without the package being installed on them.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle functions and classes of ``module_name`` by value, not by import."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
