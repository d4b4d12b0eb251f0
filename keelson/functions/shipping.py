"""Send the package's Python helpers to executors by value.

Python code that runs inside tasks (Arrow-batch helpers) is pickled with the task. Registering the
package here makes its functions travel by value, so executors need no installed copy of the
package; clusters that ship the package with ``--py-files`` are unaffected.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle functions of ``module_name`` and of all its sub-modules by value."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
