"""Making this package importable inside Python tasks.

Jobs that run Python in executors (pandas state functions, per-partition sketches) need the
package there too. On a cluster it is usually shipped with --py-files; `ship_package` adds a
zip of the installed package to the SparkContext once per application so those jobs also work
when it was not.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    if "shopkeep" in (sc.getConf().get("spark.submit.pyFiles", "") or ""):
        _shipped.add(sc.applicationId)  # already shipped with --py-files
        return
    import shopkeep

    root = os.path.dirname(os.path.abspath(shopkeep.__file__))
    folder = tempfile.mkdtemp(prefix="shopkeep-code-")
    path = os.path.join(folder, "shopkeep.zip")
    with zipfile.ZipFile(path, "w") as z:
        for base, dirs, files in os.walk(root):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(path)
    _shipped.add(sc.applicationId)
