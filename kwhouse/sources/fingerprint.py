"""Identity of an input: its files, sizes and modification times.

Jobs that read the warehouse reuse the newest load when it was built from the
same input by the same pipeline version, instead of reloading it.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def input_fingerprint(spark: SparkSession, path: str, salt: str = "") -> str:
    """Hash of the path, salt and (name, size, modification time) of every file
    under ``path``.  An input that cannot be listed gets a new value each time,
    so that nothing built from it earlier is taken as current."""
    parts = [path.rstrip("/"), salt]
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files = fs.listFiles(hpath, True)
        listing = []
        while files.hasNext():
            st = files.next()
            listing.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        parts.extend(sorted(listing))
    except Exception:
        parts.append(uuid.uuid4().hex)
    return hashlib.sha1("\n".join(parts).encode("utf-8")).hexdigest()
