"""Network-flow intrusion analytics on Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and writers, ``plans`` the batch jobs and reports built from them, and ``streaming`` the
jobs that update tables incrementally as flows arrive.
"""

__version__ = "0.1.0"
