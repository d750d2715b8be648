"""grantscope: unused-access audits of cloud identities, expressed as Spark DataFrame jobs.

Every operator is a pure ``DataFrame -> DataFrame`` function over exported identity,
policy, activity and configuration tables. The ``plans`` package wires the operators to
tables stored under one root folder; ``streaming`` holds the incremental jobs.
"""

__version__ = "0.1.0"
