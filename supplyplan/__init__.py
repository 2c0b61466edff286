"""supplyplan: inventory analytics and material requirements planning on Spark.

Operators are functions from DataFrames to DataFrames; ``supplyplan.jobs``
wires them into jobs over a folder of stored tables.
"""

__version__ = "0.1.0"
