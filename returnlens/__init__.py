"""returnlens: Spark analytics for retail product returns.

Every public function is a lazy ``DataFrame -> DataFrame`` transformation (or a
sink that writes one) built from Spark's own relational operators, so the same
code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
