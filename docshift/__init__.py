"""docshift: Spark-native migration of header/line business documents.

The package moves purchase-order goods receipts from a legacy purchasing
system to a target system as Spark jobs: extract open receipts, resolve
legacy codes against effective-dated target masters, validate whole
documents with accumulated errors, project and load interface rows, fold
importer errors back into staging and audit every stage.

Layout:

* ``sources``    declared schemas, table readers and staging stores
* ``functions``  column expressions shared by the operators
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      whole stages and reports composed from the operators
* ``streaming``  continuous staging with Structured Streaming
"""

from docshift.config import RunConfig

__all__ = ["RunConfig"]
