"""Calculate capital gains on share trades for many taxpayers with Apache Spark.

``plans`` and ``streaming`` contain the jobs, ``operators`` and ``models`` the underlying DataFrame transformations,
``functions`` the column expressions, and ``sources`` all file I/O.
"""

from lotledger.rules import STANDARD_RULES, TaxRules, TaxYear
from lotledger.session import build_session
from lotledger.sources.files import ExportFile, ListingFile, StatementFile
from lotledger.sources.warehouse import Warehouse

__all__ = [
    "STANDARD_RULES",
    "ExportFile",
    "ListingFile",
    "StatementFile",
    "TaxRules",
    "TaxYear",
    "Warehouse",
    "build_session",
]
