"""Spark jobs for structured electronic invoices.

The package turns sales tables into VAT summaries and invoice XML, purchase
invoice XML into delivery and supplier tables matched against the product
catalog, and acceptance receipts into a register of accepted documents.
Every operator is a DataFrame transformation over whole tables.
"""

__all__ = ["Tables"]

from invoiceflow.sources.tables import Tables
