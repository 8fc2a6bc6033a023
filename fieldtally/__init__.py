"""Audit the invoices of field-work subcontractors on Apache Spark."""

__version__ = "0.1.0"
