"""Billing: statements and totals from account documents, and data quality checks on stored charges."""
