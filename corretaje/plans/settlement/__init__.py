"""Payments, settlement items, invoices, instalments and accounting entries."""
