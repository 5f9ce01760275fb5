"""Scalar expressions for amounts, dates, text and numbers."""
