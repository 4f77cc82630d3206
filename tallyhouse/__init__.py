"""Tallyhouse: a retail warehouse on PySpark, built from shop, payment and ERP feeds."""
