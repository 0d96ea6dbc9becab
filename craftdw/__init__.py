"""craftdw: a Spark warehouse loader and incremental reporting library for a
handicraft marketplace.

Four order feeds are conformed into one canonical order record, loaded into a
star schema (three type-1 dimensions and an order fact) with stable surrogate
keys, and summarised into a monthly customer report that is refreshed
incrementally from a load-time mark.
"""

__version__ = "0.1.0"
