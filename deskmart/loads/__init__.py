"""Batch jobs that write data: warehouse setup, mart loads, repairs and exports.

Every job reads the warehouse at `location` and writes to `output`; see `Warehouse.writing_to`.
"""
