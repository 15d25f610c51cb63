"""Jobs for an order hub, built on the rest of the package.

The hub receives orders as JSON messages and staging rows, and activities as workbooks. Flows load them and log each
run. A job takes ``(spark, data_dir, warehouse_dir=None)`` and returns a DataFrame. It reads the hub's tables from
``data_dir`` without modifying them and writes its output to ``warehouse_dir``, which defaults to a new directory.
"""
