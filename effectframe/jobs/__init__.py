"""Batch jobs. Each writes its tables to a ``TableStore``, so it can be stopped and rerun safely."""
