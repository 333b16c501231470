"""Structured Streaming versions of the load and its monitors.

Records can arrive arbitrarily late, so no watermark could bound a state store. Per-flight and
per-report state is therefore kept in the partitioned tables that the jobs already maintain.
"""
