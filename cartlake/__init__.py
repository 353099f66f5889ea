"""cartlake: Spark jobs for retail self-scan data.

Handheld scanners post JSON payloads that land on a broker topic or in a
landing folder. cartlake turns those payloads into typed scan and receipt-line
tables, matches scans to receipt lines, and computes sales, data-quality,
consumer-health and basket analytics, with the same DataFrame functions for
batch jobs and Structured Streaming.
"""

__version__ = "0.1.0"
