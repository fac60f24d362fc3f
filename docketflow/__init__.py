"""Spark jobs for landlord/tenant court records.

Archived court pages become six case tables; weekly snapshots of those tables
are merged without losing cases; a one-row-per-case flat file of outcomes,
representation and status feeds county, weekly and ranking reports.
"""

__version__ = "0.1.0"
