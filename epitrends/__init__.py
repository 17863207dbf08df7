"""epitrends: Spark DataFrame analytics over cumulative epidemic counts.

Cumulative counters (confirmed cases, deaths, recoveries) arrive per report
day, province and country.  The library loads and cleans those deliveries,
rolls the counters up to country and world level, turns running totals into
daily, weekly and monthly increments, computes case-fatality ratios and
rankings, and serves the small report queries a dashboard reads.

Every analysis is a function from DataFrame to DataFrame built on Spark's own
operators, so Catalyst plans the work and the caller owns the session.
"""

__version__ = "0.1.0"
