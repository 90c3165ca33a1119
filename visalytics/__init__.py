"""visalytics: Spark jobs for cross-border mobility data.

Scraped visa notices, stored web pages, statistics workbooks and fee surveys
become clean country and country-pair tables; the analyses on top of them
(rejection-rate summaries, waiver networks, map classes and a sample-selection
model) are DataFrame jobs that run unchanged from a laptop to a cluster.
"""

__all__ = ["jobs"]
