"""shopscope: storefront analytics as Spark DataFrame operators and streaming jobs.

Raw store extracts (typed orders, legacy post tables, line items with key-value meta,
stock, users, visitor statistics, tracker requests and the funnel log) are turned into
canonical tables, then into dashboard reports: refund-adjusted sales KPIs with period
comparison, timelines, funnels, top products and customers, lifetime value, cohorts,
RFM segments, product affinity, geography, payment risk, an order heatmap, inventory
health and live visitor counts.

Layout:

- ``sources``: read raw tables with fixed schemas and build canonical tables.
- ``operators``: DataFrame -> DataFrame report operators.
- ``streaming``: Structured Streaming jobs (funnel ingest, presence, live counts,
  daily sales upsert).
- ``functions``: column-expression helpers, dimension lists and period resolution.
- ``plans``: ready-to-run jobs of ``(spark, location)`` that wire sources to reports.
"""

__version__ = "0.1.0"
