"""adlens: analytics for mobile advertising logs on Apache Spark.

Ingest raw ad logs into typed tables, report request, bid, win, spend,
impression and click metrics by any dimension, enrich rows from app and
location dictionaries, tag them into weighted audience profiles and merge
profiles across device ids with distributed connected components.
"""

__version__ = "0.1.0"
