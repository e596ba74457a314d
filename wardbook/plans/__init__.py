"""Row-level views and the reports built on them, each a function of ``(spark, source)``."""
