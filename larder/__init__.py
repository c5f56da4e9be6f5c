"""larder: Spark jobs for a restaurant chain's point-of-sale back office.

The package turns landed point-of-sale feeds (stock balances, stock documents,
till sessions, staff attendances, terminal events, recipes and the XML/JSON
report responses) into typed staged tables, keeps them current with
idempotent load strategies, and answers stock, catalogue, staff, delivery and
event reports on top of them.

Layout:

* ``larder.sources``   reading landed tables and parsing response payloads
* ``larder.functions`` column expressions that clean text into typed values
* ``larder.operators`` reshaping, de-duplication, quality checks, load strategies
* ``larder.plans``     the feed loads, backfills, reports and run entry points
* ``larder.streaming`` incremental ingestion with Structured Streaming
"""
