"""Reactivation events read stored purchases, so that the feed is cleaned only once."""

from __future__ import annotations

from shoplens.plans import jobs


def test_events_do_not_read_the_feed_again(spark, sf001):
    files = jobs.reactivation_events(spark, sf001).inputFiles()
    assert files and not any(sf001 in f for f in files)
