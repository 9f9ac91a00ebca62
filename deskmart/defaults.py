"""Default source feeds and load timestamps for jobs."""

from __future__ import annotations

from datetime import datetime

from deskmart.feeds import CsvFeed, JsonFeed, XmlFeed

CSV_FEED = CsvFeed("ORV&TEL")
JSON_FEED = JsonFeed("KARTUMO")
XML_FEED = XmlFeed("FAREWISP")
FEEDS = (CSV_FEED, JSON_FEED, XML_FEED)

LOAD_TIME = datetime(2024, 5, 1)
STEWARD_TIME = datetime(2024, 5, 2)
