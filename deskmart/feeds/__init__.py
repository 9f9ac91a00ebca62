"""Parsers for help desk contact feeds in CSV, JSON and XML."""

from deskmart.feeds.base import FIELDS, Feed
from deskmart.feeds.csv_feed import CsvFeed
from deskmart.feeds.json_feed import JsonFeed
from deskmart.feeds.xml_feed import XmlFeed

__all__ = ["FIELDS", "CsvFeed", "Feed", "JsonFeed", "XmlFeed"]
