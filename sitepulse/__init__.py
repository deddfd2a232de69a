"""sitepulse: a Spark-native web-analytics load.

From a table of collected site events (hits) and a table of stored web pages it
builds sessions, a catalogue of tracked pages with scraped metadata, corrected
traffic attribution, daily engagement / acquisition / social / geographic /
media-referral reports, and loads them incrementally into a star schema of one
page dimension and four fact tables.

Every operator is a ``DataFrame -> DataFrame`` function that Spark plans and
runs; ``sitepulse.jobs`` wires them to table folders.
"""

from sitepulse.config import SiteConfig, DEFAULT_CONFIG

__all__ = ["SiteConfig", "DEFAULT_CONFIG"]
