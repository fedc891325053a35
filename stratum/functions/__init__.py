"""Column expressions shared by the datasets."""

from stratum.functions.times import iso_date, parse_iso_timestamp, seconds_between
from stratum.functions.text import base_name

__all__ = ["parse_iso_timestamp", "iso_date", "seconds_between", "base_name"]
