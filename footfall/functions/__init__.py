"""Native column expressions shared by the operators."""

from footfall.functions.devices import has_device, normal_mac
from footfall.functions.times import (
    hour_start,
    iso_weekday,
    minute_start,
    monday_of,
    month_start,
    parse_wallclock,
    seconds_between,
    slot_start,
    strip_padding,
    sunday_of,
    ten_minute_label,
    whole_minutes,
)

__all__ = [
    "has_device",
    "hour_start",
    "iso_weekday",
    "minute_start",
    "monday_of",
    "month_start",
    "normal_mac",
    "parse_wallclock",
    "seconds_between",
    "slot_start",
    "strip_padding",
    "sunday_of",
    "ten_minute_label",
    "whole_minutes",
]
