"""Structured Streaming jobs. Each stores its checkpoint and tables in one folder and can be stopped at any time."""

from ipatlas.streaming.answers import AnswerRequests, AnswerWhenLogged
from ipatlas.streaming.live import LiveLocator
from ipatlas.streaming.request_log import CountryWindows, RequestLog
from ipatlas.streaming.sessions import VisitorSessions
from ipatlas.streaming.visitors import LastLocations, NewCountryAlerts

__all__ = [
    "AnswerRequests",
    "AnswerWhenLogged",
    "CountryWindows",
    "LastLocations",
    "LiveLocator",
    "NewCountryAlerts",
    "RequestLog",
    "VisitorSessions",
]
