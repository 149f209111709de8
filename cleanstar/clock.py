"""The run clock: one ``as_of`` instant per run, always read in UTC."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RunClock:
    """A fixed instant that every stamp, age and year check of one run uses.

    A naive ``as_of`` is taken as UTC. Values are rendered on the driver into
    literals, so results never depend on the session time zone.
    """

    as_of: dt.datetime

    @classmethod
    def now(cls) -> RunClock:
        return cls(dt.datetime.now(dt.timezone.utc).replace(microsecond=0))

    @classmethod
    def of(cls, value: RunClock | dt.datetime | str | None) -> RunClock:
        if value is None:
            return cls.now()
        if isinstance(value, RunClock):
            return value
        if isinstance(value, str):
            value = dt.datetime.fromisoformat(value)
        return cls(value)

    @property
    def utc(self) -> dt.datetime:
        if self.as_of.tzinfo is None:
            return self.as_of.replace(tzinfo=dt.timezone.utc)
        return self.as_of.astimezone(dt.timezone.utc)

    @property
    def date(self) -> dt.date:
        return self.utc.date()

    @property
    def year(self) -> int:
        return self.utc.year

    @property
    def stamp_text(self) -> str:
        """``yyyy-MM-dd HH:mm:ss`` in UTC."""
        return self.utc.strftime("%Y-%m-%d %H:%M:%S")

    @property
    def date_text(self) -> str:
        return self.utc.strftime("%Y-%m-%d")

    def date_column(self) -> Column:
        return F.lit(self.date)

    def timestamp_column(self) -> Column:
        """The instant as a Spark TIMESTAMP, independent of the session time zone."""
        u = self.utc
        seconds = u.second + u.microsecond / 1_000_000
        return F.make_timestamp(
            F.lit(u.year), F.lit(u.month), F.lit(u.day), F.lit(u.hour), F.lit(u.minute),
            F.lit(seconds).cast("decimal(16,6)"), F.lit("UTC"),
        )


def utc_text_to_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text in UTC to a TIMESTAMP, independent of the session zone."""
    whole = text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.when(whole, F.concat(text, F.lit("+00:00")).try_cast("timestamp"))
