"""The instant that tests pin their run clock to."""

import datetime as dt

AS_OF = dt.datetime(2025, 6, 1, 12, 0, 0)
