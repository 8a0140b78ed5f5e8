"""Configuration for a planning run. Jobs never read the system clock."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta


def get_week_start(day: date) -> date:
    """Return the Monday on or before ``day``."""
    return day - timedelta(days=day.weekday())


def add_months(month: date, count: int) -> date:
    """Return the first day of the month ``count`` months after ``month``."""
    year, month_index = divmod(month.year * 12 + month.month - 1 + count, 12)
    return date(year, month_index + 1, 1)


def get_trailing_months(end_month: date, count: int) -> list[date]:
    """Return the ``count`` months up to and including ``end_month``, oldest first."""
    return [add_months(end_month, offset) for offset in range(1 - count, 1)]


@dataclass(frozen=True)
class Horizon:
    """A range of consecutive planning weeks starting on ``first``, which must be a Monday."""

    first: date
    weeks: int

    def __post_init__(self) -> None:
        if self.first.weekday() != 0 or self.weeks < 1:
            raise ValueError(
                f"a horizon starts on a Monday and has at least one week: {self}"
            )

    def __iter__(self) -> Iterator[date]:
        """Iterate over the Monday of each week."""
        return (self.first + timedelta(weeks=week) for week in range(self.weeks))

    @property
    def last_day(self) -> date:
        return self.first + timedelta(weeks=self.weeks, days=-1)


@dataclass(frozen=True)
class OrderSettings:
    """Constant fields shared by every line of a purchase-order upload.

    In ``strict`` mode, no orders are placed if any line is missing a vendor code.
    """

    ccn: str = "C100"
    mas_loc: str = "M01"
    request_div: str = "D20"
    pur_loc: str = "P01"
    delivery: str = "DOCK1"
    inspection: str = "N"
    strict: bool = False


@dataclass(frozen=True)
class StreamSettings:
    """Settings for streaming file ingestion.

    A backlog is processed in micro-batches of about ``batch_bytes`` to limit the work lost on interruption.
    A stream stops once it has caught up, unless ``poll_seconds`` sets an interval to poll for new files.
    """

    batch_bytes: int = 64 * 2**30
    poll_seconds: int | None = None


@dataclass(frozen=True)
class Settings:
    """Settings for a planning run, including its logical run time, horizon and factory.

    ``run_at`` selects that week's export and supplier grid, and timestamps the output.
    Shortages are flagged only within the first ``alert_weeks``. System names are truncated to
    ``system_key_length``, which defaults to the sheet name limit; ``None`` disables truncation.

    If ``first_export_week`` is set, the export's period columns are read as consecutive weeks from that
    week, ignoring their headers. A missing export is treated as 0 unless ``require_export`` is set.
    """

    run_at: datetime = datetime(2024, 10, 16, 20, 0)
    horizon_weeks: int = 26
    alert_weeks: int = 19
    factory: str = "CZ"
    system_key_length: int | None = 31
    first_export_week: date | None = None
    require_export: bool = False
    orders: OrderSettings = OrderSettings()
    streams: StreamSettings = StreamSettings()

    @property
    def today(self) -> date:
        return self.run_at.date()

    @property
    def monday(self) -> date:
        return get_week_start(self.today)

    @property
    def month(self) -> date:
        return self.today.replace(day=1)

    @property
    def horizon(self) -> Horizon:
        return Horizon(self.monday, self.horizon_weeks)

    @property
    def alert_horizon(self) -> Horizon:
        return Horizon(self.monday, min(self.alert_weeks, self.horizon_weeks))

    @property
    def minute_stamp(self) -> str:
        return f"{self.run_at:%d%m%Y_%H%M}"

    @property
    def day_stamp(self) -> str:
        return f"{self.run_at:%d%m%Y}"

    @property
    def week_stamp(self) -> str:
        """Return the week label, using the ISO year so late December cannot collide with the previous January."""
        return f"{self.run_at:CW%V_%G}"


DEFAULT_SETTINGS = Settings()
