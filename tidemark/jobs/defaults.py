"""Standing parameters of the fleet's maintenance jobs."""

from datetime import datetime

# Clock of the scheduled maintenance run.
AS_OF = datetime(2026, 6, 20, 10, 30)
# The meter layout and its two tables.
METER_DB = "iot_core"
METER_LAYOUT = "pf_meter_daily"
METER_TABLES = (("meter_readings", "read_at"), ("meter_alerts", "raised_at"))
# The ledger layout, keyed by integer yyyyMMdd dates.
LEDGER_DB = "fin_books"
LEDGER_LAYOUT = "pf_ledger_monthly"
